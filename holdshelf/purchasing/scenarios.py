"""Single-pass what-if scenarios for the title report, varying thresholds and demand rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, sequence, when

from holdshelf.functions.rules import (
    has_record_type,
    holds_per_copy,
    is_false,
    is_local,
    is_over_threshold,
    is_reportable_material,
    is_still_delayed,
    total_copies,
)
from holdshelf.plans.baseline import of_active_patrons
from holdshelf.plans.counts import build_counts, count_demand, with_supply
from holdshelf.plans.records import get_baseline_records
from holdshelf.plans.reports import filter_over_threshold
from holdshelf.plans.supply import with_ordered_copies, with_title_copies
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.schemas import COPY, HOLDABLE_TYPES, TITLE, VOLUME
from holdshelf.sources.tables import Source, SourceTables


def _sum_active_holds_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count_active_holds")).otherwise(0))


def sweep_thresholds(title_counts: DataFrame, max_threshold: int = 12) -> DataFrame:
    """Count reported titles and holds per material type and threshold (1 to ``max_threshold``)."""
    is_reported = holds_per_copy(col("count_active_holds"), total_copies()) > col(
        "threshold"
    )
    return (
        title_counts.filter(
            (col("count_active_holds") > 0) & (col("count_active_copies") > 0)
        )
        .withColumn("threshold", explode(sequence(lit(1), lit(max_threshold))))
        .groupBy("bcode2", "threshold")
        .agg(
            count("*").alias("titles"),
            count_if(is_reported).alias("titles_reported"),
            _sum_active_holds_where(is_reported).alias("holds_reported"),
        )
        .withColumn("share_reported", col("titles_reported") / col("titles"))
    )


def compare_demand_rules(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """Return reported titles per demand rule: standard, with frozen holds, without delayed ones."""
    rules = {
        "standard": is_false("is_frozen"),
        "with_frozen": lit(True),
        "ready_only": is_false("is_frozen") & ~is_still_delayed(policy),
    }
    hold_counts = (
        of_active_patrons(tables.holds.filter(is_local()), tables, policy)
        .groupBy("record_id")
        .agg(*[count_if(condition).alias(rule) for rule, condition in rules.items()])
    )
    demand = hold_counts.join(get_baseline_records(tables, [TITLE]), "record_id")
    titles = with_supply(demand, tables, policy, [TITLE])
    titles = titles.withColumn(
        "in_standard_report", is_over_threshold(policy, "standard")
    )
    id_columns = titles.drop(*rules).columns
    counts = titles.unpivot(
        id_columns, list(rules), "demand_rule", "count_active_holds"
    )
    return filter_over_threshold(counts, policy).select(
        "demand_rule",
        "bib_record_id",
        "count_active_holds",
        "total_count_copies",
        "ratio_holds_to_copies",
        "in_standard_report",
    )


def combine_hold_levels(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """Roll up active title, volume and copy holds per title and compute the holds-per-copy ratio.

    ``missed_by_report`` flags titles that exceed their threshold only when all levels are combined.
    """
    levels = {"title_holds": TITLE, "volume_holds": VOLUME, "item_holds": COPY}
    demand = (
        count_demand(tables, policy, HOLDABLE_TYPES)
        .filter((col("count_active_holds") > 0) & is_reportable_material(policy))
        .groupBy("bib_record_id", "bcode2")
        .agg(
            F.sum("count_active_holds").alias("all_holds"),
            *[
                _sum_active_holds_where(has_record_type(level)).alias(name)
                for name, level in levels.items()
            ],
        )
    )
    is_missed = is_over_threshold(policy, "all_holds") & ~is_over_threshold(
        policy, "title_holds"
    )
    return with_ordered_copies(
        with_title_copies(demand, tables, policy), tables, policy
    ).select(
        "bib_record_id",
        *levels,
        total_copies().alias("total_count_copies"),
        holds_per_copy(col("all_holds"), total_copies()).alias("combined_ratio"),
        is_missed.alias("missed_by_report"),
    )


def threshold_sensitivity(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the size of the title report per material type at thresholds from 1 to 12."""
    return sweep_thresholds(
        build_counts(SourceTables.of(spark, source), policy, [TITLE])
    )


def ratio_under_demand_rules(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Show how including frozen holds or excluding still-delayed holds changes the title report."""
    return compare_demand_rules(SourceTables.of(spark, source), policy)


def title_demand_all_levels(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find shortages that appear only when a title's holds are summed across all levels."""
    return combine_hold_levels(SourceTables.of(spark, source), policy)
