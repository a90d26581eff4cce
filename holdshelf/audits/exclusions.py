"""Audits that explain why holds and titles are excluded from the ratio reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from holdshelf.functions.arithmetic import coalesce_zero
from holdshelf.functions.rules import (
    first_matching_rule,
    is_false,
    is_local,
    is_local_unfrozen,
    is_over_threshold,
    is_reportable_material,
    ratio_threshold,
)
from holdshelf.plans.baseline import get_holds_for_records
from holdshelf.plans.counts import flag_active
from holdshelf.plans.records import resolve_records
from holdshelf.plans.supply import with_ordered_copies, with_title_copies
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.schemas import TITLE
from holdshelf.sources.tables import Source, SourceTables


def explain_titles(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """Classify each title that has a title-level hold by the first matching reporting rule."""
    hold_counts = (
        flag_active(tables.holds, tables, policy)
        .groupBy("record_id")
        .agg(
            count("*").alias("all_holds"),
            count_if(is_local_unfrozen()).alias("count_holds"),
            count_if(is_local_unfrozen() & col("is_active")).alias(
                "count_active_holds"
            ),
        )
    )
    titles = hold_counts.join(resolve_records(tables, [TITLE]), "record_id")
    title_counts = with_ordered_copies(
        with_title_copies(titles, tables, policy), tables, policy
    )
    active_holds = col("count_active_holds")
    active_copies = col("count_active_copies")
    verdict = first_matching_rule(
        no_title_row=col("is_catalogued").isNull(),
        uncatalogued=~col("is_catalogued"),
        excluded_material=~is_reportable_material(policy),
        no_baseline_hold=col("count_holds") == 0,
        no_active_hold=active_holds == 0,
        no_active_copy=active_copies == 0,
        reported=is_over_threshold(policy),
        covered_by_orders=active_holds > active_copies * ratio_threshold(policy),
        within_threshold=lit(True),
    )
    return title_counts.select("bib_record_id", "all_holds", verdict.alias("verdict"))


def _hold_outcome_conditions(policy: HoldsPolicy) -> dict[str, Column]:
    return {
        "record_type": col("record_type_code").isNull(),
        "inter_library": ~col("is_local"),
        "frozen": ~col("is_unfrozen"),
        "no_title": col("is_catalogued").isNull(),
        "uncatalogued": ~col("is_catalogued"),
        "material": ~is_reportable_material(policy),
        "counted": col("is_active"),
        "patron_type": lit(True),
    }


def count_exclusions(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """Return the count and share of holds per outcome: first matching exclusion, or ``counted``."""
    outcomes = _hold_outcome_conditions(policy)
    totals = (
        flag_active(tables.holds, tables, policy)
        .groupBy(
            "record_id",
            is_local().alias("is_local"),
            is_false("is_frozen").alias("is_unfrozen"),
            "is_active",
        )
        .count()
        .join(resolve_records(tables), "record_id", "left")
        .select(first_matching_rule(**outcomes).alias("outcome"), "count")
        .agg(
            F.sum("count").alias("all_holds"),
            *[
                F.sum(when(col("outcome") == o, col("count"))).alias(o)
                for o in outcomes
            ],
        )
    )
    return (
        totals.unpivot("all_holds", list(outcomes), "outcome", "holds")
        .filter(col("holds").isNotNull())
        .select("outcome", "holds", (col("holds") / col("all_holds")).alias("share"))
    )


def count_uncatalogued_demand(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """Count holds per title that are excluded only because the title has no cataloguing date."""
    demand = (
        get_holds_for_records(
            resolve_records(tables).filter(~col("is_catalogued")), tables.holds
        )
        .groupBy("bib_record_id", "bcode2")
        .agg(
            count("*").alias("holds"),
            count_distinct("patron_record_id").alias("patrons"),
            F.min("placed_gmt").alias("oldest_placed_gmt"),
        )
    )
    with_orders = with_ordered_copies(demand, tables, policy)
    return with_orders.withColumn(
        "count_copies_on_order", coalesce_zero("count_copies_on_order")
    )


def explain_unreported_titles(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Explain why each title with holds is included in or excluded from the ratio report."""
    return explain_titles(SourceTables.of(spark, source), policy)


def baseline_exclusion_funnel(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Reconcile the holds in the source table with the counts used by the reports."""
    return count_exclusions(SourceTables.of(spark, source), policy)


def uncatalogued_title_demand(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """List uncatalogued titles that already have holds, for cataloguers to review."""
    return count_uncatalogued_demand(SourceTables.of(spark, source), policy)
