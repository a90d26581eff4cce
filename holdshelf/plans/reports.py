"""The three staff reports: high holds-to-copies ratio, unfilled holds and no active copies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest

from holdshelf.functions.arithmetic import coalesce_zero
from holdshelf.functions.dates import days_between, timestamp_lit
from holdshelf.functions.keys import display_key
from holdshelf.functions.rules import (
    has_record_type,
    holds_per_copy,
    is_true,
    is_over_threshold,
    is_unfilled,
    delay_end_time,
    total_copies,
)
from holdshelf.operators.joins import lookup
from holdshelf.plans.baseline import (
    build_baseline,
    filter_qualifying_holds,
    with_patron_data,
)
from holdshelf.plans.counts import build_counts
from holdshelf.plans.records import resolve_records, with_volume_labels
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.schemas import TITLE, VOLUME
from holdshelf.sources.tables import Source, SourceTables
from holdshelf.sources.workspace import stage

RATIO_COLUMNS = (
    "count_active_holds",
    "count_active_copies",
    "count_copies_on_order",
    "total_count_copies",
    "ratio_holds_to_copies",
    "bcode2",
)


def _title_key() -> Column:
    return display_key(col("bib_record_id")).alias("bib_num")


def lacks_active_copy() -> Column:
    """Return whether a record has active holds but no active copies, ignoring copies on order."""
    return (col("count_active_holds") > 0) & (col("count_active_copies") == 0)


def with_ratio(counts: DataFrame) -> DataFrame:
    """Add total copies and the holds-to-copies ratio, and fill null order counts with 0."""
    return counts.withColumns(
        {
            "count_copies_on_order": coalesce_zero("count_copies_on_order"),
            "total_count_copies": total_copies(),
            "ratio_holds_to_copies": holds_per_copy(
                col("count_active_holds"), total_copies()
            ),
        }
    )


def filter_over_threshold(counts: DataFrame, policy: HoldsPolicy) -> DataFrame:
    """Filter ``counts`` to rows over the holds-to-copies threshold and add their ratio."""
    return with_ratio(counts.filter(is_over_threshold(policy)))


def get_reported_titles(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """Return the titles in the ratio report with their counts, unsorted, for downstream jobs."""
    return filter_over_threshold(build_counts(tables, policy, [TITLE]), policy)


def report_titles(counts: DataFrame, policy: HoldsPolicy) -> DataFrame:
    """Build the ratio report from title ``counts``, ordered by material type and title."""
    return (
        filter_over_threshold(counts, policy)
        .select(_title_key(), *RATIO_COLUMNS, "bib_record_id", "record_id")
        .orderBy("bcode2", "bib_record_id")
    )


def report_volumes(
    counts: DataFrame, tables: SourceTables, policy: HoldsPolicy
) -> DataFrame:
    """Build the ratio report from volume ``counts``, ordered by title and volume.

    A volume appears once for each of its labels, or once with a null label if it has none.
    """
    return (
        with_volume_labels(filter_over_threshold(counts, policy), tables)
        .orderBy("bib_record_id", "record_id", "label")
        .select(
            _title_key(),
            display_key(col("record_id")).alias("vol_num"),
            col("label").alias("vol"),
            *RATIO_COLUMNS,
        )
    )


def report_unfilled(
    baseline: DataFrame, policy: HoldsPolicy, *extra_cols: str
) -> DataFrame:
    """Return the holds that exceed the policy's wait limit, for all patrons and material types.

    ``unfilled_after_delay`` is true if the wait still exceeds the limit after excluding the
    patron's requested delay. Baseline columns in ``extra_cols`` are appended to the output.
    """
    cutoff = timestamp_lit(policy.days_ago(policy.unfilled_days))
    unfilled_after_delay = coalesce(
        delay_end_time() < cutoff, ~is_true(col("delay_days") > 0)
    )
    return baseline.filter(is_unfilled(policy)).select(
        "id",
        _title_key(),
        "record_id",
        "record_type_code",
        "patron_record_id",
        "patron_home_library_code",
        "placed_gmt",
        days_between(col("placed_gmt"), timestamp_lit(policy.as_of)).alias(
            "days_waiting"
        ),
        unfilled_after_delay.alias("unfilled_after_delay"),
        *extra_cols,
    )


def report_no_active_copies(counts: DataFrame) -> DataFrame:
    """Return the titles and volumes that have active holds but no active copies."""
    return counts.filter(lacks_active_copy()).select(
        _title_key(),
        "record_id",
        "record_type_code",
        "bcode2",
        "count_active_holds",
        coalesce_zero("count_copies_on_order"),
    )


def build_remaining_holds(tables: SourceTables, title_report: DataFrame) -> DataFrame:
    """Build the baseline excluding holds on reported titles. Holds on their volumes are kept."""
    records = resolve_records(tables).join(title_report, "record_id", "left_anti")
    return with_patron_data(
        filter_qualifying_holds(tables.holds, records), tables.patrons
    )


def with_problem_flags(
    baseline: DataFrame, counts: DataFrame, policy: HoldsPolicy
) -> DataFrame:
    """Add one flag per report to each hold: ``over_ratio``, ``unfilled`` and ``no_active_copy``.

    A hold on a title that is over its threshold is not also flagged as unfilled.
    """
    problem_records = counts.select(
        "record_id",
        is_over_threshold(policy).alias("over_ratio"),
        lacks_active_copy().alias("no_active_copy"),
    ).filter(col("over_ratio") | col("no_active_copy"))
    over_ratio = is_true(col("over_ratio"))
    return lookup(baseline, problem_records, "record_id", "left").withColumns(
        {
            "over_ratio": over_ratio,
            "unfilled": is_true(
                is_unfilled(policy) & ~(over_ratio & has_record_type(TITLE))
            ),
            "no_active_copy": is_true(col("no_active_copy")),
        }
    )


def flag_problem_holds(
    baseline: DataFrame, counts: DataFrame, policy: HoldsPolicy
) -> DataFrame:
    """Return one row per hold covered by any of the three reports, with one flag per report."""
    flags = ("over_ratio", "unfilled", "no_active_copy")
    flagged = with_problem_flags(baseline, counts, policy).filter(greatest(*flags))
    return flagged.select(
        "id", "record_id", "bib_record_id", "patron_record_id", *flags
    )


def bib_ratio_report(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Report the titles with too many active holds for their active and ordered copies."""
    tables = SourceTables.of(spark, source)
    return report_titles(build_counts(tables, policy, [TITLE]), policy)


def volume_ratio_report(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Report the volumes over the holds-to-copies threshold, with their labels."""
    tables = SourceTables.of(spark, source)
    return report_volumes(build_counts(tables, policy, [VOLUME]), tables, policy)


def unfilled_holds(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Report the holds that have waited longer than the policy allows."""
    return report_unfilled(build_baseline(SourceTables.of(spark, source)), policy)


def holds_without_active_copies(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Report the titles and volumes that have active holds but no active copy."""
    return report_no_active_copies(build_counts(SourceTables.of(spark, source), policy))


def remaining_holds(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Exclude holds on reported titles from the baseline and stage the rest as a session table."""
    tables = SourceTables.of(spark, source)
    return stage(
        build_remaining_holds(tables, get_reported_titles(tables, policy)),
        "remaining_holds",
    )
