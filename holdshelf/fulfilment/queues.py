"""Queue positions and ratio breaches for active holds on titles and volumes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, when

from holdshelf.functions.arithmetic import floor_div
from holdshelf.functions.dates import days_between, timestamp_lit
from holdshelf.functions.rules import queue_order, ratio_threshold
from holdshelf.operators.ranking import rank_in_groups
from holdshelf.plans.baseline import get_active_holds_for_records
from holdshelf.plans.records import get_baseline_records
from holdshelf.plans.reports import get_reported_titles
from holdshelf.plans.supply import with_active_copies
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.tables import Source, SourceTables


def assign_queue_positions(holds: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Add each hold's one-based ``queue_position`` and its record's ``queue_length``.

    The input is pruned to the id, record, placement time and ``extra_columns`` before sorting.
    """
    holds = holds.select("id", "record_id", "placed_gmt", *extra_columns)
    return rank_in_groups(
        holds, ["record_id"], queue_order(), "queue_position", "queue_length"
    )


def place_in_queues(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """Return each active hold's queue position and the number of loan cycles it must wait."""
    records = with_active_copies(get_baseline_records(tables), tables, policy)
    holds = get_active_holds_for_records(records, tables, policy)
    copy_count = nullif("count_active_copies", lit(0))
    rounds_to_wait = floor_div(col("queue_position") - 1, copy_count)
    return assign_queue_positions(holds, "count_active_copies").select(
        "id",
        "record_id",
        "queue_position",
        "queue_length",
        rounds_to_wait.alias("rounds_to_wait"),
    )


def find_breaching_holds(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """Return each reported title's first hold over the limit for its current copy count."""
    limits = get_reported_titles(tables, policy).select(
        "record_id",
        (col("total_count_copies") * ratio_threshold(policy)).alias("allowed_holds"),
    )
    age_days = days_between(col("placed_gmt"), timestamp_lit(policy.as_of))
    return (
        assign_queue_positions(
            get_active_holds_for_records(limits, tables, policy), "allowed_holds"
        )
        .filter(col("queue_position") == col("allowed_holds") + 1)
        .select(
            col("record_id").alias("bib_record_id"),
            "allowed_holds",
            col("id").alias("breach_hold_id"),
            col("placed_gmt").alias("breach_gmt"),
            when(age_days < 0, 0).otherwise(age_days).alias("days_in_breach"),
        )
    )


def hold_queue_positions(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each active hold's position in the queue for its title or volume."""
    return place_in_queues(SourceTables.of(spark, source), policy)


def ratio_breach_dates(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find the hold that pushed each reported title over its threshold, and how long ago."""
    return find_breaching_holds(SourceTables.of(spark, source), policy)
