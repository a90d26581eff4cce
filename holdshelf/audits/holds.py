"""Audits of holds that count as demand but are unlikely to be picked up."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from holdshelf.functions.dates import timestamp_lit, seconds_between
from holdshelf.functions.rules import (
    first_in_queue,
    is_active_patron,
    is_local_unfrozen,
    is_over_threshold,
    is_true,
)
from holdshelf.operators.joins import lookup
from holdshelf.plans.baseline import get_holds_for_records, of_active_patrons
from holdshelf.plans.counts import with_supply
from holdshelf.plans.records import get_baseline_records
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.tables import Source, SourceTables


def find_surplus_holds(holds: DataFrame) -> DataFrame:
    """Return duplicate holds per patron and record, excluding the first in queue (``kept_id``)."""
    dedup_keys = ["patron_record_id", "record_id"]
    holds = holds.select("id", *dedup_keys, "placed_gmt")
    duplicate_groups = (
        holds.groupBy(*dedup_keys)
        .agg(first_in_queue().alias("kept"), count("*").alias("holds"))
        .filter(col("holds") > 1)
    )
    gap_seconds = seconds_between(col("kept.placed_gmt"), col("placed_gmt"))
    return (
        lookup(holds, duplicate_groups, dedup_keys)
        .filter(col("id") != col("kept.id"))
        .select(
            "id",
            *dedup_keys,
            col("kept.id").alias("kept_id"),
            gap_seconds.alias("seconds_after_kept")
        )
    )


def find_lapsed_patrons(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """Return patrons with active holds whose card is expired, blocked or dormant."""
    as_of = timestamp_lit(policy.as_of)
    dormancy_cutoff = timestamp_lit(policy.days_ago(policy.dormant_days))
    lapsed_patrons = (
        tables.patrons.filter(is_active_patron(col("ptype_code"), policy))
        .select(
            col("record_id").alias("patron_record_id"),
            col("home_library_code").alias("patron_home_library_code"),
            col("owed_amt").alias("patron_owed_amt"),
            is_true(col("expiration_date_gmt") < as_of).alias("is_expired"),
            is_true(col("block_until_date_gmt") > as_of).alias("is_blocked"),
            is_true(col("activity_gmt") < dormancy_cutoff).alias("is_dormant"),
        )
        .filter(col("is_expired") | col("is_blocked") | col("is_dormant"))
    )
    lapsed_patron_holds = lookup(
        tables.holds, lapsed_patrons, "patron_record_id", "left_semi"
    )
    demand = (
        get_holds_for_records(get_baseline_records(tables), lapsed_patron_holds)
        .groupBy("patron_record_id")
        .agg(
            count("*").alias("active_holds"),
            count_distinct("bib_record_id").alias("titles"),
        )
    )
    return lapsed_patrons.join(demand, "patron_record_id")


def count_expired_demand(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """Return baseline records with active holds that expired before the as-of date.

    ``is_false_alarm`` flags records that are on a ratio report only because of expired holds.
    """
    has_expired = col("expires_gmt").cast("date") < policy.as_of.date()
    demand = (
        of_active_patrons(tables.holds.filter(is_local_unfrozen()), tables, policy)
        .groupBy("record_id")
        .agg(
            count("*").alias("count_active_holds"),
            count_if(has_expired).alias("expired"),
        )
        .filter(col("expired") > 0)
        .withColumn("still_wanted", col("count_active_holds") - col("expired"))
        .join(get_baseline_records(tables), "record_id")
    )
    is_reported = is_over_threshold(policy)
    return with_supply(demand, tables, policy).select(
        "record_id",
        "record_type_code",
        "bib_record_id",
        "count_active_holds",
        col("expired").alias("expired_holds"),
        is_reported.alias("is_reported"),
        (is_reported & ~is_over_threshold(policy, "still_wanted")).alias(
            "is_false_alarm"
        ),
    )


def duplicate_patron_holds(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate holds placed by the same patron on the same record."""
    return find_surplus_holds(SourceTables.of(spark, source).holds)


def holds_of_lapsed_patrons(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find patrons whose holds count as demand although their card has lapsed."""
    return find_lapsed_patrons(SourceTables.of(spark, source), policy)


def expired_hold_demand(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find records whose demand includes expired holds, and flag the resulting false positives."""
    return count_expired_demand(SourceTables.of(spark, source), policy)
