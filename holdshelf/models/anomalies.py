"""Detect patrons whose holds look automated or abusive and may distort the ratio reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    lit,
    log1p,
    pmod,
    sqrt,
    when,
)

from holdshelf.functions.dates import time_bucket
from holdshelf.functions.rules import first_matching_rule, is_active_patron, is_true
from holdshelf.models.features import standardize
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.tables import Source, SourceTables
from holdshelf.sources.workspace import materialize, materialize_with_metrics

ANOMALY_THRESHOLD = 6.0

_QUIET_HOURS = 5

# Signal name -> source column, scored either as a count or as a share of the patron's holds.
_COUNT_SIGNALS = {
    "volume": "holds",
    "bursts": "busiest_hour_holds",
    "branches": "pickup_branches",
}
_SHARE_SIGNALS = {
    "repeats": "repeated_holds",
    "parking": "frozen_holds",
    "odd_hours": "quiet_hour_holds",
}


def _measure_activity(holds: DataFrame) -> DataFrame:
    """Aggregate the per-patron counts used by the anomaly signals.

    Quiet hours are the hours of the day with the least hold activity across the library. They are
    derived from the data, so they work in any time zone.
    """
    holds = holds.filter(col("patron_record_id").isNotNull())
    hourly_counts = materialize(
        holds.filter(isnotnull("placed_gmt"))
        .groupBy("patron_record_id", time_bucket(col("placed_gmt"), 3600).alias("hour"))
        .count(),
        "hourly-holds",
    )
    hour_of_day = pmod("hour", lit(24))
    activity_by_hour = dict(
        hourly_counts.groupBy(hour_of_day).agg(count("*")).collect()
    )
    quiet_hours = sorted(range(24), key=lambda hour: activity_by_hour.get(hour, 0))[
        :_QUIET_HOURS
    ]
    quiet_holds = when(hour_of_day.isin(quiet_hours), col("count")).otherwise(0)
    timing_stats = hourly_counts.groupBy("patron_record_id").agg(
        F.max("count").alias("busiest_hour_holds"),
        F.sum(quiet_holds).alias("quiet_hour_holds"),
    )
    totals = holds.groupBy("patron_record_id").agg(
        count("*").alias("holds"),
        (count("record_id") - count_distinct("record_id")).alias("repeated_holds"),
        count_if("is_frozen").alias("frozen_holds"),
        count_distinct("pickup_location_code").alias("pickup_branches"),
    )
    return totals.join(timing_stats, "patron_record_id", "left").fillna(0)


def _share_z_score(count_col: str, baseline_share: float) -> Column:
    """Return the z-score of ``count_col`` against the count expected from ``baseline_share``."""
    expected = col("holds") * baseline_share
    return (col(count_col) - expected) / sqrt(expected * (1 - baseline_share) + 1)


def score_patrons(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """Return each patron's activity with an anomaly ``score``, ``main_signal`` and ``is_unusual``.

    Six z-scores compare each patron with the population: total holds, peak holds per hour, pickup
    branches, and the shares of holds that are repeated, frozen or placed during quiet hours. The
    score is the L2 norm of the positive z-scores.
    """
    activity, *baseline_shares = materialize_with_metrics(
        _measure_activity(tables.holds),
        "activity",
        *[F.sum(count_col) / F.sum("holds") for count_col in _SHARE_SIGNALS.values()],
    )
    signals = standardize(
        activity, {name: log1p(count_col) for name, count_col in _COUNT_SIGNALS.items()}
    )
    for (name, count_col), share in zip(
        _SHARE_SIGNALS.items(), baseline_shares, strict=True
    ):
        signals[name] = _share_z_score(count_col, share or 0)

    score = sqrt(sum(greatest(name, lit(0)) ** 2 for name in signals))
    max_z_score = greatest(*signals)
    main_signal_rules = {
        name: (max_z_score > 0) & (col(name) == max_z_score) for name in signals
    }
    patron_types = tables.patrons.select(
        col("record_id").alias("patron_record_id"), "ptype_code"
    )
    return (
        activity.withColumns(signals)
        .join(patron_types, "patron_record_id", "left")
        .select(
            *activity.columns,
            "ptype_code",
            is_true(is_active_patron(col("ptype_code"), policy)).alias(
                "counts_as_demand"
            ),
            F.round(score, 6).alias("score"),
            first_matching_rule(**main_signal_rules).alias("main_signal"),
            (score >= ANOMALY_THRESHOLD).alias("is_unusual"),
        )
    )


def unusual_patron_activity(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Score each patron's hold activity for signs of automation or abuse."""
    return score_patrons(SourceTables.of(spark, source), policy)
