"""Observed fill rates, time-to-fill curves and backtests of estimated fill dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    floor,
    inline,
    isnull,
    lit,
    product,
    struct,
    when,
)

from holdshelf.fulfilment.fill_dates import estimate_fill_dates
from holdshelf.functions.dates import timestamp_lit
from holdshelf.functions.rules import first_matching_rule
from holdshelf.outcomes.changes import OUTCOMES, UNKNOWN, Period, with_outcomes
from holdshelf.plans.baseline import get_waiting_holds
from holdshelf.plans.counts import build_counts
from holdshelf.plans.reports import with_problem_flags
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.tables import Source, SourceTables

# Staff report flags in descending severity; a hold is counted under its first matching flag.
_PROBLEM_FLAGS = ("no_active_copy", "over_ratio", "unfilled")


def compute_outcome_rates(
    tables: SourceTables, policy: HoldsPolicy, period: Period
) -> DataFrame:
    """Aggregate baseline hold outcomes by pickup branch and reported ``problem``."""
    flagged = with_problem_flags(
        get_waiting_holds(tables), build_counts(tables, policy), policy
    )
    problem = first_matching_rule(
        **{name: col(name) for name in _PROBLEM_FLAGS}, none=lit(True)
    )
    holds = flagged.select("id", "pickup_location_code", problem.alias("problem"))
    return (
        with_outcomes(holds, tables, period)
        .groupBy("pickup_location_code", "problem")
        .agg(
            count("*").alias("holds"),
            *[
                count_if(col("outcome") == name).alias(name)
                for name in (*OUTCOMES, UNKNOWN)
            ],
            count_if(isnull("outcome")).alias("waiting"),
        )
        .withColumn("fill_rate", col("filled") / col("holds"))
        .withColumn("cancellation_rate", col("cancelled") / col("holds"))
    )


def estimate_survival(
    tables: SourceTables, policy: HoldsPolicy, period: Period
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of unfilled holds by material type and age.

    Each hold is observed from its age at the start of the period (left truncation) until it
    closes or the period ends, so old holds do not bias the early ages. Holds with an unknown
    outcome are excluded. The at-risk count is a cumulative sum of entries and exits,
    pre-aggregated to one row per material type and day.
    """
    holds = get_waiting_holds(tables).filter(
        col("placed_gmt") <= timestamp_lit(policy.as_of)
    )
    cohort = with_outcomes(holds.select("id", "bcode2", "placed_gmt"), tables, period)
    placed_date = col("placed_gmt").cast("date")
    entry_age = datediff(lit(period.start), placed_date)
    exit_age = datediff(coalesce("closed_date", lit(period.end)), placed_date)
    events = [
        struct(
            age.alias("age_days"),
            lit(delta).alias("step"),
            lit(is_fill).alias("is_fill"),
        )
        for age, delta, is_fill in (
            (entry_age, 1, False),
            (exit_age, 0, col("outcome") == "filled"),
            (exit_age + 1, -1, False),
        )
    ]
    age_window = Window.partitionBy("bcode2").orderBy("age_days")
    hazard = col("filled") / col("at_risk")
    return (
        cohort.filter(~col("outcome").eqNullSafe(UNKNOWN))
        .select("bcode2", inline(array(*events)))
        .groupBy("bcode2", "age_days")
        .agg(F.sum("step").alias("step"), count_if("is_fill").alias("filled"))
        .select(
            "bcode2",
            "age_days",
            F.sum("step").over(age_window).alias("at_risk"),
            "filled",
        )
        .filter(col("filled") > 0)
        .withColumn("share_unfilled", product(1 - hazard).over(age_window))
    )


def evaluate_fill_estimates(
    estimates: DataFrame, tables: SourceTables, period: Period
) -> DataFrame:
    """Compare each ``estimated_fill_date`` with the actual outcome, by ``basis`` and weeks ahead.

    The error is the actual fill date minus the estimate, in days. A hold is ``missed`` if it is
    still waiting and its estimated date is before the end of the period.
    """
    estimate = col("estimated_fill_date")
    outcome = col("outcome")
    non_null_estimates = estimates.filter(estimate.isNotNull()).select(
        "id", "basis", estimate
    )
    weeks_ahead = floor(datediff(estimate, lit(period.start)) / 7).cast("int")
    error_days = when(outcome == "filled", datediff("closed_date", estimate))
    return (
        with_outcomes(non_null_estimates, tables, period)
        .groupBy("basis", weeks_ahead.alias("weeks_ahead"))
        .agg(
            count("*").alias("holds"),
            count_if(outcome == "filled").alias("filled"),
            count_if(outcome != "filled").alias("otherwise_gone"),
            count_if(outcome.isNull()).alias("waiting"),
            count_if(outcome.isNull() & (estimate < period.end)).alias("missed"),
            count_if(F.abs(error_days) <= 7).alias("within_week"),
            avg(error_days).alias("mean_error_days"),
            avg(F.abs(error_days)).alias("mean_absolute_error_days"),
        )
    )


def hold_outcome_rates(
    spark: SparkSession,
    source: Source,
    policy: HoldsPolicy = DEFAULT_POLICY,
    later_day: date | None = None,
) -> DataFrame:
    """Compute fill and cancellation rates per branch for reported and unreported holds."""
    return compute_outcome_rates(
        SourceTables.of(spark, source), policy, Period.after(policy, later_day)
    )


def time_to_fill_curve(
    spark: SparkSession,
    source: Source,
    policy: HoldsPolicy = DEFAULT_POLICY,
    later_day: date | None = None,
) -> DataFrame:
    """Estimate the probability that a hold is still unfilled, by material type and age in days."""
    tables = SourceTables.of(spark, source)
    return estimate_survival(tables, policy, Period.after(policy, later_day))


def fill_estimate_backtest(
    spark: SparkSession,
    source: Source,
    policy: HoldsPolicy = DEFAULT_POLICY,
    later_day: date | None = None,
) -> DataFrame:
    """Backtest estimated fill dates against actual fill dates, by forecast horizon."""
    tables = SourceTables.of(spark, source)
    period = Period.after(policy, later_day)
    return evaluate_fill_estimates(estimate_fill_dates(tables, policy), tables, period)
