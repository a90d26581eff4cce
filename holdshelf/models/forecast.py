"""Forecast each title's new holds for the next week from its hold history."""

from collections.abc import Sequence
from datetime import datetime, time, timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    floor,
    greatest,
    lit,
    struct,
)

from holdshelf.functions.dates import timestamp_lit
from holdshelf.models.features import feature_vector, with_prior
from holdshelf.plans.baseline import get_waiting_holds
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.tables import Source, SourceTables
from holdshelf.sources.workspace import materialize

_WEEK = timedelta(days=7)

# Lookback windows for the hold count features, as (start, end) offsets in weeks from a cutoff.
Spans = Sequence[tuple[int | None, int]]
# Tuned with validation_error.
PAST_SPANS = ((-1, 0), (-2, -1), (-4, -2), (-8, -4), (None, -8))


def _count_holds_by_span(cutoff: datetime, spans: Spans) -> Column:
    """Build an aggregate expression for hold counts relative to ``cutoff``.

    ``past`` has one count per span, ``so_far`` counts all holds before the cutoff, and ``coming``
    counts those in the following week.
    """

    def count_placed_between(start: int | None, end: int) -> Column:
        start_time = datetime.min if start is None else cutoff + start * _WEEK
        placed_at = col("placed_gmt")
        return count_if(
            (placed_at >= timestamp_lit(start_time))
            & (placed_at < timestamp_lit(cutoff + end * _WEEK))
        )

    return struct(
        array([count_placed_between(*span) for span in spans]).alias("past"),
        count_placed_between(None, 0).alias("so_far"),
        count_placed_between(0, 1).alias("coming"),
    )


def forecast_week(
    holds: DataFrame, cutoff: datetime, spans: Spans = PAST_SPANS
) -> DataFrame:
    """Return the next week's forecast and actual holds for each title held before ``cutoff``.

    A linear regression is trained to predict the last week before the cutoff from earlier history.
    Titles are weighted by inverse volume because the variance of counts grows with volume.
    The forecast is the approximate median of a Poisson distribution with the predicted mean.
    """
    title_counts = materialize(
        holds.filter(col("bib_record_id").isNotNull())
        .groupBy("bib_record_id")
        .agg(
            _count_holds_by_span(cutoff - _WEEK, spans).alias("earlier"),
            _count_holds_by_span(cutoff, spans).alias("now"),
        ),
        "weekly-holds",
    )

    def build_features(snapshot_col: str) -> DataFrame:
        snapshot = title_counts.select("bib_record_id", f"{snapshot_col}.*").filter(
            col("so_far") > 0
        )
        return snapshot.select(
            "*", feature_vector(col("past")[i] for i in range(len(spans)))
        )

    examples = build_features("earlier").withColumns(
        {"label": col("coming"), "weight": 1 / (col("so_far") + 1)}
    )
    estimator = LinearRegression(weightCol="weight", solver="normal", regParam=1e-6)
    model = estimator.fit(with_prior(examples, len(spans)))
    median = greatest(floor(col("prediction") + 1 / 3), lit(0))
    return model.transform(build_features("now")).select(
        "bib_record_id",
        col("past")[0].alias("previous_week_holds"),
        col("coming").alias("actual_holds"),
        median.cast("double").alias("forecast_holds"),
    )


def validation_error(holds: DataFrame, cutoff: datetime, spans: Spans) -> float | None:
    """Return the mean absolute error for the week before ``cutoff``, or None if it has no titles.

    Holds placed on or after the cutoff are ignored, so ``spans`` can be tuned without data leakage.
    """
    forecasts = forecast_week(holds, cutoff - _WEEK, spans)
    return forecasts.agg(
        avg(F.abs(col("forecast_holds") - col("actual_holds")))
    ).first()[0]


def title_demand_forecast(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Backtest each title's forecast against its actual holds over the last seven full days."""
    cutoff = datetime.combine(policy.as_of.date(), time.min) - _WEEK
    return forecast_week(get_waiting_holds(SourceTables.of(spark, source)), cutoff)
