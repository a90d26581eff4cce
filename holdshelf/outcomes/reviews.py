"""Evaluation of patron anomaly scores against staff account reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    sequence,
    try_divide,
)

from holdshelf.models.anomalies import score_patrons
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.tables import Source, SourceTables
from holdshelf.sources.workspace import materialize_with_metrics

_CLEARED = "cleared"
_CONFIRMED = ("automated", "abusive")
_MAX_THRESHOLD = 20


def evaluate_thresholds(scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute precision and recall at each integer ``threshold``, using only conclusive reviews.

    Among reviews of patrons who score at least the threshold, ``precision`` is the share that
    staff ``confirmed`` as automated or abusive. ``recall`` is that confirmed count as a share of
    all confirmed patrons with a score.
    """
    verdict = col("verdict_code")
    labelled = reviews.filter(verdict.isin(_CLEARED, *_CONFIRMED)).join(
        scores, "patron_record_id"
    )
    thresholds = sequence(
        lit(0), least(floor("score"), lit(_MAX_THRESHOLD)).cast("int")
    )
    is_confirmed = verdict != _CLEARED
    labelled, total_confirmed = materialize_with_metrics(
        labelled, "reviews", count_if(is_confirmed)
    )
    return (
        labelled.withColumn("threshold", explode(thresholds))
        .groupBy("threshold")
        .agg(count("*").alias("reviewed"), count_if(is_confirmed).alias("confirmed"))
        .withColumn("precision", col("confirmed") / col("reviewed"))
        .withColumn("recall", try_divide("confirmed", lit(total_confirmed)))
    )


def unusual_activity_backtest(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Backtest flagged accounts against staff verdicts at each score threshold.

    Scores are computed from the later export because staff reviewed the accounts after it.
    """
    tables = SourceTables.of(spark, source)
    scores = score_patrons(tables.replacing(hold_request=tables.later_holds), policy)
    return evaluate_thresholds(
        scores.select("patron_record_id", "score"), tables.reviews
    )
