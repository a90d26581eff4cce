"""Segment patrons by hold usage, for targeting reminders and hold limits."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, log1p

from holdshelf.insights.patrons import parked_hold_conditions
from holdshelf.models.features import feature_vector, standardize
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.tables import Source, SourceTables
from holdshelf.sources.workspace import materialize, materialize_with_metrics

# Restart k-means, up to the run limit, while the unexplained variance ratio exceeds this threshold.
_ACCEPTABLE_VARIANCE = 0.4
_MAX_KMEANS_RUNS = 5


def segment_patrons(
    holds: DataFrame, policy: HoldsPolicy, segment_count: int = 6
) -> DataFrame:
    """Return each patron's hold count, shares of parked holds and k-means ``segment``.

    Most patrons share one of a few feature profiles, so k-means is fitted on the distinct profiles,
    weighted by patron count. The number of profiles barely grows with the size of the library.
    """
    shares = {
        f"{reason}_share": count_if(condition) / count("*")
        for reason, condition in parked_hold_conditions(policy).items()
    }
    patrons = materialize(
        holds.filter(col("patron_record_id").isNotNull())
        .groupBy("patron_record_id")
        .agg(
            count("*").alias("holds"),
            *[share.alias(name) for name, share in shares.items()],
        ),
        "patron-habits",
    )
    feature_cols = {"holds": log1p("holds")} | {name: col(name) for name in shares}
    profiles, profile_count, patron_count = materialize_with_metrics(
        patrons.groupBy(*feature_cols).count(), "profiles", count("*"), F.sum("count")
    )
    if profile_count < 2:
        return patrons.withColumn("segment", lit(0))

    features = feature_vector(standardize(patrons, feature_cols).values())
    profiles = profiles.select(features, "count")
    models = []
    for seed in range(_MAX_KMEANS_RUNS):
        models.append(
            KMeans(k=segment_count, weightCol="count", seed=seed, tol=0.01).fit(
                profiles
            )
        )
        if models[-1].summary.trainingCost <= _ACCEPTABLE_VARIANCE * patron_count * len(
            feature_cols
        ):
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    best_model.setPredictionCol("segment")
    return best_model.transform(patrons.select("*", features)).drop("features")


def patron_segments(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Cluster patrons into six segments by how they use holds."""
    return segment_patrons(SourceTables.of(spark, source).holds, policy)
