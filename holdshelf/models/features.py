"""Feature engineering helpers for Spark ML estimators."""

from collections.abc import Iterable, Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, lit, stddev_pop

# A standard deviation below this is treated as floating-point noise on a constant feature.
_MIN_STDDEV = 1e-12


def feature_vector(features: Iterable[Column]) -> Column:
    """Assemble numeric and boolean columns into a ``features`` vector, filling nulls with 0."""
    values = [coalesce(feature.cast("double"), lit(0.0)) for feature in features]
    return array_to_vector(array(values)).alias("features")


def standardize(df: DataFrame, features: Mapping[str, Column]) -> dict[str, Column]:
    """Scale each feature to zero mean and unit variance over ``df``. Constant features become 0."""
    moments = df.agg(*[array(avg(c), stddev_pop(c)) for c in features.values()]).first()
    return {
        name: (feature - mean) / stddev if (stddev or 0) > _MIN_STDDEV else lit(0.0)
        for (name, feature), (mean, stddev) in zip(
            features.items(), moments, strict=True
        )
    }


def with_prior(examples: DataFrame, feature_count: int) -> DataFrame:
    """Add two examples with near-zero weight, labelled 0 and 1, so that any input can be fitted."""
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        feature_vector([lit(0)] * feature_count),
        col("id").cast("double").alias("label"),
        lit(1e-3).alias("weight"),
    )
    return examples.select(prior.columns).unionByName(prior)
