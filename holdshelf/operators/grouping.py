"""Per-group operations that keep the number of rows per task bounded as the table grows.

Adaptive query execution (AQE) sizes tasks by compressed bytes. Rows of a few ids take about twenty
times that space in a hash table, so aggregations with nearly as many groups as rows are
partitioned by row count instead.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from holdshelf.operators.joins import lookup

ROWS_PER_TASK = 500_000
_BUCKETS_PER_TASK = 16
_FIRST_BUCKETS = 4_096

Transform = Callable[[DataFrame], DataFrame]


class SkewStats(NamedTuple):
    """A row count and a predicate matching the groups too large for one task, if there are any."""

    size: int
    is_crowded: Column | None = None


def estimate_task_count(spark: SparkSession, size: int) -> int:
    """Estimate the task count for about ``size`` rows: one, or enough to keep every core busy."""
    if size <= ROWS_PER_TASK:
        return 1
    return max(spark.sparkContext.defaultParallelism, size // ROWS_PER_TASK + 1)


def spread_by_size(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for an estimated ``size`` rows, unless they fit in one task."""
    if size <= ROWS_PER_TASK:
        return rows
    return rows.repartition(estimate_task_count(rows.sparkSession, size), *keys)


def compute_skew_stats(
    rows: DataFrame, keys: Sequence[str], weight: Column | int = 1
) -> SkewStats:
    """Detect skew by counting ``rows``, weighted by ``weight``, per hash bucket of ``keys``.

    One pass yields both the total size and the skewed buckets. A second pass with more buckets runs
    only if there is skew and the table is so large that skewed buckets also hold many other groups.
    """
    key_hash = xxhash64(*keys)
    weighted_count = F.sum(lit(weight)).alias("total")
    bucket = pmod(key_hash, lit(_FIRST_BUCKETS))
    bucket_counts = rows.groupBy(bucket).agg(weighted_count).collect()
    size = sum(row.total for row in bucket_counts)
    skewed = [row for row in bucket_counts if row.total > ROWS_PER_TASK]
    if (
        skewed
        and (num_buckets := size * _BUCKETS_PER_TASK // ROWS_PER_TASK) > _FIRST_BUCKETS
    ):
        bucket = pmod(key_hash, lit(num_buckets))
        skewed = (
            rows.groupBy(bucket)
            .agg(weighted_count)
            .filter(col("total") > ROWS_PER_TASK)
            .collect()
        )
    return SkewStats(
        size, bucket.isin([bucket_id for bucket_id, _ in skewed]) if skewed else None
    )


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Transform,
    skew_transform: Transform | None = None,
    origin: DataFrame | SkewStats | None = None,
    growth: int = 1,
) -> DataFrame:
    """Apply ``transform`` after one balanced shuffle on ``keys``.

    ``transform`` must process each group independently. Groups too large for one task skip the
    shuffle, along with the few that share their hash bucket. They are passed as is to
    ``skew_transform``, or by default to ``transform``, which must then be able to split a group.

    The groups are counted first, so ``rows`` should be materialized. Otherwise, pass as ``origin``
    either precomputed :class:`SkewStats` or a materialized DataFrame with the same keys, where each
    row yields about ``growth`` of the input rows.
    """
    origin = rows if origin is None else origin
    size, is_skewed = (
        origin
        if isinstance(origin, SkewStats)
        else compute_skew_stats(origin, keys, growth)
    )
    if is_skewed is None:
        return transform(spread_by_size(rows, size, *keys))
    unskewed_result = transform(spread_by_size(rows.filter(~is_skewed), size, *keys))
    return unskewed_result.unionByName(
        (skew_transform or transform)(rows.filter(is_skewed))
    )


def with_aggregate(
    rows: DataFrame,
    key: str,
    name: str,
    aggregate: Column,
    origin: DataFrame | SkewStats,
) -> DataFrame:
    """Add each group's ``aggregate`` to its rows. ``key`` must be a non-null integer column.

    This takes one shuffle, which downstream steps on the same key reuse. Only skewed groups,
    detected as in :func:`apply_per_group`, are aggregated separately and joined back.
    """
    return apply_per_group(
        rows,
        [key],
        lambda df: df.withColumn(name, aggregate.over(Window.partitionBy(key))),
        lambda skewed_df: lookup(
            skewed_df, skewed_df.groupBy(key).agg(aggregate.alias(name)), key
        ),
        origin,
    )
