"""Bucketed storage for ranked rows, so that group-level data can be joined without a shuffle."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from holdshelf.functions.arithmetic import floor_div
from holdshelf.operators.ranking import explode_range
from holdshelf.sources.workspace import with_bucket_spec, materialize

STRETCH_ROWS = 10_000


def _rank_range_index(rank: str) -> Column:
    return floor_div(col(rank) - 1, STRETCH_ROWS)


@dataclass(frozen=True)
class RankBucketLayout:
    """Bucketing scheme for rows with a 1-based ``rank`` within each group of an integer ``key``.

    A group's first rank range goes to its key's bucket, so a task that ranks groups mostly writes
    one file. Later ranges are salted, so no single group can skew a bucket.
    """

    key: str
    rank: str
    buckets: int

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        salt = when(col("_stretch") > 0, xxhash64("_stretch")).otherwise(0)
        salted_df = rows.withColumn("_scattered", col(self.key).bitwiseXOR(salt))
        return with_bucket_spec(salted_df, "_scattered", self.buckets)

    def cut(self, ranked_df: DataFrame) -> DataFrame:
        """Assign each ranked row a rank range and bucket key before it is written."""
        return self._bucketed(
            ranked_df.withColumn("_stretch", _rank_range_index(self.rank))
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` to match the bucketing of each group's first rank range."""
        return rows.repartition(self.buckets, self.key)

    def repeat(self, groups: DataFrame, size: str) -> DataFrame:
        """Replicate each group's row once per rank range covering its first ``size`` ranks."""
        groups = groups.filter(col(size) > 0).withColumn(
            "_further", _rank_range_index(size)
        )
        first_ranges = groups.withColumn("_stretch", lit(0).cast("long"))
        return first_ranges.union(explode_range(groups, "_further", "_stretch")).drop(
            "_further"
        )

    def materialize(self, replicated_df: DataFrame, label: str) -> DataFrame:
        """Write rows derived from :meth:`repeat` to the buckets of their rank ranges."""
        return materialize(
            self._bucketed(self.spread(replicated_df)).drop(self.key), label
        )

    @staticmethod
    def join(rows: DataFrame, entries: DataFrame) -> DataFrame:
        """Inner join the materialized ``rows`` and ``entries`` on salted key and rank range."""
        entries = entries.withColumnRenamed("_stretch", "_entry_stretch").hint(
            "shuffle_hash"
        )
        # A direct equality would become a second join key and make Spark shuffle both sides.
        is_same_range = col("_stretch") - col("_entry_stretch") == 0
        joined = rows.join(entries, "_scattered").filter(is_same_range)
        return joined.drop("_scattered", "_stretch", "_entry_stretch")
