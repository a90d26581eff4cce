"""Hash-partitioned tables that use partition pruning to look up keys without a full scan."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, count, inline, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from holdshelf.sources import files
from holdshelf.sources.workspace import materialize_with_metrics, new_temp_path, release

ROWS_PER_PART = 1_000_000


def _partition_id(located_by: Sequence[str], parts: int) -> Column:
    return pmod(xxhash64(*located_by), lit(parts)).alias("part")


def _write_and_count(rows: DataFrame, path: str, **options: str) -> int:
    observation = Observation()
    rows.observe(observation, count("*").alias("rows")).write.parquet(path, **options)
    return observation.get["rows"]


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table hash-partitioned on the ``located_by`` columns into ``parts`` partitions.

    The partition count scales with table size, so the cost of a key lookup stays constant.
    """

    spark: SparkSession
    schema: StructType
    located_by: Sequence[str]
    path: str
    parts: int
    # Partition IDs to read after pruning, or None to read all partitions.
    wanted: Sequence[int] | None = None

    @classmethod
    def write(
        cls, rows: DataFrame, located_by: Sequence[str], path: str, size: int
    ) -> tuple[Self, int]:
        """Write ``rows`` (at most ``size``) to a new ``path``; return the table and row count."""
        parts = size // ROWS_PER_PART + 1
        partitioned = rows.select("*", _partition_id(located_by, parts))
        partitioned = (
            partitioned.hint("rebalance", "part") if parts > 1 else partitioned
        )
        row_count = _write_and_count(partitioned, path, partitionBy="part")
        return cls(rows.sparkSession, rows.schema, located_by, path, parts), row_count

    @classmethod
    def of(cls, rows: DataFrame, *located_by: str) -> Self:
        """Write ``rows`` to a temporary partitioned table for this run."""
        materialized, size = materialize_with_metrics(rows, "unparted", count("*"))
        table, _ = cls.write(
            materialized, located_by, new_temp_path(rows.sparkSession, "parted"), size
        )
        release(materialized)
        return table

    def append(self, rows: DataFrame) -> int:
        """Append ``rows`` to a single-partition table with zstd compression and no shuffle or sort.

        Returns the number of rows written.
        """
        if self.parts != 1:
            raise ValueError(
                f"Cannot append to {self.path}, which has {self.parts} parts"
            )
        return _write_and_count(
            rows, f"{self.path}/part=0", mode="append", compression="zstd"
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the partitions that the rows in ``keys`` hash to."""
        paths = [self.path]
        (table,) = prune_partitions([self], keys)
        if table.wanted is not None:
            partition_paths = [
                f"{self.path}/part={partition_id}" for partition_id in table.wanted
            ]
            paths = [
                path for path in partition_paths if files.glob_paths(self.spark, path)
            ]
        rows = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return rows.drop("part")


def prune_partitions(
    tables: Sequence[PartitionedTable], keys: DataFrame | None
) -> Sequence[PartitionedTable]:
    """Prune tables that share a partition key to the partitions for ``keys``, in one pass."""
    partition_counts = sorted({table.parts for table in tables})
    if keys is None or partition_counts == [1]:
        return tables
    partition_exprs = [
        struct(lit(n).alias("of"), _partition_id(tables[0].located_by, n))
        for n in partition_counts
    ]
    matched_partitions = (
        keys.select(inline(array(*partition_exprs))).distinct().collect()
    )
    return [
        replace(
            table,
            wanted=[row.part for row in matched_partitions if row.of == table.parts],
        )
        for table in tables
    ]
