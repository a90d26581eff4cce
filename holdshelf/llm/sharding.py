"""Deterministic shuffling into balanced shards, using a Feistel permutation of row numbers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, floor

from holdshelf.llm.arrays import splitmix64, struct_array
from holdshelf.llm.columns import row_key, unique_column_name, with_struct_fields
from holdshelf.llm.twins import disambiguate_duplicate_rows
from holdshelf.operators.ranking import rank_in_groups
from holdshelf.sources.workspace import materialize_with_metrics

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class ShardLayout:
    """An invertible mapping from row numbers to (shard, slot) pairs that needs no lookup table.

    A Feistel network permutes the integers of the smallest even bit width that covers ``rows``.
    Reapplying it to out-of-range results (cycle walking) restricts the permutation to valid row
    numbers. The permuted numbers are assigned to shards round-robin.
    """

    rows: int
    shards: int
    seed: int = 0

    def place(self, row_numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and slot of each row number. All three are zero-based."""
        slot, shard = np.divmod(
            self._walk(row_numbers, self._round_keys()), self.shards
        )
        return shard, slot

    def row_number(self, shard: np.ndarray, slot: np.ndarray) -> np.ndarray:
        """Return the row number assigned to each (shard, slot) pair."""
        return self._walk(slot * self.shards + shard, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        seeds = splitmix64(np.full(_FEISTEL_ROUNDS, self.seed % (1 << 64), np.uint64))
        return splitmix64(seeds + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64))

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = indices.astype(np.uint64)
        if (values >= self.rows).any():
            raise ValueError(f"A layout of {self.rows} rows has no such row or place")
        half_bits = max(((self.rows - 1).bit_length() + 1) // 2, 1)
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ splitmix64(right ^ key) & mask
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.rows]
        return values.view(np.int64)


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``, giving each row a unique shuffled position with no gaps.

    Shard sizes differ by at most one row. Rows are numbered in id order, so assignments depend on
    the rows and the seed, not on file layout or partitioning. Null, empty, long and duplicate texts
    get no special treatment. Null ids sort first, ties on id are broken by row hash, and each
    duplicate row gets its own position. Empty input gives empty output. Existing columns are
    preserved unless they share a name with an added column.
    """
    if shards < 1:
        raise ValueError(f"There must be at least one shard, not {shards}")
    docs = disambiguate_duplicate_rows(docs, tiebreaker_col := unique_column_name(docs))
    keys, row_count = materialize_with_metrics(
        docs.select(row_key().alias("key")), "shard-keys", count("*")
    )
    layout = ShardLayout(row_count, shards, seed)

    @arrow_udf("shard int, slot long")
    def assign_positions(row_numbers: pa.Array) -> pa.Array:
        shard, slot = layout.place(row_numbers.to_numpy())
        return struct_array(shard=shard.astype(np.int32), slot=slot)

    keyed = docs.withColumn(key_col := unique_column_name(docs), row_key())
    index_col = unique_column_name(keyed)
    ranks = rank_in_groups(keys, [], ["key"], "rank").groupBy(col("key").alias(key_col))
    numbered = keyed.join(ranks.agg((F.min("rank") - 1).alias(index_col)), key_col)
    # Distinct rows with the same id can still collide on the hash, so number them consecutively.
    tie_offset = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)) - 1
    numbered = numbered.withColumn(index_col, col(index_col) + tie_offset)
    return with_struct_fields(numbered, assign_positions(index_col)).drop(
        tiebreaker_col, key_col, index_col
    )


def write_shards(
    docs: DataFrame,
    target: str,
    shards: int,
    seed: int = 0,
    rows_per_file: int = 100_000,
) -> DataFrame:
    """Write ``docs`` to the new directory ``target`` in shuffled order, and read them back.

    Each shard is a ``shard=<number>`` partition. Its Parquet files hold ``rows_per_file``
    consecutive slots in order, so multiple tasks can write one shard in parallel.
    """
    sharded = assign_shards(docs, shards, seed)
    repartitioned = sharded.repartition("shard", floor(col("slot") / rows_per_file))
    writer = repartitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    )
    writer.option("maxRecordsPerFile", rows_per_file).parquet(target)
    return docs.sparkSession.read.schema(sharded.schema).parquet(target)
