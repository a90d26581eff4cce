"""Join and partitioning helpers that balance work across tasks."""

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest


def lookup(
    rows: DataFrame,
    entries: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    row_id: str | None = None,
) -> DataFrame:
    """Join on same-named columns so that hot keys can be split. The first key must be an integer.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle and no downstream step relies on the join's partitioning. A plain join breaks
    that whenever an adjacent aggregation or join uses the same key, sending all of a bestseller's
    holds through one task. XORing the key with the same mask on both sides matches the same rows
    but gives the join its own partitioning. Small ``entries`` are broadcast as usual.

    AQE detects skew by compressed partition size, and hot-key rows that are identical in all
    columns used downstream compress to almost nothing. Pass an integer ``row_id`` column to carry
    it through the shuffle, so that partition sizes reflect row counts.

    The columns of ``rows`` keep their order, followed by the non-key columns of ``entries``.
    """
    first_key, *other_keys = [on] if isinstance(on, str) else on
    right_keys = {key: f"_entry_{key}" for key in (first_key, *other_keys)}
    # The mask differs between adjacent lookups but is stable across runs, so they share generated code.
    mask = zlib.crc32(repr((rows.columns, entries.columns, how)).encode())
    conditions = [
        col(first_key).bitwiseXOR(mask) == col(right_keys[first_key]).bitwiseXOR(mask)
    ]
    conditions += [col(key) == col(right_keys[key]) for key in other_keys]
    if row_id:
        conditions.append(
            greatest(row_id, right_keys[first_key]) >= col(right_keys[first_key])
        )
    return rows.join(entries.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows that are far more expensive to process than their size suggests.

    An explicit partition count prevents AQE from coalescing the partitions by size.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(num_partitions, *keys)
