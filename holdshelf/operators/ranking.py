"""Rank rows within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from holdshelf.operators.grouping import SkewStats, Transform, apply_per_group
from holdshelf.sources.workspace import materialize


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark also applies limits of up to 1,000 before the shuffle, so a hot key shuffles at most
    ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def rank_in_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str,
    size_col: str | None = None,
) -> DataFrame:
    """Add a 1-based rank per group as ``rank_col``, and optionally the group size as ``size_col``.

    A window would sort a whole group in one task. Range partitioning instead splits a large group
    across partitions. A row's rank is its position within its group in that partition, plus the
    group's row count in earlier partitions. ``order_by`` must have no ties, so that ranks are
    deterministic across task retries.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    helper_cols = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    if not group_cols:
        group_cols, helper_cols["_whole"] = ["_whole"], lit(True)
    indexed_df = materialize(sorted_df.withColumns(helper_cols), "ranked")

    group_window = Window.partitionBy(*group_cols)
    rows_before = F.sum("_rows").over(group_window.orderBy("_slice")) - col("_rows")
    key_aliases = {key: f"_slice_{key}" for key in (*group_cols, "_slice")}
    offsets = (
        indexed_df.groupBy(*key_aliases)
        .agg(count("*").alias("_rows"), F.min("_place").alias("_first_place"))
        .select(
            *[col(key).alias(alias) for key, alias in key_aliases.items()],
            (rows_before - col("_first_place") + 1).alias("_shift"),
            F.sum("_rows").over(group_window).alias("_size"),
        )
    )
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return indexed_df.join(offsets, join_conditions, "left").select(
        *df.columns,
        (col("_place") + col("_shift")).alias(rank_col),
        *([col("_size").alias(size_col)] if size_col else []),
    )


def materialize_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str,
    origin: DataFrame | SkewStats,
    layout: Transform | None = None,
) -> DataFrame:
    """Rank rows as in :func:`rank_in_groups` and materialize the result for reuse.

    Only groups too large for one task are range partitioned; the rest take a single shuffle.
    Skew is detected from ``origin``: a materialized source of ``df``, or its :class:`SkewStats`.
    If given, ``layout`` is applied to the ranked rows before they are written.
    """
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*group_cols).orderBy(*order_by))
        .cast("long")
    )
    ranked_df = apply_per_group(
        df,
        group_cols,
        lambda unskewed_df: unskewed_df.withColumn(rank_col, row_number),
        lambda skewed_df: rank_in_groups(skewed_df, group_cols, order_by, rank_col),
        origin,
    )
    return materialize(layout(ranked_df) if layout else ranked_df, "ranks")


def explode_range(
    df: DataFrame, end_col: str, index_col: str, stretch: int = 10_000
) -> DataFrame:
    """Repeat each row with ``index_col`` running from 1 to ``end_col`` inclusive.

    Long ranges are split into chunks of ``stretch`` values and rebalanced across tasks.
    """
    chunks = df.filter(col(end_col) >= 1).withColumn(
        "_start", explode(sequence(lit(1), end_col, lit(stretch)))
    )
    indices = sequence("_start", least(col("_start") + stretch - 1, end_col))
    return chunks.hint("rebalance").select(
        *df.columns, explode(indices).alias(index_col)
    )
