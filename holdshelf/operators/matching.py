"""First-come-first-served matching of queued requests to items that several queues can use."""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from holdshelf.functions.arithmetic import floor_div
from holdshelf.operators.graphs import find_connected_components
from holdshelf.operators.joins import lookup, spread
from holdshelf.operators.kernels import match_block
from holdshelf.operators.ranking import rank_in_groups, top_n_per_group
from holdshelf.sources.workspace import (
    materialize,
    materialize_with_metrics,
    new_temp_path,
    release,
    store,
)

_STEP_KEYS = ("pool", "step")
_BLOCK_KEYS = (*_STEP_KEYS, "part")
# Maximum number of times a block is matched speculatively, before all preceding blocks converge.
_EARLY_ATTEMPTS = 4


def match_in_order(
    requests: DataFrame,
    options: DataFrame,
    order: Sequence[str],
    block_size: int = 100_000,
    lengths: DataFrame | None = None,
) -> DataFrame:
    """Greedily assign each request the smallest available ``item`` and return the matched requests.

    ``requests`` has a ``queue`` and the ``order`` columns, which sort ascending with nulls last
    and must have no ties. ``options`` holds the distinct pairs of ``queue`` and eligible ``item``.

    If the requests already have a 1-based ``turn`` in that order, also pass the queue ``lengths``
    (``queue``, ``length``). Requests are then read only for queues that compete for items, and the
    result contains only ``queue``, ``turn`` and ``item``.

    For a queue that shares no items, a join assigns the nth item to the nth request. Queues that
    share items, directly or transitively, form a pool. Pools are independent and are matched in
    parallel; a pool with more than ``block_size`` options is split into blocks. A task never gets
    more of a queue's requests than it has items for that queue, regardless of queue length.
    """
    order_by = [asc_nulls_last(name) for name in order]
    if lengths is None:
        queued, output_cols = (
            rank_in_groups(requests, ["queue"], order_by, "turn"),
            requests.columns,
        )
        nonempty_queues = queued.select("queue").distinct()
    else:
        queued, output_cols = requests, ["queue", "turn"]
        nonempty_queues = lengths.filter(col("length") > 0)
    options = materialize(
        lookup(options, nonempty_queues, "queue", "left_semi"), "options"
    )
    pooled, num_pooled_options, max_pool_size = materialize_with_metrics(
        _with_pools(options), "pools", F.count("pool"), F.max("pool_size")
    )
    release(options)

    uncontested = pooled.filter(isnull("pool")).select("queue", "item")
    uncontested = rank_in_groups(uncontested, ["queue"], ["item"], "turn")
    if lengths is None:
        results = [queued.join(uncontested, ["queue", "turn"])]
    else:
        results = [
            lookup(uncontested, nonempty_queues, "queue").filter(
                col("turn") <= col("length")
            )
        ]
    if num_pooled_options:
        parallelism = requests.sparkSession.sparkContext.defaultParallelism
        bucket = pmod(
            xxhash64("pool"), lit(max(parallelism, num_pooled_options // block_size))
        )
        small_pools = pooled.filter(col("pool_size") <= block_size)
        small_pools = small_pools.select(bucket.alias("bundle"), "queue", "item")
        shares = _count_options(small_pools, ["bundle"]).withColumn(
            "served_before", lit(0)
        )
        results.append(_serve(small_pools, shares, queued, ["bundle"], order))
    if (max_pool_size or 0) > block_size:
        blocks = _split_into_blocks(
            pooled.filter(col("pool_size") > block_size), block_size
        )
        results.append(_match_blocks(blocks, queued, order))
    return reduce(DataFrame.union, [df.select(*output_cols, "item") for df in results])


def _with_pools(options: DataFrame) -> DataFrame:
    """Add each option's ``pool`` and its option count; both null if the queue shares no items."""
    first_queues = options.groupBy("item").agg(F.min("queue").alias("a"))
    edges = lookup(options, first_queues, "item").select("a", col("queue").alias("b"))
    components = find_connected_components(
        edges.filter(col("a") != col("b")).distinct()
    )
    queues = _count_options(options, []).join(components.toDF("queue", "pool"), "queue")
    pool_sizes = queues.groupBy("pool").agg(F.sum("options").alias("pool_size"))
    return lookup(
        options, lookup(queues.drop("options"), pool_sizes, "pool"), "queue", "left"
    )


def _count_options(options: DataFrame, block: Sequence[str]) -> DataFrame:
    return options.groupBy(*block, "queue").agg(F.count("*").alias("options"))


def _serve(
    options: DataFrame,
    shares: DataFrame,
    queued: DataFrame,
    block: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Match requests to items per block, starting each queue at its ``served_before`` offset."""
    turns = sequence(col("served_before") + 1, col("served_before") + col("options"))
    # Both sides of the cogroup derive from the options; alias the keys to avoid ambiguous columns.
    keys = [col(name).alias(name) for name in (*block, "queue")]
    candidates = shares.select(*keys, explode(turns).alias("turn"))
    candidates = candidates.join(queued, ["queue", "turn"])
    return (
        spread(options, *block)
        .groupBy(*block)
        .cogroup(spread(candidates, *block).groupBy(*block))
        .applyInArrow(
            lambda block_options, block_requests: match_block(
                block_options, block_requests, order
            ),
            candidates.withColumn("item", lit(None).cast("long")).schema,
        )
    )


def _split_into_blocks(options: DataFrame, block_size: int) -> DataFrame:
    """Split each pool, in item order, into parts of ``block_size`` options and number its steps.

    An item whose options span several parts gets its own step, between the adjacent ones.
    """
    ranked = rank_in_groups(
        options.drop("pool_size"), ["pool"], ["item", "queue"], "place"
    )
    parts = ranked.withColumn("part", floor_div(col("place") - 1, block_size))
    steps = parts.groupBy("item").agg((F.min("part") + F.max("part")).alias("step"))
    blocks = lookup(parts, steps, "item").select(*_BLOCK_KEYS, "queue", "item")
    return materialize(blocks.orderBy("step", "pool", "part"), "blocks")


def _plan_pass(shares: DataFrame) -> DataFrame:
    """Recompute the ``served_before`` offsets and flag the steps to rerun with ``is_due``.

    A step is stale if it was matched with different offsets. A pool's first stale step always
    reruns, since all preceding steps have converged. Later ones rerun only if attempts remain.
    """
    queue_window = Window.partitionBy("queue").orderBy("step")
    shares = shares.withColumn(
        "served_before", F.sum("served").over(queue_window) - col("served")
    )
    stale = shares.filter(~col("served_before").eqNullSafe(col("assumed")))
    stale = stale.select(*_STEP_KEYS, "attempts").distinct()
    is_first = col("step") == F.min("step").over(Window.partitionBy("pool"))
    rerun_flags = stale.select(
        *_STEP_KEYS, (is_first | (col("attempts") < _EARLY_ATTEMPTS)).alias("is_due")
    )
    return lookup(shares.drop("is_due"), rerun_flags, _STEP_KEYS, "left").fillna(
        False, "is_due"
    )


def _match_blocks(
    blocks: DataFrame, queued: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Match the blocks of large pools in parallel, iterating until their offsets converge.

    A step depends on earlier steps only through its offsets: the number of requests they matched
    from each queue. The first iteration estimates the offsets, and later iterations rerun only the
    steps whose offsets changed. Most pools converge in a few iterations. If a correction propagates
    down a long chain, each block reruns at most once after its speculative attempts.
    """
    queued_with_counts = lookup(queued, _count_options(blocks, []), "queue")
    queued = materialize(
        queued_with_counts.filter(col("turn") <= col("options")).drop("options"),
        "contenders",
    )
    shares = _count_options(blocks, _BLOCK_KEYS).withColumns(
        {
            "served": col("options"),
            "assumed": lit(None).cast("long"),
            "attempts": lit(0),
        }
    )
    output_dir = new_temp_path(blocks.sparkSession, "served")
    to_release = []
    pending_step = when(col("is_due"), col("step"))
    for iteration in count():
        shares, min_step, max_step = materialize_with_metrics(
            _plan_pass(shares), "shares", F.min(pending_step), F.max(pending_step)
        )
        release(*to_release)
        if min_step is None:
            break
        to_release = [shares]
        pending = shares.filter("is_due")
        attempts = pending.select(
            *_STEP_KEYS, (col("attempts") + 1).alias("attempts")
        ).distinct()
        options = blocks.filter(col("step").between(min_step, max_step))
        candidates = _serve(
            lookup(options, attempts, _STEP_KEYS, "left_semi"),
            pending,
            queued,
            _BLOCK_KEYS,
            order,
        )
        matches = top_n_per_group(
            candidates, ["item"], [asc_nulls_last(c) for c in order], 1, "claim"
        )
        matches = store(
            lookup(matches, attempts, _STEP_KEYS), f"{output_dir}/{iteration}"
        )
        shares = _record_pass(shares, matches)

    all_matches = blocks.sparkSession.read.schema(matches.schema).parquet(
        f"{output_dir}/*"
    )
    latest_attempts = shares.select(*_STEP_KEYS, "attempts").distinct()
    return lookup(all_matches, latest_attempts, [*_STEP_KEYS, "attempts"], "left_semi")


def _record_pass(shares: DataFrame, matches: DataFrame) -> DataFrame:
    """Update the match counts, assumed offsets and attempt counts of the steps that just ran."""
    match_counts = matches.groupBy(*_BLOCK_KEYS, "queue").agg(F.count("*").alias("won"))
    new_values = {
        "served": coalesce("won", lit(0)),
        "assumed": col("served_before"),
        "attempts": col("attempts") + 1,
    }
    is_due = col("is_due")
    updates = {
        name: when(is_due, value).otherwise(col(name))
        for name, value in new_values.items()
    }
    return (
        shares.join(match_counts, [*_BLOCK_KEYS, "queue"], "left")
        .withColumns(updates)
        .drop("won")
    )
