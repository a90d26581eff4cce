"""Connected components and chain resolution, each in a logarithmic number of iterations."""

from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from holdshelf.operators.joins import lookup
from holdshelf.operators.kernels import star_edges
from holdshelf.sources.workspace import materialize, materialize_with_metrics, release

_JUMPS_PER_PASS = 3


def _random_sort_key(node_col: str, seed: int) -> Column:
    return xxhash64(lit(seed), node_col).alias(f"{node_col}_order")


def _relabel(df: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, if it has one."""
    mapping = leaders.select(
        col("node").alias(node_col), col("leader").alias("_leader")
    )
    joined = lookup(df, mapping, node_col, "left")
    return joined.withColumn(node_col, coalesce("_leader", node_col)).drop("_leader")


def find_connected_components(edges: DataFrame, block_batches: int = 100) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with the smallest node in its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration counts the edges,
    splits them into blocks of ``block_batches`` Arrow batches, and finds each block's components
    locally. Every node is then merged into the first of its roots in a random order, and only
    edges between different merged nodes are carried forward. Blocks stay full as the edge count
    shrinks, which keeps the iteration count low. A node's edges never need to be in the same task,
    so high-degree nodes do not cause skew.
    """
    batch_size = int(
        edges.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    kernel = partial(star_edges, block_batches=block_batches)
    leader_history, to_release = [], []
    for seed in count():
        edges, num_edges = materialize_with_metrics(
            edges.select("a", "b"), "edges", F.count("*")
        )
        blocks = edges.coalesce(num_edges // (block_batches * max(batch_size, 1)) + 1)
        keyed_edges = blocks.select(
            "a", "b", _random_sort_key("a", seed), _random_sort_key("b", seed)
        )
        stars = materialize(
            keyed_edges.mapInArrow(kernel, "node long, root long"), "stars"
        )
        leaders, num_conflicts = materialize_with_metrics(
            stars.groupBy("node").agg(
                min_by("root", struct(_random_sort_key("root", seed), "root")).alias(
                    "leader"
                ),
                (F.min("root") != F.max("root")).alias("is_disputed"),
            ),
            "leaders",
            count_if("is_disputed"),
        )
        leader_history.append(leaders)
        release(edges, *to_release)
        to_release = [stars]
        if not num_conflicts:
            break
        contracted = _relabel(_relabel(stars, "node", leaders), "root", leaders)
        edges = (
            contracted.filter(col("node") != col("root"))
            .select(
                least("node", "root").alias("a"), greatest("node", "root").alias("b")
            )
            .distinct()
        )

    release(*to_release)
    labels = leader_history.pop()
    for leaders in reversed(leader_history):
        contracted = labels
        labels = materialize(_relabel(leaders, "leader", labels), "labels")
        release(leaders, contracted)
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return lookup(labels, component_ids, "leader").select("node", "component")


def _extend_paths(paths: DataFrame, known: DataFrame) -> DataFrame:
    """Extend each path with the ``known`` path that starts at its end node."""
    next_paths = known.select(
        col("node").alias("end"), struct("end", "hops", "has_ended").alias("onward")
    )
    return lookup(paths, next_paths, "end", "left").select(
        "node",
        coalesce("onward.end", "end").alias("end"),
        (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
        coalesce("onward.has_ended", lit(True)).alias("has_ended"),
    )


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Return the ``end`` of each ``node``'s chain and the number of ``hops`` to reach it.

    Each input node must have one ``successor``. Both results are null if the chain enters a cycle.
    Pointer jumping multiplies the length of the unresolved paths in each iteration. Distances to a
    terminal node are contiguous, so once an iteration resolves no path, the rest lead to cycles.
    """
    unresolved_paths, num_unresolved = materialize_with_metrics(
        edges.select(
            "node",
            col("successor").alias("end"),
            lit(1).cast("long").alias("hops"),
            lit(False).alias("has_ended"),
        ),
        "paths",
        F.count("*"),
    )
    resolved_paths = []
    while num_unresolved:
        known = reduce(DataFrame.unionByName, resolved_paths, unresolved_paths)
        paths, num_newly_resolved, num_unresolved = materialize_with_metrics(
            reduce(_extend_paths, [known] * _JUMPS_PER_PASS, unresolved_paths),
            "paths",
            count_if("has_ended"),
            count_if(~col("has_ended")),
        )
        resolved_paths.append(paths.filter("has_ended"))
        unresolved_paths = paths.filter(~col("has_ended"))
        if not num_newly_resolved:
            break
    return reduce(DataFrame.unionByName, resolved_paths, unresolved_paths).select(
        "node",
        *[when(col("has_ended"), col(name)).alias(name) for name in ("end", "hops")],
    )
