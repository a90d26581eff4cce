"""The two Arrow kernels that run in Python workers, each on a block of bounded size."""

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def star_edges(
    batches: Iterator[pa.RecordBatch], block_batches: int
) -> Iterator[pa.RecordBatch]:
    """Reduce each block of edges to one edge from each ``node`` to its component's ``root``.

    Input edges have the endpoints ``a`` and ``b`` and their sort keys ``a_order`` and ``b_order``.
    A component's root is the node with the smallest sort key.
    """
    while block := list(islice(batches, block_batches)):
        edges = pa.Table.from_batches(block)
        endpoints = np.concatenate([edges["a"], edges["b"]])
        nodes, first_seen, endpoints = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        sort_indices = np.argsort(
            np.concatenate([edges["a_order"], edges["b_order"]])[first_seen]
        )
        nodes = nodes[sort_indices]
        a, b = np.split(np.argsort(sort_indices)[endpoints], 2)

        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "root": nodes[root]})


def match_block(
    options: pa.Table, requests: pa.Table, order: Sequence[str]
) -> pa.Table:
    """Assign each request, in ``order``, the smallest free ``item`` eligible for its ``queue``."""
    options = options.sort_by([("item", "descending")])
    items_by_queue = defaultdict(list)
    for queue, item in zip(
        options["queue"].to_pylist(), options["item"].to_pylist(), strict=True
    ):
        items_by_queue[queue].append(item)

    requests = requests.sort_by([(column, "ascending") for column in order])
    assigned_items, assignments = set(), []
    for queue in requests["queue"].to_pylist():
        items = items_by_queue[queue]
        while items and items[-1] in assigned_items:
            items.pop()
        assignments.append(items.pop() if items else None)
        assigned_items.add(assignments[-1])
    assignments = pa.array(assignments, pa.int64())
    return requests.append_column("item", assignments).filter(assignments.is_valid())
