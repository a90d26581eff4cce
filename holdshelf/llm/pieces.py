"""Sample and decode SentencePiece segmentations (subword regularisation; Kudo, 2018)."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from holdshelf.llm.arrays import (
    binary_array,
    flatten_bytes,
    splitmix64,
    lengths_to_offsets,
    struct_array,
)
from holdshelf.llm.columns import apply_arrow_kernel, with_struct_fields
from holdshelf.llm.lattice import ROOT, Lattice, PieceModel
from holdshelf.llm.words import SPACE


def _forward_filter(lattice: Lattice, weights: np.ndarray) -> np.ndarray:
    """Return the cumulative probability distribution over each node's incoming edges."""
    forward_scores = np.zeros(lattice.nodes)
    cdf = np.empty(len(lattice.piece))
    for nodes, edges, starts in lattice.levels():
        edge_scores = (
            forward_scores[lattice.source[edges]] + weights[lattice.piece[edges]]
        )
        forward_scores[nodes] = np.logaddexp.reduceat(edge_scores, starts[:-1])
        cdf[edges] = np.exp(
            edge_scores - np.repeat(forward_scores[nodes], np.diff(starts))
        )

    # Accumulate per node: a global cumulative sum would make rounding depend on the rest of the slice.
    edge = lattice.edges[1:-1] + 1
    end = lattice.edges[2:]
    while (in_range := edge < end).any():
        edge, end = edge[in_range], end[in_range]
        cdf[edge] += cdf[edge - 1]
        edge += 1
    cdf[lattice.edges[2:] - 1] = 1
    return cdf


def _sample_edges(
    first_edges: np.ndarray, cdf: np.ndarray, rng_states: np.ndarray
) -> np.ndarray:
    """Sample one edge from each list starting at ``first_edges``, using one draw per RNG state."""
    draws = (splitmix64(rng_states) >> 11).view(np.int64) * 2.0**-53
    edges = first_edges.copy()
    pending = np.flatnonzero(draws >= cdf[edges])
    while len(pending):
        edges[pending] += 1
        pending = pending[draws[pending] >= cdf[edges[pending]]]
    return edges


def _sample_segmentations(
    model: PieceModel, alpha: float, texts: pa.Array, keys: pa.Array
) -> pa.Array:
    pretokens, offsets = model.pretokenize(texts)
    lattice = Lattice(model, pretokens)
    cdf = _forward_filter(lattice, alpha * model.log_probability)

    # Each pre-token's RNG state depends only on its row's key and its position within that row.
    base_seeds = np.repeat(keys.to_numpy() - offsets[:-1], np.diff(offsets))
    active = np.arange(len(pretokens))
    nodes = lattice.terminals
    steps = []
    rng_states = splitmix64((base_seeds + active).view(np.uint64))
    lengths = np.zeros(len(pretokens), np.int64)
    while len(active):
        edges = _sample_edges(
            lattice.edges[nodes], cdf, rng_states[active] + len(steps)
        )
        steps.append((active, lattice.piece[edges]))
        lengths[active] = len(steps)
        nodes = lattice.source[edges]
        unfinished = np.flatnonzero(nodes != ROOT)
        active = active[unfinished]
        nodes = nodes[unfinished]

    piece_offsets = lengths_to_offsets(lengths)
    ids = np.empty(piece_offsets[-1], np.int32)
    for steps_from_end, (active, pieces) in enumerate(steps, 1):
        ids[piece_offsets[1:][active] - steps_from_end] = pieces
    row_offsets = pa.array(piece_offsets[offsets], pa.int32())
    return pa.ListArray.from_arrays(row_offsets, ids, mask=texts.is_null())


def _decode(model: PieceModel, sequences: pa.Array) -> pa.Array:
    ids = sequences.flatten()
    is_known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(model.spellings)))
    data, byte_offsets = flatten_bytes(
        model.spellings.take(pc.if_else(is_known, ids, None))
    )
    offsets = byte_offsets[
        lengths_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
    ]
    has_leading_space = np.diff(offsets) > 0
    has_leading_space[has_leading_space] = (
        data[offsets[:-1][has_leading_space]] == SPACE
    )
    texts = binary_array(
        np.delete(data, offsets[:-1][has_leading_space]),
        offsets - lengths_to_offsets(has_leading_space),
    )
    return pc.if_else(
        sequences.is_valid(), texts.view(pa.large_string()).cast(pa.string()), None
    )


def _encode(
    model: PieceModel, alpha: float, texts: pa.Array, keys: pa.Array
) -> pa.Array:
    ids = _sample_segmentations(model, alpha, texts, keys)
    return struct_array(
        piece_ids=ids,
        n_pieces=ids.value_lengths().fill_null(0).cast(pa.int64()),
        lossless=pc.equal(_decode(model, ids), texts).fill_null(True),
    )


def encode_pieces(
    docs: DataFrame, model: PieceModel, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Add ``piece_ids``, a segmentation sampled in proportion to ``probability ** alpha``.

    Forward scores are computed once per distinct prefix, then a path is sampled backwards for each
    occurrence of a pre-token. A small ``alpha`` gives more variety, and a large one approaches the
    most likely segmentation. Sampling depends only on ``seed``, ``doc_id`` and the text, so it is
    deterministic across partitionings and retries, duplicate rows get the same result, and a null
    id is treated like any other key. Use one seed per epoch. Runs with no natural boundary are
    split every 1,024 bytes.

    Texts are not normalised, and out-of-vocabulary characters fall back to byte pieces, so
    ``decode_pieces`` restores any text of any length. Each row is decoded immediately, and
    ``lossless`` records the result of this round-trip check. ``n_pieces`` is the number of ids.
    An empty text gives an empty list, a null text gives null, and empty input gives empty output.
    Existing columns are preserved unless they share a name with an added column.
    """
    key = xxhash64(lit(seed).cast("long"), col("doc_id").cast("long"))
    kernel = partial(_encode, model, alpha)
    text = col("text").cast("string")
    return_type = "piece_ids array<int>, n_pieces long, lossless boolean"
    return with_struct_fields(docs, apply_arrow_kernel(kernel, return_type, text, key))


def decode_pieces(piece_ids: Column, model: PieceModel) -> Column:
    """Decode ``piece_ids`` to text, preserving nulls and skipping control and unknown ids."""
    return apply_arrow_kernel(partial(_decode, model), "string", piece_ids)
