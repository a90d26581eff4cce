"""Count tokens under a unigram model without materializing the tokens."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from holdshelf.llm.arrays import row_sums, struct_array
from holdshelf.llm.columns import MEGABYTE, apply_arrow_kernel, with_struct_fields
from holdshelf.llm.lattice import Lattice, PieceModel

# Scores are summed in fixed point with this unit, so equally likely segmentations tie exactly.
_SCORE_UNIT = 2.0**-24


def _count_batch_tokens(model: PieceModel, texts: pa.Array) -> pa.Array:
    pretokens, offsets = model.pretokenize(texts)
    lattice = Lattice(model, pretokens)
    piece_scores = np.round(model.log_probability / _SCORE_UNIT).astype(np.int64)
    scores, counts = np.zeros((2, lattice.nodes), np.int64)
    for nodes, edges, starts in lattice.levels():
        sources = lattice.source[edges]
        path_scores = scores[sources] + piece_scores[lattice.piece[edges]]
        scores[nodes] = np.maximum.reduceat(path_scores, starts[:-1])
        is_best = path_scores == np.repeat(scores[nodes], np.diff(starts))
        source_counts = np.where(is_best, counts[sources], lattice.nodes)
        counts[nodes] = np.minimum.reduceat(source_counts, starts[:-1]) + 1
    return struct_array(
        n_pretokens=np.diff(offsets),
        n_tokens=row_sums(counts[lattice.terminals], offsets),
        log_probability=row_sums(scores[lattice.terminals], offsets) * _SCORE_UNIT,
    )


def count_tokens(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``n_tokens`` and ``log_probability`` for each text's most likely (Viterbi) segmentation.

    Each task builds a trie from the distinct pre-tokens in a few megabytes of text. The forward
    score and token count are computed once per shared prefix, and each document sums the values at
    the terminal nodes of its ``n_pretokens`` pre-tokens. No shuffle is needed. Runs of more than
    1,024 bytes with no natural boundary are split into pre-tokens of that length.

    Ties go to the segmentation with the fewest tokens. Null and empty texts have zero tokens, and
    long texts are not truncated. Ids are unused, so they may be null or duplicated. Empty input
    produces empty output. Other columns are preserved unless their names collide with an added
    column.
    """
    return_schema = "n_pretokens long, n_tokens long, log_probability double"
    text = col("text").cast("string")
    return with_struct_fields(
        docs,
        apply_arrow_kernel(
            partial(_count_batch_tokens, model), return_schema, text, size=4 * MEGABYTE
        ),
    )


def total_tokens(docs: DataFrame, model: PieceModel, *group_cols: str) -> DataFrame:
    """Count ``documents`` and ``tokens`` by ``group_cols`` (including null keys), or overall."""
    return (
        count_tokens(docs, model)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("documents"),
            coalesce(F.sum("n_tokens"), lit(0)).alias("tokens"),
        )
    )
