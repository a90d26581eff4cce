"""Exact substring deduplication with a count-min sketch prefilter.

Most word windows in a corpus are unique. A count-min sketch filters those out at about three bytes
each, so only the remaining candidates are grouped exactly. The sketch grows with the corpus, so it
stays distributed: ``count_min`` shards it by hash, and one task merges and queries each shard.

1. Partition the documents evenly into blocks, including duplicate rows. Text is not shuffled again.
2. Build a sparse sketch for each block.
3. Merge the sketches per shard and return one bit per entry, set if its estimate exceeds one.
4. Group the flagged windows by a 128-bit digest of their words and find each first occurrence.
   Partial aggregation prevents a very frequent passage from skewing a single task.
5. In each block, remove the candidate windows that are not a first occurrence.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    shiftright,
    struct,
)
from pyspark.sql.types import StructType

from holdshelf.llm.arrays import row_sums
from holdshelf.llm.columns import MEGABYTE, row_key, unique_column_name
from holdshelf.llm.count_min import (
    PARTS_SCHEMA,
    SketchLayout,
    SparseSketch,
    merge_sketches,
)
from holdshelf.llm.twins import disambiguate_duplicate_rows
from holdshelf.llm.words import WORD_SPANS_TYPE, Words
from holdshelf.operators.joins import spread

# A window's ``place`` packs its block number above this many bits for its first word's index.
_START_BITS = 32
# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 64
_RESULT_SCHEMA = (
    f"text string, n_words long, n_removed long, removed_spans {WORD_SPANS_TYPE}"
)


class _Block:
    """The word windows of one block of documents, ordered deterministically across passes."""

    def __init__(self, rows: pa.Table, window: int, layout: SketchLayout):
        self.number = rows["block"][0].as_py()
        self.rows = rows.sort_by([("content", "ascending"), ("text", "ascending")])
        self.words = Words(self.rows["text"].combine_chunks())
        self.window = window
        self.sketch = SparseSketch(
            layout, layout.keys(self.words.window_hashes(window))
        )

    def suspects(self, estimates: pa.Table) -> np.ndarray:
        """Return the start indices of windows the merged sketch flags as possible duplicates."""
        return self.words.windows(self.window)[self.sketch.repeated(estimates)]


def _hash_candidate_windows(block: _Block, estimates: pa.Table) -> pa.Table:
    starts = block.suspects(estimates)
    phrases = block.words.phrases(starts, starts + block.window)
    digests = np.fromiter(
        map(xxhash.xxh3_128_digest, phrases), "S16", len(starts)
    ).view("<i8")
    ids = block.rows["doc_id"].take(block.words.text_of[starts])
    positions = block.number << _START_BITS | starts
    return pa.table(
        {"high": digests[::2], "low": digests[1::2], "doc_id": ids, "place": positions}
    )


def _remove_duplicate_spans(block: _Block, findings: pa.Table) -> pa.Table:
    candidate_starts = block.suspects(findings.filter(findings["part"].is_valid()))
    first_starts = findings["firsts"].combine_chunks().flatten().to_numpy() % (
        1 << _START_BITS
    )
    duplicate_starts = candidate_starts[~np.isin(candidate_starts, first_starts)]
    is_removed = block.words.covered(duplicate_starts, duplicate_starts + block.window)
    texts, spans = block.words.without(is_removed)
    return pa.table(
        {
            "others": block.rows["others"],
            "text": texts,
            "n_words": block.words.counts,
            "n_removed": row_sums(is_removed, block.words.offsets),
            "removed_spans": spans,
        }
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    block_bytes: int = 4 * MEGABYTE,
    shard_bytes: int = 16 * MEGABYTE,
    max_fan_out: int = 4096,
) -> DataFrame:
    """Remove from ``text`` each sequence of ``window`` words that occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start position. Duplicates are detected on the
    original input, and words are compared without normalization. Adds ``n_words`` (before removal),
    ``n_removed`` and ``removed_spans`` (zero-based, end-exclusive word indices).

    Null, empty and short texts are unchanged, and long texts are never split. Null ids sort first.
    Rows that share an id are ordered by row hash, and identical rows are deduplicated against the
    first copy. Empty input produces empty output. Other columns are preserved unless their names
    collide with an added column.

    One block is created per ``block_bytes`` of text and one shard per ``shard_bytes``. A task needs
    about 30 times ``block_bytes`` or 10 times ``shard_bytes`` of memory. Each block's sketch is
    shuffled as at most ``max_fan_out`` rows. By default these go directly to the shards for up to
    64 GB of text, and through one intermediate level for up to 256 TB. These three tuning
    parameters do not affect the result.
    """
    docs = disambiguate_duplicate_rows(
        docs, duplicate_index_col := unique_column_name(docs)
    )
    text = col("text").cast("string")
    total_bytes = (
        docs.agg(F.sum(coalesce(octet_length(text), lit(0)) + _ROW_BYTES)).first()[0]
        or 0
    )
    layout = SketchLayout.with_shards(total_bytes // shard_bytes + 1, max_fan_out)

    # Range-partition by row hash, so positions follow hash order regardless of the block count.
    scaled_hash = (shiftright("content", 33) + (1 << 30)) * (
        total_bytes // block_bytes + 1
    )
    block = shiftright(scaled_hash, 31).alias("block")
    # Pack the passthrough columns into one struct, aliased to avoid name collisions.
    aliases = {f"column_{i}": name for i, name in enumerate(docs.columns)}
    passthrough_cols = [
        alias for alias, name in aliases.items() if name.lower() != "text"
    ]
    blocks = (
        docs.select(col("doc_id").cast("long"), row_key()["content"], text, "*")
        .toDF("doc_id", "content", "text", *aliases)
        .select(
            block,
            "doc_id",
            "content",
            "text",
            struct(*passthrough_cols).alias("others"),
        )
        .transform(spread, "block")
    )

    def sketch_block(rows: pa.Table) -> pa.Table:
        current_block = _Block(rows, window, layout)
        return current_block.sketch.parts(current_block.number)

    def apply_per_block(
        findings: DataFrame, func: Callable, schema: StructType | str
    ) -> DataFrame:
        cogrouped = (
            blocks.toDF(*blocks.columns)
            .groupBy("block")
            .cogroup(findings.groupBy("block"))
        )
        return cogrouped.applyInArrow(
            lambda rows, block_findings: func(
                _Block(rows, window, layout), block_findings
            ),
            schema,
        )

    sketches = blocks.groupBy("block").applyInArrow(sketch_block, PARTS_SCHEMA)
    merged_estimates = merge_sketches(sketches, layout).withColumnRenamed(
        "source", "block"
    )
    estimates = spread(merged_estimates, "block")
    first_occurrences = (
        apply_per_block(
            estimates,
            _hash_candidate_windows,
            "high long, low long, doc_id long, place long",
        )
        .groupBy("high", "low")
        .agg(F.min(struct("doc_id", "place"))["place"].alias("place"))
        .groupBy(shiftright("place", _START_BITS).alias("block"))
        .agg(collect_list("place").alias("firsts"))
    )
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    findings = estimates.unionByName(first_occurrences, allowMissingColumns=True)
    deduplicated = apply_per_block(
        findings,
        _remove_duplicate_spans,
        StructType([blocks.schema["others"], *result_schema]),
    )

    restored_cols = [
        col("others")[alias].alias(name) if alias in passthrough_cols else col("text")
        for alias, name in aliases.items()
        if name.lower() not in result_schema.names[1:]
    ]
    return deduplicated.select(*restored_cols, *result_schema.names[1:]).drop(
        duplicate_index_col
    )
