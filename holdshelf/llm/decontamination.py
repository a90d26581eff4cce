"""Benchmark decontamination: find and remove benchmark passages with a suffix automaton."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    flatten,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from holdshelf.llm.arrays import splitmix64, row_sums, struct_array
from holdshelf.llm.columns import (
    MEGABYTE,
    apply_arrow_kernel,
    row_key,
    unique_column_name,
    with_struct_fields,
)
from holdshelf.llm.suffix_automaton import SuffixAutomaton
from holdshelf.llm.words import UNPUNCTUATED, WORD_SPANS_TYPE, Words
from holdshelf.sources.workspace import materialize

_MATCH_FIELDS = (
    f"longest_match: long, item_ids: array<string>, hit_spans: {WORD_SPANS_TYPE}"
)
_RESULT_SCHEMA = (
    f"struct<n_words: long, n_hit: long, {_MATCH_FIELDS}, clean_text: string>"
)
_SIEVE_PROBES, _LARGEST_SIEVE = 8, 128 * MEGABYTE


class _ItemIndex:
    """Suffix automaton over benchmark items, with the windows (word n-grams) ending in each state.

    A window is identified by its ``(state, length)`` pair.
    """

    def __init__(self, items: pa.Table, window: int):
        words = Words(items["text"].combine_chunks(), UNPUNCTUATED)
        codes, self._vocabulary = words.coded
        sequences = [
            codes[start:end].tolist() for start, end in pairwise(words.offsets)
        ]
        self._automaton = automaton = SuffixAutomaton(sequences)
        self._window = window
        self._shortest = int(words.counts[words.counts > 0].min(initial=window))

        # Each state inherits the windows of its suffix link, and adds its own if it represents
        # an entire short item or a full-length window.
        paths = [
            [state for state, _ in automaton.stream(sequence)] for sequence in sequences
        ]
        short_item_states = {path[-1] for path in paths if 0 < len(path) < window}
        self._windows: list[tuple] = [()] * len(automaton.length)
        for state in np.argsort(automaton.length)[1:].tolist():
            length = automaton.length[state]
            link = automaton.link[state]
            self._windows[state] = self._windows[link]
            if state in short_item_states or automaton.length[link] < window <= length:
                self._windows[state] += ((state, min(length, window)),)

        self.item_ids = defaultdict(set)
        for item_id, path in zip(items["item_id"].to_pylist(), paths, strict=True):
            length = min(len(path), window)
            for state in path[length - 1 :] if item_id is not None else ():
                self.item_ids[self._windows[state][-1]].add(item_id)

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(end, state, length, passage_length)`` for each window found in ``words``.

        An out-of-vocabulary word resets the automaton to its root, so only runs of in-vocabulary
        words long enough to contain a window are scanned.
        """
        tokens = pc.index_in(words.spelled, self._vocabulary).fill_null(-1).to_numpy()
        oov_positions = np.flatnonzero(tokens < 0)
        starts = np.sort(np.append(words.offsets[:-1], oov_positions + 1))
        ends = np.sort(np.append(words.offsets[1:], oov_positions))
        for start, end in np.column_stack([starts, ends])[
            ends - starts >= self._shortest
        ].tolist():
            steps = self._automaton.stream(tokens[start:end].tolist())
            for position, (state, match_length) in enumerate(steps, start + 1):
                for window_state, length in self._windows[state]:
                    if length <= match_length:
                        passage_length = (
                            match_length if length == self._window else length
                        )
                        yield position, window_state, length, passage_length


class _WindowBloomFilter:
    """Bloom filter over benchmark item windows, used to prefilter texts with no false negatives."""

    def __init__(self, size: int, window: int):
        self._bytes = np.zeros(size, np.uint8)
        self._window = window
        self._lengths = set()

    def _bit_of(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (hashes >> 3) % len(self._bytes), (1 << (hashes & 7)).astype(np.uint8)

    def add(self, items: pa.Table) -> None:
        words = Words(items["text"].combine_chunks(), UNPUNCTUATED)
        lengths = np.minimum(words.counts, self._window)[words.text_of]
        for length in np.unique(lengths).tolist():
            self._lengths.add(length)
            hashes = words.window_hashes(length)[
                lengths[words.windows(length)] == length
            ]
            for _ in range(_SIEVE_PROBES):
                np.bitwise_or.at(
                    self._bytes, *self._bit_of(hashes := splitmix64(hashes))
                )

    def passes(self, texts: pa.Array) -> pa.Array:
        words = Words(texts, UNPUNCTUATED)
        is_candidate = np.zeros(len(texts), bool)
        for length in self._lengths:
            starts = words.windows(length)
            hashes = words.window_hashes(length)
            for _ in range(_SIEVE_PROBES):
                byte_indices, bit_masks = self._bit_of(hashes := splitmix64(hashes))
                is_set = self._bytes[byte_indices] & bit_masks > 0
                starts, hashes = starts[is_set], hashes[is_set]
            is_candidate[words.text_of[starts]] = True
        return pa.array(is_candidate)


def _scan(index: _ItemIndex, texts: pa.Array, earlier: pa.Array) -> pa.Array:
    """Match ``texts`` against ``index`` and merge in the ``earlier`` matches, which may be null."""
    words = Words(texts, UNPUNCTUATED)
    ends, states, lengths, match_lengths = np.fromiter(
        index.occurrences(words), (np.int64, 4)
    ).T
    rows = words.text_of[ends - 1]
    longest_match, item_ids, spans = earlier.flatten()

    longest_match = longest_match.fill_null(0).to_numpy().copy()
    np.maximum.at(longest_match, rows, match_lengths)
    item_ids = [set(ids or ()) for ids in item_ids.to_pylist()]
    for row, state, length in set(
        zip(rows.tolist(), states.tolist(), lengths.tolist())
    ):
        item_ids[row] |= index.item_ids[state, length]

    base_offsets = np.repeat(words.offsets[:-1], spans.value_lengths().fill_null(0))
    is_hit = words.covered(
        *(base_offsets + pos.to_numpy() for pos in spans.flatten().flatten())
    )
    is_hit |= words.covered(ends - lengths, ends)
    clean_texts, spans = words.without(is_hit)
    return struct_array(
        n_words=words.counts,
        n_hit=row_sums(is_hit, words.offsets),
        longest_match=longest_match,
        item_ids=pa.array(map(sorted, item_ids), pa.list_(pa.string())),
        hit_spans=spans,
        clean_text=clean_texts,
    )


def _merge_matches(match_dfs: list[DataFrame]) -> DataFrame:
    merged = struct(
        F.max("longest_match").alias("longest_match"),
        flatten(collect_set("item_ids")).alias("item_ids"),
        flatten(collect_set("hit_spans")).alias("hit_spans"),
    )
    return reduce(DataFrame.union, match_dfs).groupBy("key").agg(merged)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    coverage_percent: int = 5,
    index_bytes: int = MEGABYTE,
) -> DataFrame:
    """Flag the words in each document that match a passage from a ``benchmark`` item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Documents and items are lowercased
    (A-Z only) and split on ASCII punctuation and whitespace. A passage is a match of at least
    ``window`` words, or a full match of a shorter item. Adds ``n_words``, ``n_hit``,
    ``longest_match`` (in words; 0 if no passage matches), ``item_ids`` (sorted strings),
    ``hit_spans`` (zero-based word indices, end exclusive), ``clean_text`` (with those spans
    removed) and ``contaminated`` (at least ``coverage_percent`` percent of the words matched).

    Rows are evaluated independently and without truncation, so IDs may be null or duplicated. Null
    and empty texts have no words, and such items match nothing. An item with a null ID still
    matches but is omitted from ``item_ids``, and duplicate IDs are listed once. An empty benchmark
    yields no matches, and empty ``docs`` yields no rows. Input columns are preserved unless an
    added column has the same name.

    Each task receives an automaton built from about ``index_bytes`` of item text, which uses
    roughly 100 times that much memory. A larger benchmark is hash-partitioned into shards of that
    size, with identical results. The corpus is then read twice regardless of the shard count: a
    bounded-size Bloom filter first selects candidate documents, and only those are scanned against
    every shard.
    """
    text = col("text").cast("string")
    items = (
        benchmark.select(col("item_id").cast("string"), text)
        .filter(text != "")
        .distinct()
    )
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = total_bytes // index_bytes + 1
    no_match = lit(None).cast(f"struct<{_MATCH_FIELDS}>")

    def collect_shard(shard: int) -> pa.Table:
        return items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        ).toArrow()

    def scan(df: DataFrame, shard: int, earlier: Column = no_match) -> DataFrame:
        kernel = partial(_scan, _ItemIndex(collect_shard(shard), window))
        return with_struct_fields(
            df, apply_arrow_kernel(kernel, _RESULT_SCHEMA, text, earlier)
        )

    if n_shards == 1:
        result = scan(docs, 0)
    else:
        bloom_filter = _WindowBloomFilter(min(total_bytes, _LARGEST_SIEVE), window)
        for shard in range(1, n_shards):
            bloom_filter.add(collect_shard(shard))
        candidates = docs.filter(
            apply_arrow_kernel(bloom_filter.passes, "boolean", text)
        )
        texts = materialize(
            candidates.select(row_key().alias("key"), "text"), "suspects"
        )
        hits = (
            scan(texts, shard).filter(col("n_hit") > 0) for shard in range(1, n_shards)
        )
        match_dfs = [
            materialize(df.drop("text", "clean_text"), "passages") for df in hits
        ]
        keyed = docs.withColumn(join_key := unique_column_name(docs), row_key())
        matches = _merge_matches(match_dfs).toDF(
            join_key, earlier := unique_column_name(keyed)
        )
        result = scan(keyed.join(matches, join_key, "left"), 0, col(earlier)).drop(
            join_key, earlier
        )

    meets_threshold = 100 * col("n_hit") >= coverage_percent * col("n_words")
    return result.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest.

    See ``find_benchmark_passages`` for ``options`` and edge cases. The result has exactly the
    columns of ``docs``, and rows with no matching passage are unchanged.
    """
    packed = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    retained = find_benchmark_passages(packed, benchmark, **options).filter(
        ~col("contaminated")
    )
    return retained.select(
        inline(array(col("row").withField("text", col("clean_text"))))
    )
