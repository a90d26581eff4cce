"""Line-level quality classifier based on a linear-chain conditional random field (CRF)."""

import unicodedata
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, posexplode, xxhash64

from holdshelf.llm.arrays import (
    distinct,
    flatten_code_points,
    list_array,
    map_characters,
    row_indices,
    row_sums,
    struct_array,
)
from holdshelf.llm.columns import (
    apply_arrow_kernel,
    valid_utf8_text,
    with_struct_fields,
)
from holdshelf.llm.crf import LinearChainCRF
from holdshelf.llm.words import Words

_SMALL, _CAPITAL, _DIGIT, _STOP, _PUNCTUATION, _SYMBOL, _SPACE = range(7)
_SENTENCE_TERMINATORS = ".!?。！？।؟"
_PROSE_PUNCTUATION = ",;:'\"()-‘’“”„«»–—¿¡、，；：「」"
_NUM_LINE_FEATURES = 15
# Lines per training chain, and per run. Each chain concatenates runs from different documents.
_CHAIN_LINES, _RUN_LINES = 32, 8


def _character_class(character: str) -> int:
    if unicodedata.category(character)[0] in "LM":
        return _CAPITAL if character.isupper() else _SMALL
    if character.isspace():
        return _SPACE
    if character.isdigit():
        return _DIGIT
    return (
        _STOP
        if character in _SENTENCE_TERMINATORS
        else _PUNCTUATION if character in _PROSE_PUNCTUATION else _SYMBOL
    )


class _Lines:
    """Line ``numbers``, ``lengths`` and ``features`` for the non-blank lines of each text.

    The features are language-agnostic and need no word list: character class ratios, ratios of
    short, sentence-ending and repeated words, and word, line and text lengths.
    """

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        word_ids, vocabulary = words.coded
        line_numbers = words.line_numbers()
        line_starts = np.flatnonzero(
            np.diff(line_numbers, prepend=-1) | np.diff(words.text_of, prepend=-1)
        )
        line_offsets = np.append(line_starts, len(words))
        self.offsets = np.searchsorted(line_starts, words.offsets)
        self.numbers = line_numbers[line_starts]

        code_points, char_offsets = flatten_code_points(vocabulary)
        char_classes = map_characters(code_points, _character_class)
        word_lengths = (np.diff(char_offsets) - 1)[word_ids]
        ends_sentence = (char_classes[char_offsets[1:] - 2] == _STOP)[word_ids]
        is_short = (
            (np.diff(char_offsets) <= 4) & (char_classes[char_offsets[:-1]] <= _CAPITAL)
        )[word_ids]
        line_word_ids, _ = distinct(
            row_indices(line_offsets) * len(vocabulary) + word_ids
        )
        self.lengths = row_sums(word_lengths, line_offsets)
        word_counts = np.diff(line_offsets)

        char_ratios = [
            row_sums(
                row_sums(char_classes == char_class, char_offsets)[word_ids],
                line_offsets,
            )
            / self.lengths
            for char_class in (_CAPITAL, _DIGIT, _STOP, _PUNCTUATION, _SYMBOL)
        ]
        inverse_freq = 1 / np.bincount(line_word_ids)[line_word_ids]
        repeats_prev = np.diff(line_word_ids, prepend=-1) == 0
        word_ratios = [
            row_sums(values, line_offsets) / word_counts
            for values in (
                ends_sentence,
                is_short,
                words.repeated(3),
                inverse_freq,
                repeats_prev,
            )
        ]
        length_features = [
            np.log(word_counts),
            np.log(self.lengths / word_counts),
            1 / np.sqrt(self.lengths),
            1
            / np.sqrt(row_sums(self.lengths, self.offsets)[words.text_of[line_starts]]),
        ]
        ends_with_terminator = ends_sentence[line_offsets[1:] - 1]
        self.features = np.column_stack(
            [*char_ratios, *word_ratios, *length_features, ends_with_terminator]
        )


def _add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the feature deltas of the previous and next lines to each line's features."""
    line_idx = np.arange(len(features))
    chain_idx = row_indices(offsets)
    prev_features = features[np.maximum(line_idx - 1, offsets[chain_idx])]
    next_features = features[np.minimum(line_idx + 1, offsets[chain_idx + 1] - 1)]
    return np.hstack([features, prev_features - features, next_features - features])


def _extract_line_features(texts: pa.Array) -> pa.Array:
    lines = _Lines(texts)
    feature_vectors = list_array(
        lines.features.ravel(), np.arange(len(lines.features) + 1) * _NUM_LINE_FEATURES
    )
    return list_array(feature_vectors, lines.offsets)


def _score_texts(model: LinearChainCRF, texts: pa.Array) -> pa.Array:
    lines = _Lines(texts)
    good_probs = model.marginals(
        _add_neighbour_features(lines.features, lines.offsets), lines.offsets
    )
    text_lengths = np.maximum(row_sums(lines.lengths, lines.offsets), 1)
    bad_indices = np.flatnonzero(good_probs < 0.5)
    return struct_array(
        score=row_sums(good_probs * lines.lengths, lines.offsets) / text_lengths,
        bad_lines=list_array(
            lines.numbers[bad_indices], np.searchsorted(bad_indices, lines.offsets)
        ),
    )


def _score_column(model: LinearChainCRF) -> Column:
    return apply_arrow_kernel(
        partial(_score_texts, model),
        "score double, bad_lines array<long>",
        valid_utf8_text(),
    )


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 40_000,
) -> LinearChainCRF:
    """Fit the line classifier on document-level ``labels`` (``doc_id``, ``quality`` of 1 or 0).

    Each line inherits its document's label. Since labels are constant within a document, runs of
    lines from different documents are concatenated into chains so the model also sees label
    transitions. Training uses at most ``max_lines`` lines from ``max_documents`` documents, both
    sampled by hash.

    Null labels and labels with no matching document are ignored. If an id has several labels, the
    lowest is used. With no labelled lines, the model classifies every line as good.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).join(
        docs, "doc_id", "left_semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("long").alias("quality")
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    line_features = apply_arrow_kernel(
        _extract_line_features, "array<array<double>>", valid_utf8_text()
    )
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id", "quality", posexplode(line_features).alias("line", "features")
        )
        .orderBy(
            xxhash64("doc_id", floor(col("line") / _RUN_LINES)), "line", "features"
        )
        .limit(max_lines)
        .toArrow()
    )
    if not len(sample):
        return LinearChainCRF(
            np.zeros(3 * _NUM_LINE_FEATURES), bias=10.0, transitions=np.zeros((2, 2))
        )
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
    )
    chain_offsets = np.append(np.arange(0, len(sample), _CHAIN_LINES), len(sample))
    return LinearChainCRF.fit(
        _add_neighbour_features(features, chain_offsets),
        chain_offsets,
        sample["quality"].to_numpy(),
    )


def score_lines(docs: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add ``score``, the expected fraction of characters in good lines, and ``bad_lines``.

    ``bad_lines`` holds the zero-based numbers of the lines that are more likely bad than good.
    Scores depend only on the text, so ids may be null or duplicated and identical texts get the
    same score. Blank lines are skipped, long texts are not truncated, and null or empty texts
    score 0. Empty input gives empty output. Existing columns are preserved unless they share a
    name with an added column.
    """
    return with_struct_fields(docs, _score_column(model))


def drop_low_quality(
    docs: DataFrame, model: LinearChainCRF, min_score: float
) -> DataFrame:
    """Filter ``docs`` to the rows whose ``score_lines`` score is at least ``min_score``."""
    return docs.filter(_score_column(model)["score"] >= min_score)
