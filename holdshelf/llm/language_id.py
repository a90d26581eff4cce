"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and one linear classifier over character n-grams predicts each bit.
Codewords differ in about half their bits, so several classifiers can be wrong without changing the
result. Decoding weights each bit's loss by its per-language accuracy (Escalera et al., 2010).
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    inline,
    posexplode,
    xxhash64,
)

from holdshelf.llm.arrays import (
    flatten_code_points,
    list_array,
    map_characters,
    splitmix64,
    concat_ranges,
    row_sums,
    struct_array,
)
from holdshelf.llm.columns import (
    MEGABYTE,
    apply_arrow_kernel,
    valid_utf8_text,
    with_struct_fields,
)
from holdshelf.llm.words import SPACE, UNPUNCTUATED, Words
from holdshelf.operators.ranking import rank_in_groups
from holdshelf.sources.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
_BUCKETS = 1 << 16
_MAX_NGRAM_LENGTH = 4
_RIDGE_PENALTY = 1e-3


def build_code_matrix(n_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: an exhaustive code for up to five, else Hadamard."""
    if n_languages == 1:
        return np.ones((1, 1))
    rows = (
        1 << np.arange(n_languages) >> 1 if n_languages <= 5 else np.arange(n_languages)
    )
    columns = np.arange(1, 1 << int(rows.max()).bit_length())
    return 1.0 - 2 * (np.bitwise_count(rows[:, None] & columns) % 2)


def _normalize_letter(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else SPACE
    )


class _Ngrams:
    """Hashed character n-grams for a batch of texts, computed once per distinct word.

    An n-gram may include a leading or trailing space but never crosses a word boundary.
    """

    def __init__(self, texts: pa.Array):
        self.words = Words(texts, UNPUNCTUATED)
        code_points, self.limits = flatten_code_points(self.words.coded[1])
        self.has_letter = self.per_text(map_characters(code_points, str.isalpha)) > 0
        self._letters = map_characters(code_points, _normalize_letter).astype(np.uint64)

    def buckets(self) -> Iterator[np.ndarray]:
        """For each n, yield the hash bucket of the n-gram ending at each character (0 if none)."""
        hashes = self._letters
        is_valid = np.ones(len(self._letters), bool)
        has_letter = self._letters != SPACE
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            hashes = splitmix64(hashes)
            yield np.where(is_valid & has_letter, hashes % (_BUCKETS - 1) + 1, 0).view(
                np.int64
            )
            if length > 1:
                is_valid &= np.roll(self._letters, length - 1) != SPACE
            prev_letters = np.roll(self._letters, length)
            hashes = hashes + prev_letters
            has_letter = has_letter | (prev_letters != SPACE)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per text, given one value per character of the distinct words."""
        return row_sums(
            row_sums(values, self.limits)[self.words.coded[0]], self.words.offsets
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each classifier's margin for each text: the mean weight of the text's n-grams."""
        buckets = list(self.buckets())
        ngram_counts = np.maximum(
            self.per_text(sum(bucket > 0 for bucket in buckets)), 1
        )
        totals = [
            self.per_text(sum(row[b].astype(float) for b in buckets)) for row in weights
        ]
        return np.column_stack(totals) / ngram_counts[:, None]


def _compute_ngram_profiles(texts: pa.Array) -> pa.Array:
    """Return the relative frequency of each n-gram bucket in each text."""
    ngrams = _Ngrams(texts)
    codes = ngrams.words.coded[0]
    lengths = np.diff(ngrams.limits)[codes]
    char_indices = concat_ranges(ngrams.limits[codes], lengths)
    base_keys = np.repeat(ngrams.words.text_of * _BUCKETS, lengths)
    keys = np.concatenate(
        [base_keys + buckets[char_indices] for buckets in ngrams.buckets()]
    )
    keys, counts = np.unique(keys[keys % _BUCKETS > 0], return_counts=True)
    text_offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * _BUCKETS)
    frequencies = counts / np.repeat(
        row_sums(counts, text_offsets), np.diff(text_offsets)
    )
    return list_array(
        struct_array(bucket=keys % _BUCKETS, share=frequencies), text_offsets
    )


def _predict_bits(weights: np.ndarray, texts: pa.Array) -> pa.Array:
    bits = _Ngrams(texts).margins(weights) > 0
    return list_array(bits.ravel(), np.arange(len(texts) + 1) * len(weights))


def _fit_classifiers(profiles: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Fit minimum-norm weights per bit that map each language's mean profile to its codeword.

    Uses ridge regression, with each weight's penalty scaled by the frequency of its n-gram.
    """
    scaled_profiles = profiles / (profiles.sum(axis=0) + 1 / _BUCKETS)
    gram_matrix = profiles @ scaled_profiles.T + _RIDGE_PENALTY * np.eye(len(profiles))
    return (np.linalg.solve(gram_matrix, codewords).T @ scaled_profiles).astype(
        np.float32
    )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    ``codewords`` and ``accuracies`` have one row per language; ``weights`` has one row per bit.
    """

    languages: list[str]
    codewords: np.ndarray
    accuracies: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the codeword with the lowest weighted loss, and a confidence, per row.

        Confidence is 1 for a perfect fit. It is 0 if another codeword fits equally well, or if the
        fit is no better than it would be with all-zero margins.
        """
        bit_weights = self.accuracies / self.accuracies.sum(axis=1, keepdims=True)
        losses = [
            (np.maximum(1 - margins * codeword, 0) ** 2 * weights).sum(axis=1)
            for codeword, weights in zip(self.codewords, bit_weights, strict=True)
        ]
        best_loss, second_best_loss = np.sort([*losses, np.ones(len(margins))], axis=0)[
            :2
        ]
        confidence = np.where(best_loss < 1, 1 - best_loss / second_best_loss, 0)
        return np.argmin(losses, axis=0), confidence


def _draw_sample(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per language.

    IDs are sampled first, which avoids reading the text. One ID can map to any number of texts, so
    the matching texts are then sampled too. Both stages distribute each language's ranking across
    tasks to handle skew, since a single language may dominate the corpus.
    """

    def sample_by(df: DataFrame, sort_key: Column) -> DataFrame:
        ranked = rank_in_groups(df.distinct(), ["language"], [sort_key], "rank")
        return ranked.filter(col("rank") <= sample_size).drop("rank")

    sampled_ids = sample_by(labelled.select("language", "draw"), col("draw"))
    texts = labelled.join(
        broadcast(sampled_ids), ["language", "draw"], "left_semi"
    ).drop("draw")
    texts = texts.filter(col("text").rlike(r"\p{L}"))
    return materialize(sample_by(texts, xxhash64("text")), "languages")


def fit_language_model(
    docs: DataFrame, language: str = "lang", documents_per_language: int = 1_000
) -> LanguageModel:
    """Train a model on a bounded sample of full texts, with labels from the ``language`` column.

    Up to ``documents_per_language`` distinct texts per language are sampled by hash, even when IDs
    are null or duplicated. Rows with a null language or no letters are ignored; if no rows remain,
    the model predicts every text as undetermined. To bound the model size, raises ``ValueError``
    if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.select(
        xxhash64("doc_id").alias("draw"),
        col(language).cast("string").alias("language"),
        valid_utf8_text().alias("text"),
    ).filter(col("language").isNotNull())
    if labelled.select("language").distinct().count() > MAX_LANGUAGES:
        raise ValueError(
            f"The column {language} has more than {MAX_LANGUAGES} different values"
        )
    sample = _draw_sample(labelled, documents_per_language)

    ngrams = apply_arrow_kernel(
        _compute_ngram_profiles,
        "array<struct<bucket: long, share: double>>",
        col("text"),
    )
    totals = (
        sample.select("language", inline(ngrams))
        .groupBy("language", "bucket")
        # Sum as integers so the result does not depend on aggregation order.
        .agg(F.sum(ceil(col("share") * 1e9)).alias("weight"))
        .toArrow()
    )
    languages = sorted(totals["language"].unique().to_pylist())
    if not languages:
        return LanguageModel(
            [UNDETERMINED], *np.ones((2, 1, 1)), np.zeros((1, _BUCKETS))
        )
    profiles = _build_language_matrix(totals, languages, _BUCKETS)
    codewords = build_code_matrix(len(languages))
    weights = _fit_classifiers(
        profiles / profiles.sum(axis=1, keepdims=True), codewords
    )

    bits = apply_arrow_kernel(
        partial(_predict_bits, weights), "array<boolean>", col("text")
    )
    rates = (
        sample.select("language", posexplode(bits).alias("bit", "is_set"))
        .groupBy("language", "bit")
        .agg((count_if("is_set") + 1) / (count("*") + 2))
        .toArrow()
    )
    positive_rates = _build_language_matrix(rates, languages, len(weights))
    accuracies = np.where(codewords > 0, positive_rates, 1 - positive_rates)
    return LanguageModel(languages, codewords, accuracies, weights)


def _build_language_matrix(
    entries: pa.Table, languages: list[str], n_columns: int
) -> np.ndarray:
    """Build a dense matrix from ``(language, column index, value)`` rows."""
    language, column, value = entries.columns
    matrix = np.zeros((len(languages), n_columns))
    matrix[pc.index_in(language, pa.array(languages)), column] = value
    return matrix


def _identify(model: LanguageModel, min_score: float, texts: pa.Array) -> pa.Array:
    ngrams = _Ngrams(texts)
    predicted, confidence = model.decode(ngrams.margins(model.weights))
    score = np.where(ngrams.has_letter, confidence, 0)
    labels = pa.array([UNDETERMINED, *model.languages])
    return struct_array(
        lang_pred=labels.take(np.where(ngrams.has_letter, predicted + 1, 0)),
        score=score,
        ambiguous=score < min_score,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, a ``score`` from 0 to 1, and ``ambiguous`` (score below ``min_score``).

    Texts that mix languages evenly or match none are ambiguous; ties are broken alphabetically.
    Null texts and texts with no letters get ``und`` with score 0. Predictions depend only on the
    text, which is never truncated, so IDs may be null or duplicated. Empty input yields no rows.
    Input columns are preserved unless an added column has the same name.
    """
    kernel = partial(_identify, model, min_score)
    schema = "lang_pred string, score double, ambiguous boolean"
    return with_struct_fields(
        docs, apply_arrow_kernel(kernel, schema, valid_utf8_text(), size=2 * MEGABYTE)
    )
