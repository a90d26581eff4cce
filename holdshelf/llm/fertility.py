"""Quality filters based on simple text statistics and the fertility of public tokenizers.

Low-quality text tokenises differently from prose: it needs more tokens per character, triggers
byte fallback, or has low token entropy. Typical values vary by language, so the thresholds are
fitted on the corpus itself.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    lit,
    map_from_arrays,
    percentile,
    size,
    struct,
    when,
)

from holdshelf.llm.arrays import (
    flatten_code_points,
    map_characters,
    concat_ranges,
    row_sums,
    struct_array,
)
from holdshelf.llm.columns import (
    MEGABYTE,
    apply_arrow_kernel,
    valid_utf8_text,
    unique_column_name,
    with_struct_fields,
)
from holdshelf.llm.vocabularies import Vocabulary
from holdshelf.llm.words import Words
from holdshelf.sources.workspace import materialize

SYMBOLS = "#*$%&|<>"
NO_SCRIPT = "NONE"
_MEASURES = ("chars_per_token", "fallback_share", "token_entropy")
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Longer words are tokenised in chunks of this many characters, because merging is superlinear.
_MAX_WORD_LENGTH = 256


@dataclass(frozen=True)
class FertilityRules:
    """Document quality thresholds and settings for the bands of accepted values.

    A band extends beyond a group's quartiles by the largest of ``fence`` times the interquartile
    range, ``relative_margin`` times the lower quartile, and ``absolute_margin``. Bands are fitted
    only for groups with at least ``min_group`` documents.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 3.0
    relative_margin: float = 0.15
    absolute_margin: float = 0.05
    min_group: int = 20


def _token_measures(
    vocabulary: Vocabulary,
    word_strings: list[str],
    words: Words,
    char_counts: np.ndarray,
) -> pa.Array:
    ids, offsets = vocabulary.encode(word_strings)
    codes = words.coded[0]
    n_vocab = len(vocabulary.is_fallback)
    lengths = np.diff(offsets)[codes]
    keys = (
        np.repeat(words.text_of * n_vocab, lengths)
        + ids[concat_ranges(offsets[codes], lengths)]
    )
    keys, counts = np.unique(keys, return_counts=True)
    text_offsets = np.searchsorted(keys, np.arange(len(char_counts) + 1) * n_vocab)

    n_tokens = row_sums(counts, text_offsets)
    frequencies = counts / np.repeat(n_tokens, np.diff(text_offsets))
    values = (
        char_counts / np.maximum(n_tokens, 1),
        row_sums(frequencies * vocabulary.is_fallback[keys % n_vocab], text_offsets),
        row_sums(frequencies * np.log2(1 / frequencies), text_offsets),
    )
    return pa.StructArray.from_arrays(
        [pa.array(v, mask=n_tokens == 0) for v in values], _MEASURES
    )


def _detect_main_scripts(
    code_points: np.ndarray, offsets: np.ndarray, words: Words
) -> pa.Array:
    """Return each text's most common script, using the first word of each letter's Unicode name."""
    script_ids = {NO_SCRIPT: 0}

    def get_script_id(character: str) -> int:
        name = (
            unicodedata.name(character, "UNNAMED") if character.isalpha() else NO_SCRIPT
        )
        return script_ids.setdefault(name.split()[0], len(script_ids))

    scripts = map_characters(code_points, get_script_id)
    names = [NO_SCRIPT, *sorted(script_ids.keys() - {NO_SCRIPT})]
    letter_counts = np.zeros((len(names), len(words.counts)), np.int64)
    for row, name in enumerate(names[1:], 1):
        letters_per_word = row_sums(scripts == script_ids[name], offsets)[
            words.coded[0]
        ]
        letter_counts[row] = row_sums(letters_per_word, words.offsets)
    return pa.array(names).take(letter_counts.argmax(axis=0))


def _count_duplicate_lines(text: bytes | None) -> int:
    lines = [line for line in (text or b"").split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _split_long_word(word: str) -> str:
    return " ".join(
        word[i : i + _MAX_WORD_LENGTH] for i in range(0, len(word), _MAX_WORD_LENGTH)
    )


def _measure_texts(vocabularies: Sequence[Vocabulary], texts: pa.Array) -> pa.Array:
    words = Words(texts)
    codes, distinct_words = words.coded
    code_points, offsets = flatten_code_points(distinct_words)
    lengths = np.diff(offsets) - 1
    symbol_counts = row_sums(np.isin(code_points, list(map(ord, SYMBOLS))), offsets)
    char_counts = row_sums(lengths[codes], words.offsets)

    word_strings = str(code_points, "utf-32-le").split(" ")[:-1]
    for word_index in np.flatnonzero(lengths > _MAX_WORD_LENGTH):
        word_strings[word_index] = _split_long_word(word_strings[word_index])
    fertility = {
        v.name: _token_measures(v, word_strings, words, char_counts)
        for v in vocabularies
    }
    return struct_array(
        n_words=words.counts,
        word_chars=char_counts,
        n_symbols=row_sums(symbol_counts[codes], words.offsets),
        n_dup_lines=pa.array(
            map(_count_duplicate_lines, texts.cast(pa.large_binary()).to_pylist())
        ),
        n_repeat_words=row_sums(words.repeated(3), words.offsets),
        script=_detect_main_scripts(code_points, offsets, words),
        fertility=struct_array(**fertility),
    )


def measure_fertility(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    rules: FertilityRules = FertilityRules(),
) -> DataFrame:
    """Add text statistics, the dominant ``script`` and ``fertility`` metrics, without a shuffle.

    The statistics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words in a trigram that occurs more than
    once in the text). ``base_failed`` flags texts with too few words or too much repetition.
    ``fertility`` holds ``chars_per_token``, ``fallback_share`` and ``token_entropy`` (in bits) for
    each vocabulary. Words are tokenised individually, with very long words split into chunks. Each
    distinct word is tokenised once per batch.
    """
    metric_fields = ", ".join(f"{metric}: double" for metric in _MEASURES)
    fertility_fields = ", ".join(
        f"`{v.name}`: struct<{metric_fields}>" for v in vocabularies
    )
    count_fields = ", ".join(f"{name} long" for name in _COUNTS)
    schema = f"{count_fields}, script string, fertility struct<{fertility_fields}>"
    kernel = partial(_measure_texts, vocabularies)
    metrics_df = with_struct_fields(
        docs, apply_arrow_kernel(kernel, schema, valid_utf8_text(), size=4 * MEGABYTE)
    )
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )
    return metrics_df.withColumn("base_failed", failed)


def _measure_values(metrics_df: DataFrame) -> dict[str, Column]:
    return {
        f"{vocabulary}.{metric}": col("fertility")[vocabulary][metric]
        for vocabulary in metrics_df.schema["fertility"].dataType.names
        for metric in _MEASURES
    }


def _group_keys(language: str | None) -> list[Column]:
    """Return the grouping keys, most specific first: script/language (if given), then script."""
    language_keys = [concat("script", lit("/"), col(language))] if language else []
    return [*language_keys, col("script")]


def fit_bands(
    metrics_df: DataFrame,
    language: str | None = None,
    rules: FertilityRules = FertilityRules(),
) -> DataFrame:
    """Fit ``bands`` for each ``group`` from all documents that pass the base rules.

    ``bands`` maps each metric to its ``low`` and ``high`` bounds. Exact quartiles are computed on
    values rounded to three decimals, which keeps the shuffled histograms small. Entropy has no
    upper bound because it grows with text length, and the fallback share has no lower bound.
    """

    def build_band(name: str, value: Column) -> Column:
        quartiles = percentile(F.round(value, 3), [0.25, 0.75])
        q1, q3 = quartiles[0], quartiles[1]
        margin = greatest(
            rules.fence * (q3 - q1),
            rules.relative_margin * q1,
            lit(rules.absolute_margin),
        )
        low = lit(0.0) if name.endswith("fallback_share") else q1 - margin
        high = lit(float("inf")) if name.endswith("token_entropy") else q3 + margin
        return struct(low.alias("low"), high.alias("high"))

    cols = _measure_values(metrics_df)
    bands = map_from_arrays(
        lit(list(cols)), array(*map(build_band, cols, cols.values()))
    )
    members = metrics_df.filter(~col("base_failed")).select(
        explode(array_compact(array(*_group_keys(language)))).alias("group"),
        "fertility",
    )
    bands_df = members.groupBy("group").agg(
        count("*").alias("documents"), bands.alias("bands")
    )
    return bands_df.filter(col("documents") >= rules.min_group)


def apply_bands(
    metrics_df: DataFrame, bands: DataFrame, language: str | None = None
) -> DataFrame:
    """Add ``outside_bands`` (metrics outside the most specific available bands) and ``kept``."""
    result, band_cols = metrics_df, []
    for group_key in _group_keys(language):
        band_cols.append(name := unique_column_name(result))
        lookup_df = bands.select(struct("group", "bands").alias(name))
        result = result.join(lookup_df, group_key == col(name)["group"], "left")
    bounds = coalesce(*band_cols)["bands"]
    outliers = [
        when(~value.between(bounds[name]["low"], bounds[name]["high"]), name)
        for name, value in _measure_values(metrics_df).items()
    ]
    result = result.withColumn("outside_bands", array_compact(array(*outliers))).drop(
        *band_cols
    )
    return result.withColumn("kept", ~col("base_failed") & (size("outside_bands") == 0))


def judge_fertility(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    language: str | None = None,
    rules: FertilityRules = FertilityRules(),
) -> DataFrame:
    """Compute metrics for ``docs``, then fit and apply bands. The ``text`` column is dropped.

    ``language`` is a column name. Documents whose language is null or too rare fall back to their
    script's bands, or to the base rules alone if the script is also too rare. Ties between scripts
    are broken alphabetically. Null and empty texts have zero counts and null fertility, and fail
    the base rules; long texts are not truncated. Every row is counted and evaluated, even if its
    ID is null or duplicated. Empty input yields no rows. Other input columns are preserved unless
    an added column has the same name.
    """
    metrics_df = materialize(
        measure_fertility(docs, vocabularies, rules).drop("text"), "fertility"
    )
    bands = materialize(fit_bands(metrics_df, language, rules), "bands")
    return apply_bands(metrics_df, bands, language)
