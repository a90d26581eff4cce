"""Tests for tokenizer fertility: text counts, per-tokenizer metrics and outlier thresholds."""

import math
from collections import Counter

import pytest
import sentencepiece

from holdshelf.llm.definitions import TEXT_COUNTS_SQL
from holdshelf.llm.fertility import judge_fertility, measure_fertility
from holdshelf.llm.queries import PIECE_MODEL, fertility_verdicts, read_table
from holdshelf.llm.vocabularies import load_vocabulary, resolve_tokenizer_path
from tests.llm.sql import run_corpus_sql
from tests.llm.texts import EDGE_CASE_TEXTS, prose, words_of
from tests.support.compare import assert_same_rows, values

RUSSIAN_SYLLABLES = "ст но то на ен ов ни ра во ко"


def test_counts_match_sql_and_high_quality_documents_are_kept(spark, sample):
    verdicts = fertility_verdicts(spark, sample)
    expected = run_corpus_sql(sample, TEXT_COUNTS_SQL)
    assert_same_rows(verdicts.select(expected.column_names), expected)
    assert verdicts.filter("base_failed AND kept").isEmpty()
    labelled = verdicts.filter("NOT base_failed").join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    confusion_matrix = Counter(values(labelled, "quality", "kept"))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= 0.5 * confusion_matrix[0, True]


def test_counts_match_sql_on_edge_cases(table, vocabularies, tmp_path):
    docs = table(
        enumerate([*EDGE_CASE_TEXTS, "a a a a", "a b c x a b c", prose(1, 30_000)])
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = run_corpus_sql(tmp_path, TEXT_COUNTS_SQL)
    assert_same_rows(
        measure_fertility(docs, vocabularies).select(expected.column_names), expected
    )


def test_metrics_match_direct_tokenization(table, vocabularies):
    texts = [
        prose(1, 200),
        prose(2, 90, RUSSIAN_SYLLABLES),
        "it's 📚📚 ꙮ 12 ሰላም",
        "same " * 70,
    ]
    processor = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL)
    )
    encoders = (
        processor.encode,
        lambda text: vocabularies[1].encode([text])[0].tolist(),
    )
    rows = (
        measure_fertility(table(enumerate(texts)), vocabularies)
        .sort("doc_id")
        .collect()
    )
    for row in rows:
        for vocabulary, encode in zip(vocabularies, encoders, strict=True):
            ids = encode(" ".join(words_of(row.text)))
            probabilities = [count / len(ids) for count in Counter(ids).values()]
            assert tuple(row.fertility[vocabulary.name]) == pytest.approx(
                (
                    row.word_chars / len(ids),
                    vocabulary.is_fallback[ids].mean(),
                    -sum(p * math.log2(p) for p in probabilities),
                )
            )
    assert [row.script for row in rows] == ["LATIN", "CYRILLIC", "ETHIOPIC", "LATIN"]
    assert all(metrics.fallback_share > 0.3 for metrics in rows[2].fertility)


def test_thresholds_are_per_language_with_script_fallback_for_rare_languages(
    table, vocabularies
):
    rare_letters = "q x z j v k w"
    rows = [(prose(seed, 200), "en") for seed in range(150)]
    rows += [(prose(seed, 200, rare_letters), "xx") for seed in range(25)]
    expected = {
        (prose(99, 200, rare_letters), "xx"): True,
        (prose(98, 200, rare_letters), "en"): False,
        (prose(97, 200, rare_letters), None): False,
        (prose(96, 200), "rare"): True,
        (prose(95, 20_000), "en"): True,
        (prose(94, 200).replace("th", "ꙮ"), "en"): False,
        (prose(93, 200, RUSSIAN_SYLLABLES), "en"): True,
        (prose(92, 49), "en"): False,
        (None, None): False,
    }
    docs = table([*rows, *expected], "text string, lang string").selectExpr(
        "*", "text AS copy"
    )
    result = judge_fertility(docs, vocabularies, "lang")
    verdicts = {(row.copy, row.lang): row.kept for row in result.collect()}
    assert {case: verdicts[case] for case in expected} == expected
    assert all(verdicts[row] for row in rows)


def test_errors_name_unsupported_file_and_missing_tokenizer_dir(monkeypatch):
    with pytest.raises(ValueError, match="words.txt"):
        load_vocabulary("words.txt")
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path(PIECE_MODEL)
