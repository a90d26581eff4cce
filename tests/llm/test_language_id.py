"""Tests for language identification: codeword distances, decoding and held-out accuracy."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from holdshelf.llm.language_id import (
    MAX_LANGUAGES,
    LanguageModel,
    build_code_matrix,
    fit_language_model,
    identify_languages,
)
from holdshelf.llm.queries import predicted_languages, read_table
from tests.llm.texts import prose
from tests.support.compare import assert_same_rows, values

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def make_synthetic_text(language, seed, num_words=60):
    rng = random.Random(language)
    return prose(
        seed,
        num_words,
        " ".join("".join(rng.sample("aeioulmnrstk", 2)) for _ in range(14)),
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 12, 100])
def test_codewords_differ_in_over_half_their_bits(languages):
    code = build_code_matrix(languages)
    assert min((a != b).mean() for a, b in combinations(code, 2)) > 0.5
    assert (code.min(axis=0) < code.max(axis=0)).all()


def test_decode_corrects_any_three_errors_in_fifteen_bits():
    code = build_code_matrix(12)
    model = LanguageModel([], code, np.ones_like(code), np.empty(0))
    for flipped_bits in combinations(range(15), 3):
        margins = np.where(np.isin(range(15), flipped_bits), -code, code)
        assert model.decode(margins)[0].tolist() == list(range(12))


def test_decode_downweights_unreliable_bits():
    code = np.array([[1.0, 1], [-1, -1]])
    margins = np.array([[0.6, -0.8]])
    for reliability, expected in ((0.5, 1), (0.99, 0)):
        model = LanguageModel([], code, np.array([[reliability, 0.5]] * 2), np.empty(0))
        assert model.decode(margins)[0] == expected


def test_identifies_twelve_languages_and_flags_ambiguous_texts(table):
    rows = [(n, make_synthetic_text(n % 12, n), f"l{n % 12}") for n in range(240)]
    model = fit_language_model(
        table([*rows, (-1, "12", "none"), (None, "ab", None)], LABELLED_SCHEMA)
    )
    expected = {make_synthetic_text(n, 999): (f"l{n}", False) for n in range(12)}
    expected[
        f"{make_synthetic_text(1, 1, 500)} {make_synthetic_text(2, 2, 60_000)}"
    ] = ("l2", False)
    expected |= dict.fromkeys([None, "", "12 + 34 … ́"], ("und", True))
    ambiguous_texts = [
        f"{make_synthetic_text(1, 1, 500)} {make_synthetic_text(2, 2, 500)}",
        "ένα άγνωστο αλφάβητο",
    ]
    predictions = identify_languages(
        table(enumerate([*expected, *ambiguous_texts])), model
    ).collect()
    actual = {row.text: (row.lang_pred, row.ambiguous) for row in predictions}
    assert {text: actual[text] for text in expected} == expected
    assert all(
        actual[text][0] in model.languages and actual[text][1]
        for text in ambiguous_texts
    )
    assert len(model.languages) == 12 and all(
        0 <= row.score <= 1 for row in predictions
    )


@pytest.mark.parametrize(("label", "expected"), [("xx", "xx"), (None, "und")])
def test_handles_one_or_zero_training_languages(table, label, expected):
    docs = table([(1, prose(1, 30), label)], LABELLED_SCHEMA)
    assert values(identify_languages(docs, fit_language_model(docs)), "lang_pred") == [
        expected
    ]


def test_fit_rejects_too_many_languages(table):
    with pytest.raises(ValueError, match="lang"):
        fit_language_model(
            table([(n, "a", str(n)) for n in range(MAX_LANGUAGES + 1)], LABELLED_SCHEMA)
        )


def test_predicts_held_out_languages_without_label_leakage(spark, sample, tmp_path):
    predictions = predicted_languages(spark, sample)
    docs = read_table(spark, sample, "documents").join(predictions, "doc_id")
    assert (
        np.mean(values(docs.filter("held_out"), col("lang") == col("lang_pred")))
        >= 0.98
    )

    masked = docs.withColumn("lang", when(col("held_out"), "xx").otherwise(col("lang")))
    masked.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(predicted_languages(spark, str(tmp_path)), predictions)


def test_duplicate_ids_do_not_skew_or_inflate_training_sample(table):
    def fit_weights(rows, sample_size):
        labelled = [
            (0, "zzz qqq", "xx"),
            *[(doc_id, text, "en") for doc_id, text in rows],
        ]
        docs = table(labelled, LABELLED_SCHEMA)
        return fit_language_model(docs, documents_per_language=sample_size).weights

    rows = [(1, "aaa"), (2, "bbb")]
    assert (fit_weights(rows * 5, 2) == fit_weights(rows, 2)).all()
    null_id_weights = fit_weights([(None, text) for _, text in rows], 1)
    assert any((null_id_weights == fit_weights([row], 1)).all() for row in rows)
