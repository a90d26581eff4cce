"""Tests for the CRF against brute-force enumeration and the line classifier on held-out data."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from holdshelf.llm.crf import LinearChainCRF
from holdshelf.llm.line_quality import drop_low_quality, fit_line_model, score_lines
from holdshelf.llm.queries import quality_scores, read_table
from tests.llm.texts import prose
from tests.support.compare import assert_same_rows, values

OFFSETS = np.array([0, 1, 1, 6, 9])
LABELS_SCHEMA = "doc_id long, quality int"


def model_from_params(params):
    return LinearChainCRF(params[:3], params[3], params[4:].reshape(2, 2))


def test_marginals_and_likelihood_match_brute_force():
    rng = np.random.default_rng(0)
    model = model_from_params(rng.normal(size=8))
    features = rng.normal(size=(9, 3))
    labellings = np.array(list(product((0, 1), repeat=9)))
    scores = labellings @ (features @ model.weights + model.bias)
    for start, end in pairwise(OFFSETS):
        for previous, current in pairwise(range(start, end)):
            scores += model.transitions[labellings[:, previous], labellings[:, current]]
    probs = np.exp(scores) / np.exp(scores).sum()
    assert model.marginals(features, OFFSETS) == pytest.approx(probs @ labellings)
    assert model.loss(features, OFFSETS, labellings[77])[0] == pytest.approx(
        -np.log(probs[77])
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    params = rng.normal(size=8)
    data = (rng.normal(size=(9, 3)), OFFSETS, rng.integers(2, size=9))
    loss, gradient = model_from_params(params).loss(*data)
    expected = [
        (model_from_params(params + step).loss(*data)[0] - loss) / 1e-6
        for step in 1e-6 * np.eye(8)
    ]
    assert gradient == pytest.approx(expected, abs=1e-4)


def junk(seed, words):
    """Generate deliberately corrupted synthetic text."""
    return prose(seed, words).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(table):
    docs = table((n, prose(n, 150) if n % 3 else junk(n, 150)) for n in range(120))
    labels = [(n, int(n % 3 > 0)) for n in range(120)] + [
        (3, 1),
        (4, None),
        (None, 0),
        (999, 0),
    ]
    return fit_line_model(docs, table(labels, LABELS_SCHEMA))


def test_detects_bad_lines_and_weights_score_by_line_length(table, model):
    def make_line(make_text, words):
        return make_text(words, words).replace("\n", " ")

    lines = [
        make_line(prose, 60),
        make_line(prose, 90),
        "",
        make_line(junk, 20),
        make_line(junk, 30),
        make_line(prose, 50),
    ]
    texts = ["\n".join(lines), prose(500, 40_000), junk(501, 40_000), None, "", " \n "]
    docs = table(enumerate(texts))
    scored = score_lines(docs, model).sort("doc_id").collect()
    assert scored[0].bad_lines == [3, 4]
    assert [row.score for row in scored] == pytest.approx(
        [0.8, 1, 0, 0, 0, 0], abs=0.08
    )
    assert sorted(values(drop_low_quality(docs, model, 0.7), "doc_id")) == [0, 1]


def test_model_fit_without_labels_scores_lines_as_good(table):
    docs = table([(1, junk(1, 9))])
    assert (
        values(
            score_lines(docs, fit_line_model(docs, table([], LABELS_SCHEMA))), "score"
        )[0]
        > 0.99
    )


def test_predicts_held_out_quality_without_label_leakage(spark, sample, tmp_path):
    scores = quality_scores(spark, sample)
    labels = read_table(spark, sample, "labels")
    held_out = scores.where("held_out").join(labels, "doc_id").toPandas()
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9

    flipped = when(col("held_out"), 1 - col("quality")).otherwise(col("quality"))
    flipped_labels = labels.join(scores, "doc_id").select(
        "doc_id", flipped.alias("quality")
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_table(spark, sample, "documents").select("doc_id", "text")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(quality_scores(spark, str(tmp_path)), scores)
