"""Tests for rule-based PII detection, the weak-supervision label model and redaction.

All names, numbers, addresses and keys in this module are synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pytest

from holdshelf.llm.label_model import estimate_reliabilities, fit_logistic
from holdshelf.llm.pii import fit_span_model, redact_pii
from holdshelf.llm.pii_labelers import FINDERS, LABELERS
from holdshelf.llm.queries import personal_data_spans, read_table
from tests.llm.texts import EDGE_CASE_TEXTS, prose
from tests.support.compare import values

CARD_NUMBER = "4111111111111111"


def is_valid_card_number(digits):
    luhn_sum = sum(
        sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: is_valid_card_number(re.sub("[ -]", "", text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= sum(map(str.isdigit, text)) <= 15,
    ),
}


def expected_summary(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    span_keys = [
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    ]
    counts = [sum(span[0] == kind for span in spans) for kind in RULES]
    return (
        *counts,
        hashlib.sha256(",".join(span_keys).encode()).hexdigest(),
    ), span_keys


def assert_rule_based_spans(spark, data_dir):
    texts = dict(values(read_table(spark, data_dir, "documents"), "doc_id", "text"))
    result = personal_data_spans(spark, data_dir)
    assert not re.search(
        "Python|Arrow|Exchange", result._jdf.queryExecution().toString()
    )
    rows = result.collect()
    assert len(rows) == len(texts)
    for row in rows:
        summary, span_keys = expected_summary(texts[row.doc_id])
        assert row[1:6] == summary, texts[row.doc_id]
        assert [key for key in row.spans.split(",") if key in span_keys] == span_keys


def test_rule_based_spans_match_reference_on_sample(spark, sample):
    assert_rule_based_spans(spark, sample)


def test_rule_based_spans_match_reference_on_fuzzed_texts(spark, table, tmp_path):
    rng = random.Random(2)
    parts = [
        *"@@..--++  (_a7é📚\n٣",
        "b.c",
        "a@b.c",
        "1.2",
        "255.",
        "256.",
        "0000000000001.",
        "3.4",
    ]
    parts += [
        CARD_NUMBER,
        "4111 1111-1111 1111",
        "30569309025904",
        "+1 (555) 010-",
        "0199",
        "+49 30 1234",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(2_500)]
    table(enumerate(texts + EDGE_CASE_TEXTS)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rule_based_spans(spark, str(tmp_path))


def test_recovers_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.6, 0.8, 0.7])
    true_labels = rng.choice([-1, 1], size=(60_000, 1))
    votes = np.where(rng.random((60_000, 4)) < reliabilities, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts) == pytest.approx(
        reliabilities, abs=0.02
    )


def test_logistic_regression_fits_soft_labels():
    features = np.random.default_rng(0).normal(size=(50, 3))
    weights = np.array([2, -1, 0.5])
    targets = 1 / (1 + np.exp(-features @ weights))
    fitted_weights = fit_logistic(features, targets, np.full(50, 1e6), np.full(3, 9.0))
    assert fitted_weights == pytest.approx(weights, abs=1e-3)


def test_consistently_disagreeing_labeler_gets_low_reliability(table):
    model = fit_span_model(
        table((n, f"contact sales@shop{n}.example.com") for n in range(50))
    )
    reliability = dict(zip(LABELERS, model.reliabilities[0], strict=True))
    assert (
        FINDERS[0].kind == "email"
        and reliability["gazetteer"] == 0.5
        and reliability["cue"] > 0.9
    )


@pytest.fixture(scope="module")
def redacted(table):
    def redact(texts):
        docs = table(enumerate(texts))
        return values(redact_pii(docs, fit_span_model(docs)).sort("doc_id"), "text")

    return redact


def test_redacts_model_detected_spans_without_false_positives(redacted):
    redactions = {
        "📚é ann@example.org, 203.0.113.9.": "📚é <EMAIL>, <IP>.",
        f"+1 (555) 010-0199 {CARD_NUMBER} end": "<PHONE> <CARD> end",
        f"{CARD_NUMBER} {CARD_NUMBER}": "<CARD> <CARD>",
        f"{CARD_NUMBER}@example.org paid": "<EMAIL> paid",
        "my card 4111 1111 1111 1112 is mistyped": "my card <CARD> is mistyped",
        "Call (555) 010-0199 or 01 23 45 67 89": "Call <PHONE> or <PHONE>",
        "SSN: 123-45-6789": "SSN: <NATIONAL_ID>",
        'token = "0a1b2c3d4e5f6a7b8c9d"': 'token = "<SECRET>"',
        "Ask Maria Exampleton or Dr. Xanthe Quill.": "Ask <NAME> or Dr. <NAME>.",
    }
    unchanged = [
        "order number 9999000011112222, ISBN 978-3-16-148410-0",
        "version 300.1.2.3 of commit 0a1b2c3d4e5f6a7b8c9d",
        "Apache License, Version 2.0, on Charles Street",
        prose(1, 2_000),
        *EDGE_CASE_TEXTS,
    ]
    assert redacted([*redactions, *unchanged]) == [*redactions.values(), *unchanged]


def test_long_runs_and_many_spans_do_not_hang_or_overflow_stack(redacted):
    runs = ["a" * 400_000 + " @ 1", "1 " * 200_000, "+1" + "-" * 400_000, "A" * 400_000]
    texts = [*runs, "x@y" + ".z" * 200_000, "é a@b.example " * 30_000]
    assert redacted(texts) == [*runs, "<EMAIL>", "é <EMAIL> " * 30_000]
