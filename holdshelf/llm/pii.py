"""PII detection by weak supervision. Executors run only built-in Spark functions.

Regexes generate candidate spans and several labelers vote on each. Spark counts the vote patterns
over the whole corpus. From these counts alone, expectation-maximisation estimates each labeler's
reliability, and the resulting soft labels train a logistic span classifier.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    col,
    concat,
    exp,
    format_string,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from holdshelf.llm.columns import (
    valid_utf8_text,
    unique_column_name,
    with_struct_fields,
)
from holdshelf.llm.label_model import (
    estimate_reliabilities,
    fit_logistic,
    posteriors,
    vote_weights,
)
from holdshelf.llm.pii_labelers import FINDERS, KINDS, LABELERS, TRAITS, extract_traits
from holdshelf.llm.spans import find_spans, let, max_preceding_ends, replace_spans


@dataclass(frozen=True)
class SpanModel:
    """Labeler ``reliabilities`` and classifier ``weights`` for each finder.

    The weights are ordered as votes, traits, then the intercept.
    """

    reliabilities: list[list[float]]
    weights: list[list[float]]


def _map_candidates(map_fn: Callable[[int, Column, Column], Column]) -> Column:
    """Return an array of ``map_fn(finder_idx, span, features)`` for all candidates in the text."""

    def apply_finder(finder_idx: int, text: Column) -> Column:
        def map_span(span: Column) -> Column:
            features = concat(
                FINDERS[finder_idx].votes(span), extract_traits(span), array(lit(1))
            )
            return let(features, lambda values: map_fn(finder_idx, span, values))

        return transform(find_spans(text, FINDERS[finder_idx].pattern), map_span)

    def apply_all_finders(text: Column) -> Column:
        candidate_arrays = []
        for trigger, finder_indices in groupby(
            range(len(FINDERS)), lambda i: FINDERS[i].trigger
        ):
            candidates = concat(
                *[apply_finder(finder_idx, text) for finder_idx in finder_indices]
            )
            candidate_arrays.append(
                when(text.rlike(trigger), candidates).otherwise(array())
            )
        return concat(*candidate_arrays)

    return let(valid_utf8_text(), apply_all_finders)


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Estimate the labelers' reliabilities on all candidates in ``docs`` and train the classifier.

    No labels are needed. Candidates with no positive vote are treated as negative examples. The
    driver collects one count per finder and feature pattern, under 70,000 rows for any corpus.
    For a finder with no candidates, the classifier falls back to an equally weighted vote.
    """
    patterns = _map_candidates(
        lambda finder_idx, _, features: struct(
            lit(finder_idx).alias("finder"), features.alias("features")
        )
    )
    pattern_counts = sorted(
        docs.select(inline(patterns)).groupBy("finder", "features").count().collect()
    )

    model = SpanModel([], [])
    for finder_idx in range(len(FINDERS)):
        table = [
            [*features, count]
            for finder, features, count in pattern_counts
            if finder == finder_idx
        ]
        table = np.array(table, float).reshape(-1, len(LABELERS) + len(TRAITS) + 2)
        features, votes, counts = table[:, :-1], table[:, : len(LABELERS)], table[:, -1]
        reliabilities = estimate_reliabilities(votes, counts)
        targets = posteriors(votes, reliabilities) * (votes > 0).any(axis=1)
        prior = np.append(vote_weights(reliabilities), np.zeros(len(TRAITS) + 1))
        model.reliabilities.append(reliabilities.tolist())
        model.weights.append(fit_logistic(features, targets, counts, prior).tolist())
    return model


def _accepted_spans(model: SpanModel, min_probability: float) -> Column:
    def classify(finder_idx: int, span: Column, features: Column) -> Column:
        finder = FINDERS[finder_idx]
        terms = zip_with(
            features, lit(model.weights[finder_idx]), lambda x, weight: x * weight
        )
        log_odds = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
        has_positive_vote = array_contains(F.slice(features, 1, len(LABELERS)), 1)
        return struct(
            span["start"].alias("start"),
            lit(KINDS.index(finder.kind)).alias("kind_number"),
            *[span[name].alias(name) for name in ("end", "byte_start", "byte_end")],
            lit(finder.kind).alias("kind"),
            (lit(finder.is_certain) & finder.passes(span["value"])).alias("is_certain"),
            when(has_positive_vote, 1 / (1 + exp(-log_odds)))
            .otherwise(0.0)
            .alias("probability"),
        )

    def with_sort_key(span: Column) -> Column:
        sort_key = array(span["start"], -span["end"], (~span["is_certain"]).cast("int"))
        return struct(sort_key.alias("order"), span.alias("span"))

    def drop_nested_spans(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans, lambda span, i: span["is_certain"] | (span["end"] > max_ends[i])
            )

        return let(max_preceding_ends(spans, "end"), filter_spans)

    accepted = F.filter(
        _map_candidates(classify),
        lambda span: span["is_certain"] | (span["probability"] >= min_probability),
    )
    sorted_spans = sort_array(transform(accepted, with_sort_key))["span"]
    return sort_array(let(sorted_spans, drop_nested_spans))


def find_pii(
    docs: DataFrame, model: SpanModel, min_probability: float = 0.6
) -> DataFrame:
    """Add ``pii_spans``, sorted by ``start`` and then by ``kind`` in the order of ``KINDS``.

    Email addresses, IP addresses, card numbers and international phone numbers that pass validation
    are always included and flagged ``is_certain``. Other candidates need a ``probability`` of at
    least ``min_probability`` and are dropped if nested in another span. Offsets follow the
    conventions of ``spans.find_spans``.

    Rows are processed independently and without truncation, so ids may be null or duplicated. Null
    and empty texts have no spans, and empty input gives empty output. Existing columns are
    preserved unless they share a name with an added column.
    """
    return with_struct_fields(
        docs, struct(_accepted_spans(model, min_probability).alias("pii_spans"))
    )


def redact_pii(
    docs: DataFrame, model: SpanModel, min_probability: float = 0.6
) -> DataFrame:
    """Replace the spans that ``find_pii`` detects in ``text`` with placeholders like ``<EMAIL>``.

    Overlapping spans are merged into one placeholder, using the first span's kind. All rows and
    columns are preserved, and texts without spans, including nulls, are unchanged.
    """
    spans_col = unique_column_name(docs)
    docs_with_spans = with_struct_fields(
        docs, struct(_accepted_spans(model, min_probability).alias(spans_col))
    )
    redacted = replace_spans(
        valid_utf8_text(),
        col(spans_col),
        lambda span: format_string("<%S>", span["kind"]),
    )
    return docs_with_spans.withColumn("text", redacted).drop(spans_col)
