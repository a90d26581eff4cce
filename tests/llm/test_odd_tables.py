"""Tests for every operator and stage on nulls, duplicates, column collisions and empty tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql.functions import create_map, lit

from corpus_pipeline import STAGES
from holdshelf.llm.decontamination import find_benchmark_passages
from holdshelf.llm.fertility import judge_fertility
from holdshelf.llm.language_id import fit_language_model, identify_languages
from holdshelf.llm.line_quality import score_lines
from holdshelf.llm.pieces import encode_pieces
from holdshelf.llm.pii import find_pii, fit_span_model
from holdshelf.llm.queries import fit_quality_model, read_table
from holdshelf.llm.sharding import assign_shards
from holdshelf.llm.simhash import group_near_copies
from holdshelf.llm.substrings import remove_repeated_passages
from holdshelf.llm.token_counts import count_tokens
from holdshelf.sources.workspace import materialize
from tests.llm.texts import EDGE_CASE_TEXTS, prose
from tests.support.compare import values

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Intermediate column names used by the operators, followed by one output column per operator.
INTERNAL_COLUMN_NAMES = (
    "_struct0 _work0 _WORK1 a.b a`b bands before block column_0 component count digest draw group "
    "id key language line name others part quality rank row size start _slice _place _whole"
).split()
RESULT_COLUMNS = {
    "fertility": "kept",
    "line_quality": "score",
    "substrings": "n_words",
    "token_counts": "n_tokens",
    "sharding": "shard",
    "decontamination": "clean_text",
    "simhash": "fingerprint",
    "pieces": "piece_ids",
    "language_id": "lang_pred",
    "pii": "pii_spans",
}


@pytest.fixture(scope="module")
def operators(spark, sample, piece_model, vocabularies):
    benchmark = read_table(spark, sample, "benchmark")
    return {
        "fertility": lambda docs: judge_fertility(docs, vocabularies, "lang"),
        "line_quality": lambda docs: score_lines(
            docs, fit_quality_model(spark, docs, sample)
        ),
        "substrings": remove_repeated_passages,
        "token_counts": lambda docs: count_tokens(docs, piece_model),
        "sharding": lambda docs: assign_shards(docs, 3),
        "decontamination": lambda docs: find_benchmark_passages(
            docs, benchmark, index_bytes=5_000
        ),
        "simhash": group_near_copies,
        "pieces": lambda docs: encode_pieces(docs, piece_model),
        "language_id": lambda docs: identify_languages(docs, fit_language_model(docs)),
        "pii": lambda docs: find_pii(docs, fit_span_model(docs)),
    }


@pytest.fixture(scope="module")
def odd(table):
    rows = [
        (n, text, "en", "web", 1)
        for n, text in enumerate([*EDGE_CASE_TEXTS, prose(1, 200_000)])
    ]
    rows += [(None, None, None, None, None), (None, prose(2, 80), None, None, None)] * 2
    rows += [(2**63 - 1, prose(3, 80), "fr", "web", None)] * 3
    rows += [(-(2**63), prose(3, 80), "", "", 0)]
    colliding_columns = [
        lit(-1).alias(name)
        for name in (*INTERNAL_COLUMN_NAMES, *map(str.upper, RESULT_COLUMNS.values()))
    ]
    tags = create_map(lit("source"), "source").alias("tags")
    return materialize(
        table(rows, DOCUMENTS_SCHEMA).select("*", *colliding_columns, tags), "odd"
    )


@pytest.fixture(scope="module")
def results(spark, sample, table, operators, odd):
    """Yield a (dtypes, rows) future per case. Small jobs mostly wait, so four run concurrently."""

    def collect_result(transform, docs):
        result = transform(docs)
        return result.dtypes, result.collect()

    stages = {
        f"{name} stage": partial(stage, spark, sf_dir=sample) for name, stage in STAGES
    }
    inputs = {"odd": odd, "empty": table([], DOCUMENTS_SCHEMA)}
    pool = ThreadPoolExecutor(4)
    yield {
        (name, input_name): pool.submit(collect_result, transform, docs)
        for name, transform in (operators | stages).items()
        for input_name, docs in inputs.items()
    }
    pool.shutdown(cancel_futures=True)


def assert_colliding_columns_preserved(rows):
    assert {row[name] for row in rows for name in INTERNAL_COLUMN_NAMES} == {-1}


@pytest.mark.parametrize("name", RESULT_COLUMNS)
def test_operator_preserves_rows_and_passthrough_columns(results, odd, name):
    dtypes, rows = results[name, "odd"].result()
    assert Counter(row.doc_id for row in rows) == Counter(values(odd, "doc_id"))
    assert len({column.lower() for column, _ in dtypes}) == len(dtypes)
    assert all(row[RESULT_COLUMNS[name]] != -1 for row in rows)
    if name != "simhash":
        assert_colliding_columns_preserved(rows)


@pytest.mark.parametrize("name", RESULT_COLUMNS)
def test_operator_returns_no_rows_for_empty_input(results, name):
    dtypes, rows = results[name, "empty"].result()
    assert RESULT_COLUMNS[name] in dict(dtypes) and rows == []


@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_handles_edge_cases_and_empty_input(results, odd, name):
    dtypes, rows = results[f"{name} stage", "odd"].result()
    assert_colliding_columns_preserved(rows)
    assert name == STAGES[-1][0] or dtypes == odd.dtypes
    assert results[f"{name} stage", "empty"].result()[1] == []
