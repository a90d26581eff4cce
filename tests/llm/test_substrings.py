"""Tests for substring deduplication against SQL and sliding-window reference implementations."""

import random

import pytest

from holdshelf.llm import count_min
from holdshelf.llm.definitions import REPEATED_PASSAGES_SQL
from holdshelf.llm.queries import repeated_passages
from holdshelf.llm.substrings import remove_repeated_passages
from tests.llm.sql import run_corpus_sql
from tests.llm.texts import EDGE_CASE_TEXTS, prose, words_of
from tests.support.compare import assert_same_rows, values


def test_repeated_passages_match_sql_on_sample(spark, sample):
    expected = run_corpus_sql(sample, REPEATED_PASSAGES_SQL)
    assert_same_rows(repeated_passages(spark, sample), expected)


def expected_retained_words(texts, window_size):
    seen = set()
    for words in map(words_of, texts):
        removed_indices = set()
        for start in range(len(words) - window_size + 1):
            if (passage := tuple(words[start : start + window_size])) in seen:
                removed_indices.update(range(start, start + window_size))
            seen.add(passage)
        yield [word for index, word in enumerate(words) if index not in removed_indices]


@pytest.mark.parametrize(
    ("block_bytes", "counters", "fan_out"),
    [(900, 4, 4096), (10**9, 1, 4096), (900, 4, 5)],
)
def test_result_is_independent_of_partitioning_fan_out_and_sketch_size(
    table, monkeypatch, block_bytes, counters, fan_out
):
    monkeypatch.setattr(count_min, "_COUNTERS_PER_ENTRY", counters)
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcdeAé", k=rng.randrange(60))) for _ in range(90)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *[prose(1, 30)] * 60]
    rng.shuffle(texts)
    docs = table(enumerate(texts, -50))
    deduplicated = remove_repeated_passages(
        docs, 4, block_bytes, 3 * block_bytes, fan_out
    )
    deduplicated = deduplicated.sort("doc_id").collect()
    assert [words_of(row.text) for row in deduplicated] == list(
        expected_retained_words(texts, 4)
    )
    for row, text in zip(deduplicated, texts, strict=True):
        assert (
            row.n_words
            == len(words_of(text))
            == len(words_of(row.text)) + row.n_removed
        )
        assert row.n_removed == sum(end - start for start, end in row.removed_spans)
        assert row.n_removed or row.text == text


def test_orders_null_ids_first_empties_duplicate_rows_and_preserves_whitespace(table):
    rows = [
        (7, "p q r"),
        (7, "p q r"),
        (1, "x\ta b\nc  y"),
        (None, "a b c"),
        (9, "z z z z z"),
    ]
    deduplicated = remove_repeated_passages(table(rows), window=3).sort(
        "doc_id", "text"
    )
    assert values(deduplicated, "text", "removed_spans") == [
        ("a b c", []),
        ("x\t  y", [(1, 4)]),
        ("", [(0, 3)]),
        ("p q r", []),
        ("z ", [(1, 5)]),
    ]


def test_rows_with_same_id_are_ordered_deterministically_across_blocks(table):
    docs = table((None, f"{number} a b c") for number in range(200))
    assert_same_rows(
        *(
            remove_repeated_passages(docs, 3, size).select("text")
            for size in (500, 10**9)
        )
    )
