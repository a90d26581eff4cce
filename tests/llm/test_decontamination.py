"""Test the suffix automaton against brute-force search and benchmark overlap against SQL."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from holdshelf.llm.decontamination import decontaminate, find_benchmark_passages
from holdshelf.llm.definitions import BENCHMARK_OVERLAP_SQL
from holdshelf.llm.queries import benchmark_overlap
from holdshelf.llm.suffix_automaton import SuffixAutomaton
from tests.llm.sql import run_corpus_sql
from tests.llm.texts import EDGE_CASE_TEXTS, prose
from tests.support.compare import assert_same_rows, values

BENCHMARK_SCHEMA = "item_id long, text string"
SEQUENCES = st.lists(st.integers(0, 2), max_size=14).map(bytes)


@given(st.lists(SEQUENCES, max_size=5), SEQUENCES)
def test_automaton_tracks_longest_match(sequences, stream):
    automaton = SuffixAutomaton(sequences)
    expected = [
        max(
            n
            for n in range(end + 1)
            if any(stream[end - n : end] in s for s in [*sequences, b""])
        )
        for end in range(1, len(stream) + 1)
    ]
    assert [match_length for _, match_length in automaton.stream(stream)] == expected
    assert len(automaton.moves) <= 2 * sum(map(len, sequences)) + 1


def test_overlap_matches_reference_sql_on_sample(spark, sample):
    expected = run_corpus_sql(sample, BENCHMARK_OVERLAP_SQL)
    assert_same_rows(benchmark_overlap(spark, sample), expected)


@pytest.fixture(scope="module")
def tangle(table):
    """Build documents and items from two words, so n-grams of all lengths overlap and repeat."""
    rng = random.Random(3)

    def random_text(num_words):
        return "".join(
            rng.choice("aAé") + rng.choice([" ", "-", ".\n", "_"])
            for _ in range(num_words)
        )

    items = [
        (n % 12, random_text(rng.choice([7, 9, 12, 13, 14, 40]))) for n in range(16)
    ]
    items += [
        items[0],
        (None, "Two words"),
        (20, None),
        (21, " ?! "),
        (22, "word"),
        (23, "WORD"),
    ]
    docs = [
        *EDGE_CASE_TEXTS,
        random_text(9_000),
        *(random_text(rng.randrange(80)) for _ in range(200)),
    ]
    return table(enumerate(docs)), table(items, BENCHMARK_SCHEMA)


def test_overlap_matches_reference_sql_on_edge_cases(spark, tangle, tmp_path):
    for df, name in zip(tangle, ("documents", "benchmark"), strict=True):
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    expected = run_corpus_sql(tmp_path, BENCHMARK_OVERLAP_SQL)
    assert_same_rows(benchmark_overlap(spark, str(tmp_path)), expected)


def test_sharded_benchmark_index_matches_unsharded(tangle):
    unsharded, sharded = (
        find_benchmark_passages(*tangle, index_bytes=size).sort("doc_id").collect()
        for size in (10**6, 250)
    )
    assert sharded == unsharded


def test_drops_high_overlap_documents_and_strips_passages_from_others(table):
    item = " ".join(f"item{n}" for n in range(15))
    near_miss = " ".join(item.split()[:12])
    rows = [(1, f"{prose(1, 285)} {item}"), (2, f"{prose(1, 286)} ({item.upper()})")]
    docs = table([*rows, (3, near_miss), (None, None)])
    benchmark = table([(1, item)], BENCHMARK_SCHEMA)
    cleaned_texts = dict(values(decontaminate(docs, benchmark), "*"))
    assert cleaned_texts == {2: f"{prose(1, 286)} ()", 3: near_miss, None: None}
    matches = find_benchmark_passages(docs, benchmark).sort("doc_id")
    assert values(matches, "longest_match") == [0, 15, 15, 0]
    assert_same_rows(decontaminate(docs, table([], BENCHMARK_SCHEMA)), docs)
