"""Tests that duplicate rows are numbered and spread across partitions without loss or mixing."""

from collections import Counter
from datetime import datetime

from pyspark.sql.functions import spark_partition_id

from holdshelf.llm.sharding import assign_shards
from holdshelf.llm.substrings import remove_repeated_passages
from holdshelf.llm.twins import disambiguate_duplicate_rows
from tests.support.compare import values


def test_returns_input_unchanged_when_ids_are_unique(table):
    docs = table([(1, "same"), (2, "same"), (None, "same")])
    assert disambiguate_duplicate_rows(docs, "twin") is docs


def test_numbers_duplicates_and_distinguishes_rows_with_same_string_form(table):
    early, late = (datetime(2020, 1, 1, microsecond=micros) for micros in (1, 2))
    row_counts = [
        ((1, None, ["a", "b"], early), 1),
        ((1, "null", ["a", "b"], early), 2),
        ((1, "null", ["a, b"], early), 4),
        ((1, "null", ["a, b"], late), 5),
        ((None, None, None, None), 10),
        ((2, "alone", [], None), 1),
    ]
    rows = [row for row, count in row_counts for _ in range(count)]
    docs = table(
        rows, "doc_id long, text string, tags array<string>, seen timestamp_ntz"
    )
    expected = [(*row, index) for row, count in row_counts for index in range(count)]
    numbered = map(tuple, disambiguate_duplicate_rows(docs, "twin").collect())
    assert sorted(numbered, key=repr) == sorted(expected, key=repr)


def test_large_duplicate_group_does_not_skew_partitions(table):
    numbered = disambiguate_duplicate_rows(table([(None, "a b c")] * 20_000), "twin")
    partition_sizes = dict(
        numbered.groupBy(spark_partition_id()).count().collect()
    ).values()
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 2 * 20_000 / 8


def test_operators_return_complete_results_with_many_duplicate_rows(table):
    docs = table([(5, "a b c")] * 1_000 + [(n, f"{n} x y") for n in range(2_000)])
    deduplicated = remove_repeated_passages(docs, 3, block_bytes=20_000)
    assert deduplicated.columns == [
        *docs.columns,
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    text_counts = Counter(row.text for row in deduplicated.collect())
    assert (text_counts[""], text_counts["a b c"], len(text_counts)) == (999, 1, 2_002)

    sharded = assign_shards(docs, 3)
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    assert sorted(values(sharded, "slot", "shard")) == [
        divmod(n, 3) for n in range(3_000)
    ]
