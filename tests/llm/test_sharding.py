"""Tests for the shuffle permutation across input sizes and for shard assignment invariants."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from holdshelf.llm.queries import read_table, shuffled_shards
from holdshelf.llm.sharding import ShardLayout, assign_shards, write_shards
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support.compare import assert_same_rows, values


def expected_shard_positions(num_rows, num_shards):
    return sorted(
        (index % num_shards, index // num_shards) for index in range(num_rows)
    )


@pytest.mark.parametrize("rows", [*range(20), 63, 64, 65, 257, 5_000])
def test_shard_positions_are_unique_and_invertible(rows):
    layout = ShardLayout(rows, shards=7, seed=-rows)
    shard, slot = layout.place(np.arange(rows))
    assert sorted(zip(shard, slot, strict=True)) == expected_shard_positions(rows, 7)
    assert layout.row_number(shard, slot).tolist() == list(range(rows))


def test_large_layout_needs_no_lookup_table_and_rejects_out_of_range_rows():
    layout = ShardLayout(10**15, 24)
    row_numbers = np.array([0, 1, 10**15 - 1])
    assert (layout.row_number(*layout.place(row_numbers)) == row_numbers).all()
    with pytest.raises(ValueError, match="no such row"):
        layout.place(row_numbers + 1)


def test_shuffle_order_is_uncorrelated_with_input_and_other_seeds():
    indices = np.arange(20_000)
    first, second = (
        ShardLayout(len(indices), 1, seed).place(indices)[1] for seed in (0, 1)
    )
    correlations = np.corrcoef([indices, first, second, np.roll(first, 1)]) - np.eye(4)
    assert np.abs(correlations).max() < 0.03


def test_assignment_is_order_independent_with_edge_cases_and_duplicates(table):
    rows = [(doc_id, text) for doc_id in (None, -3, 8, 8) for text in EDGE_CASE_TEXTS]
    sharded = assign_shards(table(rows), 7)
    assert sorted(values(sharded, "shard", "slot")) == expected_shard_positions(
        len(rows), 7
    )
    assert_same_rows(assign_shards(table(rows[::-1]).repartition(5), 7), sharded)


def test_shard_files_contain_consecutive_slots_in_order(table, tmp_path):
    docs = table((n, f"text {n}") for n in range(100))
    target = tmp_path / "shards"
    written = write_shards(docs, str(target), shards=3, rows_per_file=10)
    assert_same_rows(written.select(docs.columns), docs)
    file_slots = [
        pq.read_table(path)["slot"].to_pylist()
        for path in Path(target).glob("*=0/*.parquet")
    ]
    assert sorted(file_slots) == [
        list(range(34)[start : start + 10]) for start in range(0, 34, 10)
    ]


def test_shards_are_balanced_on_sample(spark, sample):
    rows = shuffled_shards(spark, sample).collect()
    texts = dict(values(read_table(spark, sample, "documents"), "doc_id", "text"))
    assert sorted((row.shard, row.slot) for row in rows) == expected_shard_positions(
        len(texts), 24
    )
    expected = {
        n: (len(t.encode()) + 8, zlib.crc32(t.encode())) for n, t in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
