"""Test the sharded count-min sketch against exact counts, with single- and multi-level merges."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from holdshelf.llm.count_min import (
    SketchLayout,
    SparseSketch,
    estimate_counts,
    merge_sketches,
)


def random_hashes(seed, size):
    return np.random.default_rng(seed).integers(2**64, size=size, dtype=np.uint64)


def test_sketch_never_underestimates_and_rarely_overestimates():
    keys = np.random.default_rng(0).integers(2**31, size=50_000).astype(np.uint32)
    keys = np.concatenate([keys, keys[:5_000]])
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    errors = estimate_counts(keys, np.ones(len(keys), np.uint32)) - counts[inverse]
    assert errors.min() == 0 and (errors > 0).mean() < 0.02


@pytest.mark.parametrize(
    ("shards", "expected"),
    [(1, (1, 1)), (100, (100, 1)), (101, (11, 2)), (10**6, (100, 3))],
)
def test_layout_uses_minimum_levels_for_shard_count(shards, expected):
    assert SketchLayout.with_shards(shards, 100) == SketchLayout(*expected)


def test_layout_rejects_fan_out_of_one_for_multiple_shards():
    with pytest.raises(ValueError, match="max_fan_out"):
        SketchLayout.with_shards(2, 1)


def test_packing_is_compact_and_lossless_with_millions_of_shards():
    layout = SketchLayout.with_shards(6_000_000, 4096)
    keys = layout.keys(random_hashes(1, 600_000))
    parts = SparseSketch(layout, keys).parts(source=0)
    assert len(parts) < 2_500 and parts["entries"].nbytes < 7 * len(keys)
    unpacked_keys = [
        row["part"] * layout.keys_per_part + (layout.unpack(row["entries"]) >> 1)
        for row in parts.to_pylist()
    ]
    assert np.array_equal(np.concatenate(unpacked_keys), np.unique(keys))


@pytest.mark.parametrize(("fan_out", "levels"), [(9, 1), (3, 2), (2, 3)])
def test_finds_all_duplicate_keys_with_few_false_positives(spark, fan_out, levels):
    layout = SketchLayout(fan_out, levels)
    key_pool = layout.keys(random_hashes(2, 40_000))
    keys = np.random.default_rng(3).choice(key_pool, (11, 2_000))
    keys[:, :700] = key_pool[0]
    sketches = [SparseSketch(layout, source_keys) for source_keys in keys]
    parts = pa.concat_tables(
        sketch.parts(source) for source, sketch in enumerate(sketches)
    )
    merged = merge_sketches(spark.createDataFrame(parts), layout).toArrow()

    is_flagged = np.array(
        [
            sketch.repeated(merged.filter(pc.field("source") == source))
            for source, sketch in enumerate(sketches)
        ]
    )
    unique_keys, counts = np.unique(keys, return_counts=True)
    is_duplicate = np.isin(keys, unique_keys[counts > 1])
    assert is_flagged[is_duplicate].all() and is_flagged[~is_duplicate].mean() < 0.02
