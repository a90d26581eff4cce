"""Tests for Golay keys under every error pattern and SimHash grouping against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from holdshelf.llm.golay import GolayHash, bit_flip_masks
from holdshelf.llm.queries import near_copy_groups, read_table
from holdshelf.llm.simhash import (
    drop_near_duplicates,
    group_near_copies,
    link_fingerprints,
)
from tests.llm.texts import EDGE_CASE_TEXTS, lower_ascii, prose, words_of
from tests.support.compare import values


def fingerprint(text):
    words = words_of(lower_ascii(text))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def expected_groups(rows):
    hashes = {doc_id: fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 2
    ]
    return [
        (n, hashes[n], group_id)
        for n, group_id in sorted(reference_components(hashes, edges).items())
    ]


def to_int64(numbers):
    return np.array(numbers, np.uint64).view(np.int64)


def test_each_word_has_one_or_six_nearby_codewords():
    words = np.random.default_rng(0).integers(2**23, size=2_000)
    assert {len(set(row)) for row in GolayHash(2).nearby_codewords(words)} == {1, 6}


@pytest.mark.parametrize(("max_distance", "trials"), [(2, 40), (3, 1)])
def test_fingerprints_within_max_hamming_distance_share_a_key(max_distance, trials):
    rng = random.Random(0)
    golay = GolayHash(max_distance)
    masks = bit_flip_masks(64, max_distance)
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(trials))]:
        keys = golay.keys(pa.array(to_int64([centre ^ mask for mask in masks])))
        keys = keys.values.to_numpy().reshape(len(masks), -1)
        assert np.isin(keys, keys[0]).any(axis=1).all()


@pytest.mark.parametrize(
    ("max_distance", "bucket_limit"), [(2, 1), (2, 6), (2, 10**6), (3, 6)]
)
def test_connected_components_match_brute_force(table, max_distance, bucket_limit):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(25)]
    hashes = {
        rng.choice(centres + centres[:1] * 12)
        ^ sum(1 << 4 * n for n in rng.sample(range(16), k))
        for k in [1, 2, 3, 4, 5] * 70
    }
    hashes = to_int64(sorted(hashes)).tolist()
    pairs = combinations(hashes, 2)
    close_pairs = [
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    df = table(zip(hashes), "fingerprint long")
    edges = values(link_fingerprints(df, max_distance, bucket_limit), "a", "b")
    assert reference_components(hashes, edges) == reference_components(
        hashes, close_pairs
    )


def test_groups_match_brute_force_on_sample(spark, sample):
    expected = expected_groups(
        values(read_table(spark, sample, "documents"), "doc_id", "text")
    )
    actual = sorted(values(near_copy_groups(spark, sample), "*"))
    assert actual == [
        (doc_id, f"{bits:016x}", group_id) for doc_id, bits, group_id in expected
    ]


def test_groups_match_brute_force_on_edge_cases_and_long_texts(table):
    long_text = prose(1, 20_000)
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, "two words", *(f"{long_text} {n}" for n in range(4))], -3
        )
    )
    actual = sorted(values(group_near_copies(table(rows)), "*"))
    assert [
        (n, bits % 2**64, group_id) for n, bits, group_id in actual
    ] == expected_groups(rows)


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(table):
    first, second, third = (prose(seed, 50) for seed in range(3))
    rows = [
        (None, first),
        (5, first.upper()),
        (5, first.upper()),
        (6, first),
        (5, second),
    ]
    docs = table([*rows, (None, third), (None, third), (8, None), (9, "")])
    deduplicated = values(drop_near_duplicates(docs), "*")
    assert len(deduplicated) == 4
    assert set(deduplicated) == {
        (5, first.upper()),
        (5, second),
        (None, third),
        (8, None),
    }
    component_ids = values(group_near_copies(docs).sort("component_id"), "component_id")
    assert component_ids == [None] * 2 + [5] * 5 + [8] * 2
