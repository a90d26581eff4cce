"""Tests for budget allocation against a greedy reference that adds one copy at a time."""

import random
from fractions import Fraction

import pytest

from holdshelf.purchasing.budget import allocate_budget
from tests.support.compare import values

NEEDS_COLUMNS = [
    "bib_record_id",
    "count_active_holds",
    "total_count_copies",
    "threshold",
    "copies_to_buy",
]


@pytest.mark.parametrize("budget", [None, 0, 1, 37, 9000])
def test_allocation_matches_greedy_reference(spark, budget):
    rng = random.Random(5)
    needs = []
    for title in range(40):
        copies = rng.randint(1, 3)
        threshold = rng.choice([3, 6, 9])
        holds = (
            20_000
            if title == 17
            else copies * threshold * rng.randint(2, 4) + title % 2
        )
        needs.append((title, holds, copies, threshold, -(-holds // threshold) - copies))

    added = [0] * len(needs)
    for _ in range(sum(need[4] for need in needs) // 2 if budget is None else budget):
        priorities = [
            Fraction(holds, limit * (n + added[t])) for t, holds, n, limit, _ in needs
        ]
        added[priorities.index(max(priorities))] += 1

    allocation_df = allocate_budget(
        spark.createDataFrame(needs, NEEDS_COLUMNS), budget
    ).sort("bib_record_id")
    assert values(allocation_df, "*") == [
        (t, added[t], holds / (n + added[t]), holds > limit * (n + added[t]))
        for t, holds, n, limit, _ in needs
    ]


def test_allocation_scales_to_billions_of_copies(spark):
    holds = [300_000_000_007, 299_999_999_999, 7_000_000_000, 1000, 4]
    needs = [(title, n, 1, 3, -(-n // 3) - 1) for title, n in enumerate(holds)]
    allocation_df = allocate_budget(spark.createDataFrame(needs, NEEDS_COLUMNS)).sort(
        "bib_record_id"
    )
    added = values(allocation_df, "copies_added")
    assert sum(added) == sum(need[4] for need in needs) // 2
    ratios_before_last_copy = [
        Fraction(n, copies) for n, copies in zip(holds, added, strict=True) if copies
    ]
    final_ratios = [
        Fraction(n, copies + 1) for n, copies in zip(holds, added, strict=True)
    ]
    assert min(ratios_before_last_copy) >= max(final_ratios)
