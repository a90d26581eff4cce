"""Compare approximate results with exact values, and frequent itemsets with brute force."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations
from math import ceil, sqrt
from statistics import mean

import pytest
from pyspark.sql.functions import col, exp, explode, floor, lit, pmod, xxhash64

from holdshelf.insights.affinity import frequent_title_sets
from holdshelf.insights.sampling import sample_by_library, unfilled_holds_audit_sample
from holdshelf.insights.sketches import (
    approx_branch_overlap,
    approx_most_held_records,
    approx_wait_quantiles,
    approx_waiting_patrons,
    estimate_branch_overlap,
    estimate_most_held,
)
from holdshelf.plans.reports import unfilled_holds
from tests.support.brute_force import enumerate_frequent_itemsets, group_by_key
from tests.support.compare import assert_same_rows, get_definition_rows, run_sql, values
from tests.support.library import NOW


def hold_values(source, *columns):
    """Return the given hold columns as tuples, dropping rows that contain nulls."""
    table = run_sql(
        source, f"SELECT {', '.join(columns)} FROM hold_request"
    ).drop_null()
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_mostly_within_tolerance(errors):
    """Given errors as multiples of the tolerance, assert at least 95% are <= 1 and all are <= 3."""
    assert mean(error <= 1 for error in errors) >= 0.95
    assert max(errors) <= 3


def test_frequent_title_sets(spark, source):
    holds = get_definition_rows(source, "active_holds")
    pairs = [
        (h["patron_record_id"], h["bib_record_id"]) for h in holds if h["bib_record_id"]
    ]
    itemsets = enumerate_frequent_itemsets(pairs, 5)
    expected = [
        (",".join(map(str, items)), len(items), support)
        for items, support in itemsets.items()
    ]
    assert sorted(values(frequent_title_sets(spark, source), "*")) == sorted(expected)


def test_waiting_patrons(spark, source, tmp_path):
    patrons_by_group = defaultdict(list)
    columns = (
        "patron_record_id",
        "pickup_location_code",
        "date_trunc('month', placed_gmt)::DATE",
    )
    for patron, code, month in hold_values(source, *columns):
        for group in (
            ("branch_month", code, month),
            ("branch", code, None),
            ("total", None, None),
        ):
            patrons_by_group[group].append(patron)

    estimates = approx_waiting_patrons(spark, source, str(tmp_path))
    assert all(str(tmp_path) in path for path in estimates.inputFiles())
    rows = {row[:3]: row for row in estimates.collect()}
    assert {group: row.holds for group, row in rows.items()} == {
        group: len(ids) for group, ids in patrons_by_group.items()
    }
    counts = [
        (rows[group].approx_patrons, len(set(ids)))
        for group, ids in patrons_by_group.items()
    ]
    assert_mostly_within_tolerance(
        [abs(approx - exact) / max(0.05 * exact, 2) for approx, exact in counts]
    )


def test_wait_quantiles(spark, source):
    waits_by_library = defaultdict(list)
    for hold in get_definition_rows(source, "baseline_holds"):
        if hold["placed_gmt"] and hold["placed_gmt"] <= NOW:
            seconds = int((NOW - hold["placed_gmt"]).total_seconds())
            waits_by_library[hold["patron_home_library_code"]].append(seconds)
    rows = approx_wait_quantiles(spark, source).collect()
    assert len(rows) == len(waits_by_library)
    for code, num_holds, *estimates in rows:
        exact = sorted(waits_by_library[code])
        assert num_holds == len(exact) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert bisect_left(exact, estimate) <= (quantile + 0.005) * num_holds + 1
            assert bisect_right(exact, estimate) >= (quantile - 0.005) * num_holds - 1


def assert_heavy_hitters(estimates, counts):
    total, rows = counts.total(), estimates.collect()
    assert {row.record_id for row in rows} >= {
        r for r, n in counts.items() if n > total / 5000
    }
    for record, estimate, total_holds in rows:
        assert total_holds == total
        assert counts[record] >= total / 10_000 >= abs(estimate - counts[record])


def test_most_held_records(spark, source):
    counts = Counter(record for (record,) in hold_values(source, "record_id"))
    assert_heavy_hitters(approx_most_held_records(spark, source), counts)


def test_most_held_records_when_cardinality_exceeds_sketch_capacity(spark):
    uniform = pmod(xxhash64("id"), lit(10**9)) / 10**9
    holds = spark.range(1_000_000).select(floor(exp(uniform * 16)).alias("record_id"))
    counts = Counter(holds.toArrow()[0].to_pylist())
    assert len(counts) > 200_000
    assert_heavy_hitters(estimate_most_held(holds), counts)


def assert_overlaps(estimates, records):
    rows = sorted(values(estimates, "*"))
    assert [row[:2] for row in rows] == list(combinations(sorted(records), 2))
    errors = []
    for a, b, approx_union_size, approx_jaccard in rows:
        union_size = len(records[a] | records[b])
        intersection_size = len(records[a] & records[b])
        size_error = abs(approx_union_size - union_size) / max(0.05 * union_size, 2)
        errors.append(
            max(size_error, abs(approx_jaccard - intersection_size / union_size) / 0.04)
        )
    assert_mostly_within_tolerance(errors)


def test_branch_overlap(spark, source):
    records = group_by_key(hold_values(source, "pickup_location_code", "record_id"))
    assert_overlaps(approx_branch_overlap(spark, source), records)


def test_branch_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    steps = explode(lit([1, 2, 3, 4, 5000])).alias("step")
    holds = (
        spark.range(200_000).select("id", steps).filter(col("id") % col("step") == 0)
    )
    holds = holds.selectExpr("string(step) AS pickup_location_code", "id AS record_id")
    records = {str(step): set(range(0, 200_000, step)) for step in (1, 2, 3, 4, 5000)}
    assert_overlaps(estimate_branch_overlap(holds), records)


def test_audit_sample_has_exact_size_and_is_uniform_and_deterministic(spark, source):
    unfilled = get_definition_rows(source, "unfilled_holds")
    strata = group_by_key(
        (hold["patron_home_library_code"], hold["id"]) for hold in unfilled
    )
    sample_df = unfilled_holds_audit_sample(spark, source)
    sampled_rows = sample_df.collect()
    sample_sizes = Counter(row.patron_home_library_code for row in set(sampled_rows))
    assert sample_sizes == {code: ceil(len(ids) / 20) for code, ids in strata.items()}
    percentile_ranks = []
    for hold, code, _, size, weight in sampled_rows:
        assert (size, weight) == (
            len(strata[code]),
            pytest.approx(size / sample_sizes[code]),
        )
        percentile_ranks.append((sorted(strata[code]).index(hold) + 0.5) / size)
    assert abs(mean(percentile_ranks) - 0.5) <= 1.5 / sqrt(len(sampled_rows))
    assert_same_rows(
        sample_by_library(unfilled_holds(spark, source).repartition(5)), sample_df
    )
