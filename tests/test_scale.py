"""Tests for query plans and skew handling when no table is small enough to broadcast."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from holdshelf.catalog import REPORTS
from holdshelf.fulfilment.substitutes import substitute_titles
from holdshelf.models.recommendations import recommend_titles
from holdshelf.operators.baskets import (
    find_frequent_pairs,
    find_frequent_itemsets,
    find_nearest_neighbours,
)
from holdshelf.operators.joins import lookup
from holdshelf.operators.ranking import rank_in_groups, top_n_per_group
from holdshelf.plans.diagnostics import lookup_bib_counts
from holdshelf.plans.reports import bib_ratio_report, unfilled_holds
from holdshelf.sources import workspace
from tests.support.compare import values
from tests.support.library import display_key_of

ROWS = 120_000


@pytest.fixture(autouse=True)
def large_cluster_in_miniature(configure):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.shuffle.partitions": "32",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one key."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    return (
        spark.range(ROWS, numPartitions=16)
        .select(xxhash64("id"), key)
        .toDF("id", "key")
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def find_table_scan(plan, table):
    (scan,) = [line for line in plan.splitlines() if f"/{table}.parquet" in line]
    return scan


def max_join_output_rows(df):
    """Execute the query and return the largest output row count of any join in its plan."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    max_rows = 0
    while stack:
        node = stack.pop()
        if "Join" in node.nodeName():
            max_rows = max(max_rows, node.metrics().apply("numOutputRows").value())
        children = [node.children().apply(i) for i in range(node.children().size())]
        stack += [node.plan()] if "QueryStage" in node.nodeName() else children
    return max_rows


def largest_task_share(df):
    """Return the largest partition's share of ROWS, collecting all columns to avoid pruning."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(Counter(partition_ids.to_pylist()).values()) / ROWS


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_forced_broadcasts_and_row_udfs(
    spark, awkward, monkeypatch, name
):
    plans, original_store = [], workspace.store

    def store_spy(df, path):
        plans.append(get_executed_plan(df))
        return original_store(df, path)

    monkeypatch.setattr(workspace, "store", store_spy)
    plans.append(get_executed_plan(REPORTS[name](spark, awkward)))
    assert not re.findall(
        "Cartesian|NestedLoop|Broadcast|BatchEvalPython", "".join(plans)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward):
    plan = get_executed_plan(bib_ratio_report(spark, awkward))
    holds_scan = find_table_scan(plan, "hold_request")
    assert "EqualNullSafe(is_frozen,false)" in holds_scan and "note" not in holds_scan
    assert "In(ptype_code" in find_table_scan(plan, "patron_record")
    assert "volume_record" not in plan
    assert "LessThan(placed_gmt" in find_table_scan(
        get_executed_plan(unfilled_holds(spark, awkward)), "hold_request"
    )


def test_display_key_lookup_pushes_down_title_id(spark, library, run):
    title = library.title(copies=2, holds=3)
    counts_df = run(lookup_bib_counts, keys=[display_key_of(title)])
    plan = get_executed_plan(counts_df)
    for table in ("hold_request", "bib_record", "bib_record_item_record_link"):
        assert re.search(
            rf"PushedFilters: .*record_id,{title}\)", find_table_scan(plan, table)
        )
    assert values(counts_df, "count_active_holds", "count_active_copies") == [(3, 2)]


def test_operations_keyed_by_title_id_share_shuffles(spark, awkward):
    assert get_executed_plan(bib_ratio_report(spark, awkward)).count("Exchange ") <= 16


def test_lookup_with_row_id_splits_skewed_partition_of_identical_rows(skewed):
    lookup_df = skewed.groupBy("key").count()
    assert largest_task_share(lookup(skewed, lookup_df, "key").drop("id")) > 0.33
    assert (
        largest_task_share(lookup(skewed, lookup_df, "key", row_id="id").drop("id"))
        < 0.1
    )


def test_lookup_splits_skewed_key_unlike_plain_join(skewed):
    min_df, max_df = (
        skewed.groupBy("key").agg(agg_func("id")) for agg_func in (F.min, F.max)
    )
    joined_df = skewed.join(min_df, "key").join(max_df, "key")
    assert largest_task_share(joined_df) > 0.33
    assert (
        largest_task_share(lookup(lookup(skewed, min_df, "key"), max_df, "key")) < 0.1
    )


def test_ranking_splits_skewed_group(skewed):
    assert largest_task_share(rank_in_groups(skewed, ["key"], ["id"], "rank")) < 0.2


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    plan = get_executed_plan(top_n_per_group(skewed, ["key"], ["id"], 10, "rank"))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_baskets_containing_all_items_avoid_pair_explosion(spark):
    """Expanding three baskets of 50,000 items would produce billions of pairs."""
    large_baskets_df = spark.range(50_000).select(
        explode(lit([-1, -2, -3])).alias("basket"), "id"
    )
    small_baskets_df = spark.range(2).select("id", explode(lit([7, 8, 9])))
    basket_items_df = large_baskets_df.union(small_baskets_df).toDF("basket", "item")
    assert values(find_frequent_itemsets(basket_items_df, 5), "items", "baskets") == [
        ([7, 8, 9], 5)
    ]
    neighbour_counts_df = (
        find_nearest_neighbours(basket_items_df, 2, 3).groupBy("other").count()
    )
    assert dict(values(neighbour_counts_df, "*")) == {
        0: 49_996,
        1: 49_996,
        2: 2,
        7: 2,
        8: 2,
        9: 2,
    }
    assert find_frequent_pairs(basket_items_df, 4).count() == 6
    recommendations_df = recommend_titles(
        basket_items_df.toDF("patron_record_id", "bib_record_id")
    )
    assert Counter(values(recommendations_df, "patron_record_id")) == {0: 10, 1: 10}


def test_large_basket_join_output_is_bounded_by_equivalence_class_pairs(spark):
    """Expanding ten baskets, each a random third of 20,000 items, would produce 200M pairs."""
    cross_product_df = spark.range(20_000).select(
        explode(sequence(lit(0), lit(9))), "id"
    )
    basket_items_df = cross_product_df.filter(xxhash64("*") % 3 == 0).toDF(
        "basket", "item"
    )
    num_class_pairs = sum(4**num_larger_baskets for num_larger_baskets in range(10))
    assert (
        max_join_output_rows(find_nearest_neighbours(basket_items_df, 5, 3))
        <= 6 * num_class_pairs
    )


def test_substitutes_avoid_join_explosion_for_titles_with_two_common_names(
    library, run
):
    num_titles = 2_000
    for i in range(num_titles):
        requested_title, candidate_a, candidate_b = library.title(holds=1), *(
            library.title(copies=1) for _ in "ab"
        )
        for title, names in (
            (requested_title, ["a", "b", i]),
            (candidate_a, ["a"]),
            (candidate_b, ["b", i]),
        ):
            for name in names:
                library.add("varfield", title, "t", str(name))
    substitutes_df = run(substitute_titles)
    assert max_join_output_rows(substitutes_df) <= 3 * num_titles
    assert values(substitutes_df, "candidates") == [2 * num_titles] * num_titles
