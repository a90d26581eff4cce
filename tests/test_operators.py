"""Compare the generic operators with brute force, using low limits to cover every code path."""

import random
from collections import Counter
from itertools import pairwise, permutations

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import asc_nulls_last, col, count, desc, lit, row_number

from holdshelf.operators import matching
from holdshelf.operators.baskets import (
    find_frequent_pairs,
    find_frequent_itemsets,
    find_nearest_neighbours,
)
from holdshelf.operators.graphs import find_connected_components, find_terminal_nodes
from holdshelf.operators.joins import lookup
from holdshelf.operators.matching import match_in_order
from holdshelf.operators.ranking import explode_range, rank_in_groups
from tests.support.brute_force import (
    enumerate_frequent_itemsets,
    group_by_key,
    match_sequentially,
)
from tests.support.compare import assert_same_rows, values


@pytest.fixture(autouse=True)
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_builtin_join(spark, how):
    keys = [
        (a, b) for a in (0, -1, 7, -(2**63), 2**63 - 1, None) for b in ("x", "y", None)
    ]
    df = spark.createDataFrame(keys * 2, "a long, b string")
    lookup_df = spark.createDataFrame(keys[::2], "a long, b string").withColumn(
        "c", lit(1)
    )
    assert_same_rows(
        lookup(df, lookup_df, ["a", "b"], how), df.join(lookup_df, ["a", "b"], how)
    )


@pytest.mark.parametrize("groups", [["key"], []])
def test_rank_in_groups_matches_window_row_number(spark, groups):
    rng = random.Random(0)
    keys = [1] * 30 + [None] * 10 + list(range(40))
    times = [None, 5, 5, 5, *range(4)]
    rows = [(i, rng.choice(keys), rng.choice(times)) for i in range(3000)]
    rows = spark.createDataFrame(rows, "id long, key long, time long")
    order = [asc_nulls_last("time"), desc("id")]
    window = Window.partitionBy(*groups)
    expected = rows.withColumns(
        {
            "rank": row_number().over(window.orderBy(*order)).cast("long"),
            "size": count("*").over(window),
        }
    )
    assert_same_rows(rank_in_groups(rows, groups, order, "rank", "size"), expected)


def test_explode_range_in_chunks(spark):
    df = explode_range(spark.range(9), "id", "number", stretch=3)
    expected = [(end, number) for end in range(9) for number in range(1, end + 1)]
    assert sorted(values(df, "id", "number")) == expected


def test_finds_connected_components_across_partitions(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    rng = random.Random(1)
    nodes = rng.sample(range(-(2**40), 2**40), 900)
    path = nodes[:400]
    star = nodes[400:700]
    ring = nodes[700:800]
    paired_nodes = nodes[800:]
    components = [
        path,
        star,
        ring,
        *zip(paired_nodes[::2], paired_nodes[1::2], strict=True),
    ]
    edges = [*pairwise(path), *pairwise(ring + ring[:1]), *components[3:]]
    edges += [(star[0], node) for node in star]
    rng.shuffle(edges)
    labels = find_connected_components(
        spark.createDataFrame(edges, "a long, b long"), block_batches=2
    )
    expected = sorted(
        (node, min(component)) for component in components for node in component
    )
    assert sorted(values(labels, "node", "component")) == expected


def test_find_terminal_nodes_resolves_chains_and_detects_cycles(spark):
    rng = random.Random(2)
    successors = {node: node + 1 for node in range(300)} | {400: 400, 401: 400}
    successors |= {node: rng.randrange(500, 720) for node in range(500, 700)}
    successors |= {node: 800 + (node + 1) % 100 for node in range(800, 1000)}

    def traverse(node):
        for hops in range(len(successors) + 1):
            if node not in successors:
                return node, hops
            node = successors[node]
        return None, None

    edges = spark.createDataFrame(successors.items(), "node long, successor long")
    actual = values(find_terminal_nodes(edges).sort("node"), "node", "end", "hops")
    assert actual == [(node, *traverse(node)) for node in sorted(successors)]


@pytest.mark.parametrize("block_size", [40, 10_000])
def test_match_in_order_equals_sequential_matching(spark, block_size):
    rng = random.Random(3)
    # Two queues that share most items, one item eligible for 100 queues, and small components.
    candidates = {(0, item) for item in range(60)} | {
        (1, item) for item in range(10, 70)
    }
    candidates |= {(queue, 33) for queue in range(100)}
    candidates |= {(rng.randrange(2, 100), rng.randrange(90)) for _ in range(60)}
    candidates |= {
        (rng.randrange(100, 160), rng.randrange(100, 220)) for _ in range(70)
    }
    queues = [0] * 50 + [1] * 30 + list(range(170))
    requests = [
        (i, rng.choice(queues), rng.choice([None, *range(30)])) for i in range(500)
    ]

    matches = match_in_order(
        spark.createDataFrame(requests, "id long, queue long, time long"),
        spark.createDataFrame(sorted(candidates), "queue long, item long"),
        ["time", "id"],
        block_size,
    )
    ordered = sorted(
        requests, key=lambda request: (request[2] is None, request[2], request[0])
    )
    expected = match_sequentially([request[:2] for request in ordered], candidates)
    assert sorted(values(matches, "id", "item")) == sorted(expected.items())


def test_queues_with_disjoint_items_are_matched_without_python_udfs(spark):
    requests = spark.range(30).select("id", (col("id") % 3).alias("queue"))
    candidates = spark.range(8).select(
        (col("id") % 2).alias("queue"), (-col("id")).alias("item")
    )
    matches = match_in_order(requests, candidates, ["id"])
    expected = match_sequentially(values(requests, "*"), values(candidates, "*"))
    assert dict(values(matches, "id", "item")) == expected
    assert "Arrow" not in matches._jdf.queryExecution().toString()


def test_matching_chained_blocks_scales_linearly(spark, monkeypatch, configure):
    """Each queue's first request is matched to the next queue's preferred item."""
    configure({"spark.sql.shuffle.partitions": "2"})
    num_blocks = 8
    block_counts = []
    original_serve = matching._serve
    candidates = [
        (queue, queue + offset) for queue in range(num_blocks + 1) for offset in (-1, 0)
    ][1:-1]
    requests = [(queue, queue) for queue in range(num_blocks + 1)]

    def counting_serve(candidates, shares, queued, block_cols, order_cols):
        block_counts.append(candidates.select(*block_cols).distinct().count())
        return original_serve(candidates, shares, queued, block_cols, order_cols)

    monkeypatch.setattr(matching, "_serve", counting_serve)
    monkeypatch.setattr(matching, "_EARLY_ATTEMPTS", 2)
    tables = (spark.createDataFrame(requests, "id long, queue long"),)
    tables += (spark.createDataFrame(candidates, "queue long, item long"),)
    matches = match_in_order(*tables, ["id"], block_size=2)
    assert dict(values(matches, "id", "item")) == match_sequentially(
        requests, candidates
    )
    assert num_blocks < sum(block_counts) <= 3 * num_blocks


@pytest.fixture(scope="module")
def members():
    """Build many small baskets (some sharing an itemset), six medium and four with most items."""
    rng = random.Random(4)
    sizes = [rng.randint(1, 7) for _ in range(150)] + [25] * 6
    weights = [1 / (item + 1) for item in range(60)]
    pairs = {
        (b, i)
        for b, n in enumerate(sizes)
        for i in rng.choices(range(60), weights, k=n)
    }
    pairs |= {(basket, item) for basket in range(8) for item in range(30, 36)}
    return sorted(
        pairs | {(-b, i) for b in range(1, 5) for i in range(110) if rng.random() < 0.9}
    )


def expected_frequent_pairs(members, min_support):
    baskets = group_by_key((item, basket) for basket, item in members)
    return [
        (a, b, len(baskets[a]), len(baskets[b]), len(baskets[a] & baskets[b]))
        for a, b in permutations(sorted(baskets), 2)
        if len(baskets[a] & baskets[b]) >= min_support
    ]


@pytest.mark.parametrize("small_basket", [8, None, 1000])
class TestBaskets:
    def test_frequent_pairs(self, spark, members, small_basket):
        df = spark.createDataFrame(members, "basket long, item long")
        pairs = find_frequent_pairs(df, 3, small_basket)
        actual = values(pairs, "item", "other", "support", "other_support", "shared")
        assert sorted(actual) == expected_frequent_pairs(members, 3)

    def test_nearest_neighbours(self, spark, members, small_basket):
        scored = [
            (a, -n / (na + nb - n), -n, b)
            for a, b, na, nb, n in expected_frequent_pairs(members, 3)
        ]
        ranks, expected = Counter(), []
        for item, similarity, shared, other in sorted(scored):
            ranks[item] += 1
            if ranks[item] <= 4:
                expected.append((item, ranks[item], other, -shared, -similarity))
        df = spark.createDataFrame(members, "basket long, item long")
        neighbours = find_nearest_neighbours(df, 4, 3, small_basket)
        assert (
            sorted(values(neighbours, "item", "rank", "other", "shared", "similarity"))
            == expected
        )

    def test_frequent_itemsets(self, spark, members, small_basket):
        df = spark.createDataFrame(members, "basket long, item long")
        itemsets = values(
            find_frequent_itemsets(df, 9, small_basket), "items", "baskets"
        )
        expected = enumerate_frequent_itemsets(members, 9)
        assert max(map(len, expected)) >= 4
        assert sorted((tuple(sorted(items)), n) for items, n in itemsets) == sorted(
            expected.items()
        )
