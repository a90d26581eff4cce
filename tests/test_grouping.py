"""Large tables are partitioned by row count and are not shuffled more often than needed."""

import re

import pytest
from pyspark.sql.functions import col, count, least, lit, spark_partition_id, when

from holdshelf.catalog import REPORTS
from holdshelf.fulfilment import fill_dates
from holdshelf.operators import grouping
from holdshelf.sources import workspace
from tests.support.compare import assert_same_rows, values
from tests.support.costs import count_rows_read
from tests.support.library import ago


def plan_of(rows):
    return rows._jdf.queryExecution().optimizedPlan().toString()


def max_shuffle_partitions(tables, *keys):
    """Return the largest partition count used to repartition any of the tables by these keys."""
    pattern = r"RepartitionByExpression \[" + ", ".join(rf"{key}#\w+" for key in keys)
    partition_counts = re.findall(pattern + r"\], (\d+)", "".join(map(plan_of, tables)))
    return max(map(int, partition_counts), default=0)


def rows_shuffled(rows):
    """Execute the DataFrame and return the total shuffle records written by its plan."""
    rows.collect()
    stack = [rows._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        if (name := node.nodeName()) == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif "QueryStage" in name:
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
    return total


@pytest.fixture
def stored(monkeypatch):
    """Capture the DataFrames that are materialized as intermediate tables."""
    tables, original_store = [], workspace.store

    def recording_store(rows, path):
        plan_of(rows)
        tables.append(rows)
        return original_store(rows, path)

    monkeypatch.setattr(workspace, "store", recording_store)
    return tables


@pytest.fixture
def series(library, written):
    """Write holds for 30 patrons on one of five four-title series each, and one patron on all."""
    titles = [library.title(copies=1) for _ in range(20)]
    for requested_titles in [titles, *[titles[i % 5 :: 5] for i in range(30)]]:
        patron = library.patron()
        for title in requested_titles:
            library.hold(title, patron_record_id=patron)
    return written()


@pytest.fixture
def in_small_tasks(spark, stored, monkeypatch):
    """Provide a runner that asserts small tasks leave a report unchanged and returns its tables."""

    def run(report_name, source, rows_per_task):
        expected = REPORTS[report_name](spark, source).toArrow()
        assert expected.num_rows
        stored.clear()
        monkeypatch.setattr(grouping, "ROWS_PER_TASK", rows_per_task)
        assert_same_rows(result := REPORTS[report_name](spark, source), expected)
        return [*stored, result]

    return run


def test_only_skewed_groups_are_processed_separately(spark, monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 500)
    df = spark.range(9_000).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 3_000)
    )
    tasks_df = grouping.apply_per_group(
        df,
        ["key"],
        lambda balanced_df: balanced_df.withColumn("task", spark_partition_id()),
        lambda skewed_df: skewed_df.withColumn("task", lit(-1)),
    )
    task_sizes = dict(values(tasks_df.groupBy("task").count(), "*"))
    assert sum(task_sizes.values()) == 9_000
    assert 3_000 <= task_sizes.pop(-1) < 3_100
    assert max(task_sizes.values()) <= 500


def test_skew_stats_use_more_buckets_for_large_tables(spark, monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(grouping, "_FIRST_BUCKETS", 4)
    df = spark.range(3_000).withColumn("key", when(col("id") % 3 > 0, col("id")))
    weighted_count, is_skewed = grouping.compute_skew_stats(df, ["key"], weight=3)
    assert weighted_count == 9_000
    assert 1_000 <= df.filter(is_skewed).count() < 1_030
    assert grouping.compute_skew_stats(df.limit(0), ["key"]) == (0, None)


def test_with_aggregate_handles_small_and_skewed_groups(spark, monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 50)
    df = spark.range(300).withColumn("key", least("id", lit(200)))
    result = grouping.with_aggregate(df, "key", "size", count("*"), df)
    assert values(result.sort("id"), "size") == [1] * 200 + [100] * 100


def test_recommendation_partitions_scale_with_candidate_count(in_small_tasks, series):
    tables = in_small_tasks("title_recommendations", series, 40)
    assert max_shuffle_partitions(tables, "bib_record_id", "suggested") > 109 * 6 // 40
    assert max_shuffle_partitions(tables[-1:], "patron_record_id") > 109 * 10 // 40


def test_fill_dates_materialize_holds_once(spark, awkward, stored):
    REPORTS["hold_fill_date_estimate"](spark, awkward)
    assert sum("id" in table.columns for table in stored) == 1


def test_fill_dates_are_unchanged_when_queues_and_lenders_are_sliced(
    in_small_tasks, awkward
):
    tables = in_small_tasks("hold_fill_date_estimate", awkward, 20)
    assert any({"lender", "_slice"} <= set(table.columns) for table in tables)


def test_fill_dates_are_unchanged_with_small_chunks_and_copy_lists(
    spark, awkward, monkeypatch
):
    expected = REPORTS["hold_fill_date_estimate"](spark, awkward).toArrow()
    monkeypatch.setattr("holdshelf.operators.stretches.STRETCH_ROWS", 2)
    monkeypatch.setattr(fill_dates, "LISTED_COPIES", 1)
    assert_same_rows(REPORTS["hold_fill_date_estimate"](spark, awkward), expected)


def test_backtest_shuffles_holds_only_by_patron_queue_lender_and_id(
    library, run, stored, configure, monkeypatch
):
    # Each materialized table is recomputed to measure its shuffles, so keep its input files.
    monkeypatch.setattr(workspace.files, "remove", lambda spark, folder: None)
    configure(
        {
            f"spark.sql.{prefix}autoBroadcastJoinThreshold": "-1"
            for prefix in ("", "adaptive.")
        }
    )
    num_holds, patron = 3_000, library.patron()
    titles = [library.title(copies=2) for _ in range(3)]
    for i in range(num_holds):
        library.hold(titles[i % 3], patron_record_id=patron)
    backtest = run(REPORTS["fill_estimate_backtest"])
    assert sum(map(rows_shuffled, [*stored, backtest])) < 4.5 * num_holds
    assert sum(row.holds for row in backtest.collect()) == num_holds


def test_backtest_scans_holds_twice_and_ranks_three_times(spark, library, run):
    num_holds, patron = 3_000, library.patron()
    for _ in range(3):
        library.holds(library.title(copies=2), num_holds // 3, patron_record_id=patron)
    rows_read = count_rows_read(
        spark, lambda: run(REPORTS["fill_estimate_backtest"]).collect()
    )
    assert num_holds <= rows_read < 5.5 * num_holds


def test_only_eligible_holds_are_pulled_despite_null_keys_and_duplicate_ids(
    library, run
):
    title = library.title(copies=5)
    delayed_title = library.title(copies=1)
    duplicate = library.hold(title, ago(days=3))
    undated = library.hold(title, None)
    library.hold(title, ago(days=2), id=duplicate)
    library.hold(title, patron_record_id=None)
    library.hold(None)
    expired = library.hold(title, ago(days=9), expires_gmt=ago(days=2))
    delayed = [
        library.hold(record, ago(days=8), delay_days=30)
        for record in (title, delayed_title)
    ]
    assert sorted(values(run(REPORTS["hold_fill_date_estimate"]), "id", "basis")) == [
        *[(hold, "pull_list") for hold in (duplicate, duplicate, undated)],
        (expired, "expired"),
        *[(hold, "on_shelf") for hold in delayed],
    ]


@pytest.mark.parametrize(
    ("copies", "title", "is_crowded"),
    [((7, 7), None, True), ((), 9, True), ((7, 8), None, False)],
)
def test_short_queues_sharing_a_lender_cause_skew(
    spark, monkeypatch, copies, title, is_crowded
):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 10)
    queues = spark.createDataFrame(
        [
            (queue, title, 1 if title else 0, 1 if copies else None, 6)
            for queue in range(2)
        ],
        "record_id long, bib_record_id long, on_order long, suitable long, holds long",
    )
    slots = spark.createDataFrame(
        [(copy, 1, 6) for copy in copies], "item_record_id long, slot long, holds long"
    )
    assert fill_dates._may_have_lender_skew(queues, slots) == is_crowded


def test_backtest_prunes_patron_column_after_building_queues(spark, awkward, stored):
    backtest = REPORTS["fill_estimate_backtest"](spark, awkward)
    assert sum("patron_record_id" in table.columns for table in stored) == 1
    assert (
        "patron_record_id"
        not in backtest._jdf.queryExecution().executedPlan().toString()
    )


def test_co_held_title_partitions_scale_with_pair_count(in_small_tasks, series):
    tables = in_small_tasks("co_held_titles", series, 10)
    assert max_shuffle_partitions(tables, "item", "other") > 30 * 6 // 10


def test_title_set_partitions_scale_with_candidate_count(in_small_tasks, series):
    tables = in_small_tasks("frequent_title_sets", series, 10)
    assert max_shuffle_partitions(tables, "last", "basket") > 30 * 6 // 10


def test_branch_ranking_partitions_scale_with_hold_count(in_small_tasks, series):
    tables = in_small_tasks("top_titles_per_branch", series, 10)
    assert (
        max_shuffle_partitions(tables, "pickup_location_code", "bib_record_id")
        > 140 // 10
    )
