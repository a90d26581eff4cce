"""Micro-batch tests for streaming jobs: late data, failure recovery and state growth."""

import inspect
import random
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema

from holdshelf import DEFAULT_POLICY, SourceTables
from holdshelf.catalog import REPLAYS, STREAMS
from holdshelf.sources import parted
from holdshelf.sources.schemas import SCHEMAS
from holdshelf.streaming import arrivals, demand, on_order, repeats, visits
from holdshelf.streaming.feeds import process_available, read_feed
from holdshelf.streaming.keyed_table import KeyedTable
from tests.support import costs
from tests.support.compare import assert_matches_definition, run_sql, values
from tests.support.library import ago
from tests.support.stops import stopped_at_commit

ORDER_TABLES = ("order_record_cmf", "order_record_received")


class Feed:
    """A file-based streaming source for one table that tests can append rows to."""

    def __init__(self, spark, folder, table):
        self._inbox = folder / table
        self._schema = SCHEMAS[table]
        self._numbers = count()
        self._inbox.mkdir()
        self.stream = read_feed(spark, str(self._inbox), self._schema)

    def send(self, *rows: dict) -> None:
        table = pa.Table.from_pylist(rows, to_arrow_schema(self._schema))
        pq.write_table(table, self._inbox / f"{next(self._numbers)}.parquet")


@pytest.fixture
def holds(spark, tmp_path):
    return Feed(spark, tmp_path, "hold_request")


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def make_hold_request(hold_id, offset_minutes):
    placed_at = ago(minutes=-offset_minutes)
    return {
        "id": hold_id,
        "patron_record_id": 1,
        "record_id": 2,
        "placed_gmt": placed_at,
    }


@pytest.mark.parametrize(
    ("track", "table", "definition", "commits"),
    [
        (arrivals.track_ratio_alerts, arrivals.alerts_table, "ratio_alerts", 2),
        (demand.track_branch_demand, demand.branch_demand_table, "branch_demand", 1),
        (demand.track_queue_heads, demand.queue_heads_table, "queue_heads", 1),
        (visits.track_sessions, visits.sessions_table, "patron_sessions", 1),
        (repeats.track_repeats, repeats.repeats_table, "repeat_holds", 2),
    ],
)
def test_interrupted_batch_is_applied_exactly_once(
    spark, awkward, holds, target, track, table, definition, commits
):
    if track is arrivals.track_ratio_alerts:
        tables = SourceTables.from_folder(spark, awkward)
        track = partial(track, tables=tables, policy=DEFAULT_POLICY)
    rows = run_sql(awkward, "FROM hold_request ORDER BY placed_gmt DESC").to_pylist()
    holds.send(*rows[:600])
    process_available(track(holds.stream, target=target))
    count_before = table(spark, target).read().count()

    holds.send(*rows[600:])
    with stopped_at_commit():
        process_available(track(holds.stream, target=target))
    assert table(spark, target).read().count() == count_before
    if commits == 2:
        with stopped_at_commit(2):
            process_available(track(holds.stream, target=target))
    process_available(track(holds.stream, target=target))
    assert_matches_definition(table(spark, target).read(), awkward, definition)


def test_interrupted_order_batch_is_applied_exactly_once(
    spark, awkward, tmp_path, target
):
    feeds = {name: Feed(spark, tmp_path, name) for name in ORDER_TABLES}
    streams = [feed.stream for feed in feeds.values()]
    tables = SourceTables.from_folder(spark, awkward)
    job = on_order.track_copies_on_order(*streams, tables, target, DEFAULT_POLICY)
    for batch_id in (0, 1):
        for name, feed in feeds.items():
            feed.send(*run_sql(awkward, f"FROM {name}").to_pylist()[batch_id::2])
        with stopped_at_commit(batch_id + 1):
            process_available(job)
        process_available(job)
    assert_matches_definition(
        on_order.on_order_table(spark, target).read(), awkward, "copies_on_order"
    )


def test_interrupted_baseline_batch_is_applied_exactly_once(
    spark, awkward, holds, target
):
    tables = SourceTables.from_folder(spark, awkward)
    rows = run_sql(awkward, "FROM hold_request").to_pylist()
    holds.send(*rows[:600])
    process_available(arrivals.track_baseline(holds.stream, tables, target))
    holds.send(*rows[600:1000])
    holds.send(*rows[1000:])
    should_fail = col("id").isin([row["id"] for row in rows[-20:]])
    failing_note = when(should_fail, raise_error("stopped by the test")).otherwise(
        col("note")
    )
    with pytest.raises(Exception, match="stopped by the test"):
        process_available(
            arrivals.track_baseline(
                holds.stream.withColumn("note", failing_note), tables, target
            )
        )
    process_available(arrivals.track_baseline(holds.stream, tables, target))
    # Simulate a crash after the sink commits but before the checkpoint commit is written.
    for commit_file in Path(target, "checkpoint", "commits").glob("*1*"):
        commit_file.unlink()
    process_available(arrivals.track_baseline(holds.stream, tables, target))
    assert_matches_definition(
        spark.read.parquet(f"{target}/rows"), awkward, "baseline_holds"
    )


@pytest.mark.parametrize(
    "name", ["ratio_alerts", "sessions", "repeats", "copies_on_order"]
)
def test_single_row_batch_reads_small_fraction_of_state(
    spark, library, written, tmp_path, target, monkeypatch, name
):
    history_size = 1_000
    rows_read = []
    original_read = parted.PartitionedTable.read
    monkeypatch.setattr(parted, "ROWS_PER_PART", 50)
    for _ in range(history_size):
        library.order(library.title(copies=1, holds=1), (1, "main"))
    sources = {
        "holds": "hold_request",
        "lines": ORDER_TABLES[0],
        "receipts": ORDER_TABLES[1],
    }
    feeds = {
        parameter: Feed(spark, tmp_path, table) for parameter, table in sources.items()
    }
    kwargs = {parameter: feed.stream for parameter, feed in feeds.items()}
    kwargs.update(
        tables=SourceTables.of(spark, written()), target=target, policy=DEFAULT_POLICY
    )
    track = STREAMS[f"track_{name}"]
    job = track(
        **{
            key: kwargs[key]
            for key in kwargs.keys() & inspect.signature(track).parameters
        }
    )

    def process_batch(num_rows):
        for parameter, table in sources.items():
            feeds[parameter].send(*library.rows[table][:num_rows])
        process_available(job)

    def read_spy(table, near=None):
        df = original_read(table, near)
        rows_read.append(df.count())
        return df

    process_batch(history_size)
    monkeypatch.setattr(parted.PartitionedTable, "read", read_spy)
    process_batch(1)
    assert 0 < max(rows_read) < history_size / 4


def test_alert_is_emitted_once_ratio_exceeds_threshold(
    spark, library, written, holds, target
):
    library.title(copies=1, holds=5)
    tables = SourceTables.from_folder(spark, written())
    rows = library.rows["hold_request"]
    job = arrivals.track_ratio_alerts(holds.stream, tables, target, DEFAULT_POLICY)
    for batch_rows, expected in ((rows[:3], []), (rows[3:4], [4]), (rows[4:], [5])):
        holds.send(*batch_rows)
        process_available(job)
        assert (
            values(arrivals.alerts_table(spark, target).read(), "count_active_holds")
            == expected
        )


def test_hold_is_counted_in_seven_sliding_windows(spark, holds, target):
    holds.send(
        make_hold_request(1, 0) | {"is_frozen": True},
        make_hold_request(2, 12 * 60) | {"is_ill": True},
    )
    holds.send({"id": 3})
    process_available(demand.track_branch_demand(holds.stream, target))
    windows_df = demand.branch_demand_table(spark, target).read().sort("window_start")
    counts = values(windows_df, "holds", "frozen_holds", "inter_library_holds")
    assert counts == [(1, 1, 0), *[(2, 1, 1)] * 6, (1, 0, 1)]
    assert windows_df.first()[:3] == (None, ago(days=6.5), ago(days=-0.5))


def test_late_hold_replaces_queue_head(spark, holds, target):
    def process_batch(*batch_rows):
        holds.send(
            *[
                dict.fromkeys(["is_ir", "is_ill", "is_frozen"], False) | row
                for row in batch_rows
            ]
        )
        process_available(demand.track_queue_heads(holds.stream, target))
        return values(
            demand.queue_heads_table(spark, target).read(), "queue_length", "head_id"
        )

    null_timestamp_hold = make_hold_request(1, 0) | {"placed_gmt": None}
    assert process_batch(
        null_timestamp_hold, make_hold_request(6, 5), make_hold_request(5, 5)
    ) == [(3, 5)]
    assert process_batch(
        make_hold_request(7, 4), make_hold_request(8, 0) | {"is_frozen": None}
    ) == [(4, 7)]


def test_late_holds_merge_and_extend_sessions(spark, holds, target):
    def process_batch(*batch_rows):
        holds.send(*batch_rows)
        process_available(visits.track_sessions(holds.stream, target))
        sessions_df = (
            visits.sessions_table(spark, target).read().sort("first_placed_gmt")
        )
        return values(sessions_df, "holds", "smallest_id")

    assert process_batch(
        make_hold_request(5, 0), make_hold_request(3, 60), make_hold_request(4, 91)
    ) == [(1, 5), (1, 3), (1, 4)]
    assert process_batch(make_hold_request(6, 30)) == [(3, 3), (1, 4)]
    assert process_batch(make_hold_request(7, -30), make_hold_request(8, 91)) == [
        (4, 3),
        (2, 4),
    ]


def test_late_hold_creates_repeat_or_updates_predecessor(spark, holds, target):
    def process_batch(*batch_rows):
        holds.send(*batch_rows)
        process_available(repeats.track_repeats(holds.stream, target))
        return dict(
            values(repeats.repeats_table(spark, target).read(), "id", "previous_id")
        )

    assert process_batch(make_hold_request(1, 0), make_hold_request(2, 20)) == {}
    assert process_batch(make_hold_request(3, 10)) == {3: 1, 2: 3}
    assert process_batch(make_hold_request(4, 15)) == {3: 1, 4: 3, 2: 4}


def test_repeats_with_equal_timestamps_are_linked_across_id_ranges(spark):
    ids = range(-100_000, 300_000, 20_000)
    schema = "id long, patron_record_id long, record_id long, placed_gmt timestamp_ntz"
    repeats_df = repeats.find_repeat_holds(
        spark.createDataFrame(
            [make_hold_request(hold_id, 0) for hold_id in ids], schema
        )
    )
    assert sorted(values(repeats_df, "previous_id", "id")) == list(
        zip(ids, ids[1:], strict=False)
    )


def test_repeat_detection_handles_null_keys_and_duplicate_ids_in_one_scan(spark):
    null_timestamp = {"placed_gmt": None}
    null_patron = {"patron_record_id": None}
    rows = [
        make_hold_request(1, 0),
        make_hold_request(1, 0),
        make_hold_request(2, 10),
        make_hold_request(3, 21),
    ]
    rows += [make_hold_request(hold_id, 0) | null_timestamp for hold_id in (4, 5)]
    rows += [make_hold_request(hold_id, hold_id) | null_patron for hold_id in (6, 7)]
    schema = "id long, patron_record_id long, record_id long, placed_gmt timestamp_ntz"
    repeats_df = repeats.find_repeat_holds(spark.createDataFrame(rows, schema))
    assert sorted(values(repeats_df, "id", "previous_id")) == [
        (1, 1),
        (2, 1),
        (5, 4),
        (7, 6),
    ]
    assert repeats_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


def test_batches_without_valid_holds_do_not_affect_repeats(spark, holds, target):
    job = repeats.track_repeats(holds.stream, target)
    invalid_rows = [
        make_hold_request(2, 1) | {column: None} for column in make_hold_request(2, 1)
    ]
    for batch_rows in (
        [],
        [make_hold_request(1, 0)],
        invalid_rows,
        [make_hold_request(3, 5)],
    ):
        holds.send(*batch_rows)
        process_available(job)
    assert values(repeats.repeats_table(spark, target).read(), "id", "previous_id") == [
        (3, 1)
    ]


def test_repeat_detection_reads_history_once_per_batch(spark, holds, target):
    job = repeats.track_repeats(holds.stream, target)
    batch_size = 10_000
    holds.send(*[make_hold_request(i, 60 * i) for i in range(batch_size)])
    assert (
        0
        < costs.count_rows_read(spark, lambda: process_available(job))
        < 2.5 * batch_size
    )
    holds.send(
        *[make_hold_request(batch_size + i, 60 * i + 30) for i in range(batch_size)]
    )
    assert (
        costs.count_rows_read(spark, lambda: process_available(job)) < 4.5 * batch_size
    )


def test_compaction_preserves_appended_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", keys=[], located_by=["id"])
    table.loose_layers = 2
    for batch_id in range(4):
        table.append(
            spark.range(batch_id, batch_id + 2, numPartitions=1), batch_id, size=2
        )
    assert sorted(values(table.read(), "id")) == [0, 1, 1, 2, 2, 3, 3, 4]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    keys_df = spark.range(2).union(spark.range(2))
    assert sorted(values(table.read_before(4, keys_df, thinned=True), "id")) == [
        0,
        1,
        1,
    ]


def test_receipt_closes_order_regardless_of_arrival_time(
    spark, library, written, tmp_path, target
):
    title = library.title()
    first_order, second_order, third_order = (library.order(title) for _ in range(3))
    lines = Feed(spark, tmp_path, "order_record_cmf")
    receipts = Feed(spark, tmp_path, "order_record_received")
    tables = SourceTables.from_folder(spark, written())
    job = on_order.track_copies_on_order(
        lines.stream, receipts.stream, tables, target, DEFAULT_POLICY
    )

    def process_batch(ordered, received):
        lines.send(
            *[
                {"order_record_id": o, "copies": n, "location_code": "a"}
                for o, n in ordered
            ]
        )
        receipts.send({"id": received, "order_record_id": received})
        process_available(job)
        return values(
            on_order.on_order_table(spark, target).read(), "count_copies_on_order"
        )

    assert process_batch(
        [(first_order, 2), (first_order, 2), (third_order, None)], received=second_order
    ) == [4]
    assert process_batch([(second_order, 5)], received=first_order) == [None]
    assert process_batch([], received=third_order) == []


def test_keyed_table_updates_are_idempotent_with_bounded_retention(spark, tmp_path):
    rng, expected = random.Random(7), {}
    table = KeyedTable(spark, str(tmp_path), "key bigint, value bigint", ["key"])
    table.grace_batches = 3
    for batch_id in range(10):
        changes = {
            key: rng.choice([batch_id, batch_id, -1])
            for key in rng.sample([None, *range(9)], 4)
        }
        expected = {
            key: value for key, value in (expected | changes).items() if value >= 0
        }
        changes_df = spark.createDataFrame(
            changes.items(), "key long, value long"
        ).coalesce(1)
        for _ in range(1 + batch_id % 2):
            table.update(changes_df, batch_id, removed=col("value") < 0)
        actual = values(table.read(), "key", "value")
        assert (dict(actual), len(actual)) == (expected, len(expected))
    retained_versions = {
        int(folder.name.split("-")[1]) for folder in (tmp_path / "rows").iterdir()
    }
    assert set(range(6, 10)) <= retained_versions <= set(range(4, 10))
    with pytest.raises(RuntimeError, match="checkpoint lost"):
        table.update(changes_df, 0)


@pytest.mark.parametrize(
    "name", ["ratio_alerts", "copies_on_order", "repeat_holds", "patron_sessions"]
)
def test_jobs_match_reference_with_many_state_partitions(
    spark, awkward, monkeypatch, name
):
    monkeypatch.setattr(parted, "ROWS_PER_PART", 25)
    assert_matches_definition(REPLAYS[f"stream_{name}"](spark, awkward), awkward, name)
