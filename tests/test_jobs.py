"""Tests for interrupting, resuming and rerunning jobs that persist their output."""

import csv
from datetime import date, datetime
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.functions import col, current_timestamp

from holdshelf import DEFAULT_POLICY, SourceTables
from holdshelf.jobs.branch_files import branch_worklist_files
from holdshelf.jobs.history import (
    RatioHistory,
    backfill_ratio_history,
    merge_into_watchlist,
    month_starts,
)
from holdshelf.jobs.metadata_sync import sync_metadata, get_sync_watermark
from holdshelf.jobs.snapshots import SnapshotStore, export_holds_snapshot
from holdshelf.jobs.system_wide import problem_holds_worklist, system_wide_holds_job
from holdshelf.jobs.validation import read_clean, read_quarantine, validate_holds
from holdshelf.sources.schemas import SourceError
from holdshelf.sources.versioned import VersionedFolder
from tests.support.compare import assert_matches_definition, assert_same_rows, values
from tests.support.library import NOW, ago
from tests.support.stops import stopped_at_commit


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def test_worklist_overwrites_previous_output(library, run, target):
    title = library.title(holds=2)
    assert values(run(problem_holds_worklist, target), "no_active_copy") == [True, True]
    library.copy(title)
    assert run(problem_holds_worklist, target).count() == 0


def test_export_resumes_with_original_batch_plan(spark, awkward, target):
    holds = SourceTables.from_folder(spark, awkward).holds
    store = SnapshotStore(spark, target)
    assert not store.export(holds, NOW.date(), batch_size=200, max_batches=1)
    assert store.read().count() == 200
    with stopped_at_commit(2):
        store.export(holds, NOW.date(), batch_size=100)
    assert store.read().count() == 400
    with pytest.raises(SourceError, match="no complete export"):
        store.read_complete(NOW.date())
    assert store.export(holds, NOW.date(), batch_size=700)
    assert_matches_definition(store.read(), awkward, "holds_snapshot")


@pytest.mark.parametrize("first_sitting", [1, None])
def test_export_matches_source_that_changed_between_runs(spark, target, first_sitting):
    schema = "id long, is_frozen boolean"
    store = SnapshotStore(spark, target)
    original_df = spark.createDataFrame([(10, False), (20, False), (30, False)], schema)
    updated_df = spark.createDataFrame([(15, False), (20, True), (40, False)], schema)
    is_complete = store.export(original_df, NOW.date(), max_batches=first_sitting)
    assert not store.export(updated_df, NOW.date(), max_batches=1)
    if is_complete:
        assert_same_rows(store.read().drop("snapshot_date"), original_df)
    assert store.export(updated_df, NOW.date())
    assert_same_rows(store.read().drop("snapshot_date"), updated_df)


def test_overwritten_source_file_is_reexported(spark, library, tmp_path, target):
    hold = library.hold(1)
    for is_frozen in (False, True):
        library.rows["hold_request"][0]["is_frozen"] = is_frozen
        snapshot = export_holds_snapshot(spark, library.write(tmp_path), target)
        assert values(snapshot, "id", "is_frozen") == [(hold, is_frozen)]


def test_export_raises_if_source_changes_mid_run(spark, target):
    nondeterministic_df = spark.range(3).withColumn("read_at", current_timestamp())
    with pytest.raises(SourceError, match="changed during the export"):
        SnapshotStore(spark, target).export(nondeterministic_df, NOW.date())


def test_export_batches_small_files_without_splitting_them(spark, tmp_path, target):
    spark.range(600).repartition(6).write.parquet(f"{tmp_path}/holds")
    holds = spark.read.parquet(f"{tmp_path}/holds")
    store = SnapshotStore(spark, target)
    store.export(holds, NOW.date(), batch_size=250, max_batches=1)
    first_batch_df = spark.read.parquet(*sorted(holds.inputFiles())[:2])
    assert_same_rows(store.read().select("id"), first_batch_df)


def test_export_preserves_other_snapshot_dates(library, run, target):
    ids = [-(2**63), 2**62 + 1, 2**62 + 2, 2**63 - 1]
    for hold_id in ids:
        library.hold(1, id=hold_id)
    run(export_holds_snapshot, target, date(2019, 8, 31))
    library.hold(1, id=0)
    snapshots = run(export_holds_snapshot, target).sort("snapshot_date", "id")
    assert values(snapshots, "id") == ids + sorted([*ids, 0])


def test_every_hold_is_either_clean_or_quarantined(spark, sample, awkward, target):
    validate_holds(spark, sample, target)
    validate_holds(spark, awkward, target)
    version = VersionedFolder(spark, target).current()
    combined_df = read_clean(version).unionByName(
        read_quarantine(version).drop("reason")
    )
    assert_same_rows(combined_df, SourceTables.from_folder(spark, awkward).holds)


def test_branch_files_are_plain_csv_and_overwrite_previous_output(
    spark, library, run, target
):
    title = library.title()
    library.hold(title, ago(days=99), patron_record_id=library.patron(home="east"))
    run(branch_worklist_files, target)
    library.rows["hold_request"].clear()
    # The note is synthetic test data.
    library.hold(title, ago(days=95), note=' a "b",\\\nü ')
    library.hold(title, ago(days=99))
    run(branch_worklist_files, target)

    (path,) = Path(target, Path(target, "CURRENT").read_text().strip()).rglob("*.csv")
    assert path.parent.name == "branch=main"
    rows = csv.DictReader(path.read_text(encoding="utf-8").splitlines())
    assert [(r["days_waiting"], r["note"]) for r in rows] == [
        ("99", ""),
        ("95", ' a "b",\\ ü '),
    ]


def test_special_characters_in_notes_round_trip_through_branch_files(library, run):
    title, patron = library.title(), library.patron()
    # The notes are synthetic, built from characters that CSV readers treat specially.
    characters = '"\\, \t\0#\ufeff\u2028a'
    notes = [
        "".join(note) for size in (1, 2, 3) for note in product(characters, repeat=size)
    ]
    for note in notes:
        library.hold(title, ago(days=99), patron_record_id=patron, note=note)
    assert values(run(branch_worklist_files).sort("id"), "note") == notes


def test_sync_is_idempotent_and_recovers_from_interruption(spark, library, run, target):
    unchanged, updated, _ = [library.record("b", ago(days=9)) for _ in range(3)]
    undated = library.record("b", None)
    latest = library.record("b", ago(days=5))
    library.record("b", ago(days=9), deleted=ago(days=9))
    assert run(sync_metadata, target).count() == 5
    replica = VersionedFolder(spark, target)
    assert get_sync_watermark(replica) == ago(days=5)

    records = library.rows["record_metadata"]
    records[0]["record_num"] = -1
    records[1] |= {"record_num": 7, "record_last_updated_gmt": ago(days=2)}
    records[2] |= {"deletion_date_gmt": NOW, "record_last_updated_gmt": ago(days=2)}
    inserted = library.record("i", ago(days=-400))
    with stopped_at_commit():
        run(sync_metadata, target)
    assert (
        values(replica.current().read("record_metadata"), "sync_action")
        == ["inserted"] * 5
    )

    for _ in range(2):
        merged_df = run(sync_metadata, target).sort("id")
        assert values(merged_df, "id") == [
            unchanged,
            updated,
            undated,
            latest,
            inserted,
        ]
        assert values(merged_df, "record_num")[:2] == [unchanged % 2**32, 7]
        assert values(merged_df, "sync_action") == [
            "inserted",
            "updated",
            *["inserted"] * 3,
        ]
        assert get_sync_watermark(replica) == NOW


def test_month_starts_cross_year_boundary():
    assert month_starts(datetime(2020, 1, 9), 2) == [
        date(2019, 12, 1),
        date(2020, 1, 1),
    ]


def test_backfill_resumes_with_missing_dates(spark, awkward, target):
    tables = SourceTables.from_folder(spark, awkward)
    history = RatioHistory(spark, target)
    dates = month_starts(NOW)
    with stopped_at_commit(3):
        history.fill(tables, dates, DEFAULT_POLICY)
    assert history.fill(tables, dates, DEFAULT_POLICY) == dates[2:]
    assert_matches_definition(history.read(), awkward, "ratio_history")

    other_dates_df = history.read().filter(col("report_date") != dates[3])
    assert other_dates_df.count() < history.read().count()
    tables_without_holds = tables.replacing(hold_request=tables.holds.limit(0))
    history.fill(tables_without_holds, dates[3:], DEFAULT_POLICY, again=True)
    assert history.fill(tables, dates, DEFAULT_POLICY) == []
    assert_same_rows(history.read(), other_dates_df)


@pytest.mark.parametrize("hour", [1, 23])
def test_backfill_computes_each_date_as_of_noon_regardless_of_run_time(
    library, run, hour
):
    noon = datetime(2019, 8, 1, 12)
    title = library.title(copies=1)
    library.holds(title, 7, placed=noon)
    library.holds(title, 2, placed=noon.replace(second=1))
    library.copy(title, created=noon.replace(second=1))
    library.receive(library.order(title, (1, "main")), on=datetime(2019, 8, 2))
    history = run(
        backfill_ratio_history, policy=DEFAULT_POLICY.at(NOW.replace(hour=hour))
    )
    assert sorted(values(history, "*")) == [
        (noon.date(), title, 7, 1, 1, 3.5),
        (NOW.date(), title, 9, 2, 0, 4.5),
    ]


def test_watchlist_merge_keeps_first_seen_dates_and_is_idempotent(spark, target):
    watchlist = VersionedFolder(spark, target)
    june, july, august = month_starts(NOW)[:3]
    reports = {
        june: [(1, 4.0), (2, 5.0)],
        july: [(2, 6.0)],
        august: [(1, 7.0), (3, 8.0)],
    }

    def merge_report(day):
        report = spark.createDataFrame(
            reports[day], ["bib_record_id", "ratio_holds_to_copies"]
        )
        merge_into_watchlist(watchlist, report, day)

    merge_report(june)
    with stopped_at_commit():
        merge_report(august)
    for day in (august, july, august, june):
        merge_report(day)
    assert sorted(values(watchlist.current().read("watchlist"), "*")) == [
        (1, june, august, 2, 7.0, True),
        (2, june, july, 2, 6.0, False),
        (3, august, august, 1, 8.0, True),
    ]
