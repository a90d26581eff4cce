"""Tests for stored baselines, catalog publishing and incremental refreshes."""

import uuid

import pytest
from pyspark.sql.functions import col, lit, struct

from holdshelf import DEFAULT_POLICY, SourceTables
from holdshelf.jobs.refresh import IncrementalTables, refresh_counts_from_changes
from holdshelf.jobs.stored_baseline import report_from_baseline, store_baseline
from holdshelf.outcomes.changes import find_changed_holds
from holdshelf.plans import counts
from holdshelf.publishing import publish_reports
from holdshelf.sources import parted
from holdshelf.sources.catalog_tables import create_schema, replace_table
from holdshelf.sources.schemas import SCHEMAS, SourceError
from holdshelf.sources.versioned import VersionedFolder
from holdshelf.streaming.keyed_table import KeyedTable
from tests.support.awkward import build_edge_case_library
from tests.support.compare import assert_matches_definition, values
from tests.support.costs import count_rows_read
from tests.support.stops import stopped_at_commit


@pytest.fixture
def schema():
    return f"schema_{uuid.uuid4().hex[:8]}"


def test_missing_baseline_or_schema_mismatch_raises_source_error(
    spark, awkward, tmp_path
):
    args = (spark, "unfilled_holds", str(tmp_path), awkward, f"{tmp_path}/reports")
    with pytest.raises(SourceError, match="no stored baseline_holds"):
        report_from_baseline(*args)
    with VersionedFolder(spark, str(tmp_path)).replacement() as staged_version:
        staged_version.store(
            spark.range(1).select(col("id").cast("string")), "baseline_holds"
        )
    with pytest.raises(
        SourceError, match="id is string instead of bigint; column record_id is"
    ):
        report_from_baseline(*args)


def test_publish_overwrites_tables_from_folder_or_catalog_source(
    spark, sample, awkward, schema, tmp_path
):
    create_schema(spark, source_schema := f"{schema}_source")
    for name in SCHEMAS:
        spark.catalog.createTable(
            f"{source_schema}.{name}", f"{awkward}/{name}.parquet", "parquet"
        )
    reports = ["copies_to_buy", "holds_by_record_type"]
    for source in (sample, f"catalog:{source_schema}"):
        publish_reports(
            spark, reports, source, schema, location=f"{tmp_path}/it's here"
        )
    for name in reports:
        assert_matches_definition(spark.table(f"{schema}.{name}"), awkward, name)


def test_publish_rejects_unknown_report_or_table_without_side_effects(
    spark, awkward, schema
):
    with pytest.raises(SourceError, match="no report called ratios"):
        publish_reports(spark, ["unfilled_holds", "ratios"], awkward, schema)
    with pytest.raises(SourceError, match="hold_request"):
        publish_reports(spark, ["duplicate_patron_holds"], "catalog:default", schema)
    assert not spark.catalog.databaseExists(schema)


def test_replace_table_allows_schema_change_but_rejects_managed_table(spark, schema):
    create_schema(spark, schema)
    replace_table(spark.range(3), schema, "numbers")
    assert values(replace_table(spark.range(1).toDF("n"), schema, "numbers"), "n") == [
        0
    ]
    spark.range(5).write.saveAsTable(f"{schema}.managed")
    with pytest.raises(FileExistsError, match="managed"):
        replace_table(spark.range(1), schema, "managed")
    assert spark.table(f"{schema}.managed").count() == 5


def test_interrupted_and_replayed_refresh_matches_full_rebuild(
    spark, awkward, tmp_path
):
    library = build_edge_case_library(seed=1)
    library.rows["hold_request"] = library.rows["hold_request_later"]
    rebuild_source = library.write(tmp_path)
    tables = SourceTables.of(spark, awkward)
    incremental = IncrementalTables(spark, f"{tmp_path}/stored", tables, DEFAULT_POLICY)
    incremental.deliver(find_changed_holds(tables.holds.limit(0), tables.holds))
    with stopped_at_commit(2):
        incremental.deliver(find_changed_holds(tables.holds, tables.holds.limit(0)))
    assert_matches_definition(incremental.baseline(), awkward, "baseline_holds")
    for _ in range(2):
        incremental.deliver(find_changed_holds(tables.holds, tables.later_holds))
        assert_matches_definition(
            incremental.baseline(), rebuild_source, "baseline_holds"
        )
        assert_matches_definition(
            incremental.counts("b"), rebuild_source, "bib_hold_counts"
        )
        assert_matches_definition(
            incremental.counts("j"), rebuild_source, "volume_hold_counts"
        )


def test_refresh_flags_records_entering_and_leaving_reports(library, run):
    leaving_title = library.title(copies=1, holds=3)
    entering_title = library.title(copies=1, holds=3)
    emptied_title = library.title()
    volume = library.volume(entering_title)
    moved_hold = library.hold(leaving_title)
    deleted_hold = library.hold(emptied_title)
    unfrozen_hold = library.hold(volume, is_frozen=True)
    next_snapshot = library.export_again(deleted_hold)
    (
        next_snapshot[moved_hold]["record_id"],
        next_snapshot[unfrozen_hold]["is_frozen"],
    ) = (entering_title, False)
    assert sorted(values(run(refresh_counts_from_changes), "*")) == [
        (leaving_title, "b", leaving_title, 4, 3, True, False),
        (entering_title, "b", entering_title, 3, 4, False, True),
        (emptied_title, "b", emptied_title, 1, None, False, False),
        (volume, "j", entering_title, None, 1, False, False),
    ]


def test_large_change_batch_does_not_rewrite_unchanged_holds(
    spark, library, run, tmp_path
):
    holds = library.holds(library.title(copies=1), 10)
    next_snapshot = library.export_again(*holds[:3])
    for hold in holds[3:7]:
        next_snapshot[hold]["delay_days"] = 5
    refreshed_df = run(refresh_counts_from_changes, str(tmp_path))
    assert values(refreshed_df, "active_holds_before", "active_holds_after") == [
        (10, 7)
    ]
    latest_version_dir = max((tmp_path / "baseline_holds" / "rows").glob("version-*"))
    assert (
        sorted(values(spark.read.parquet(str(latest_version_dir)), "id")) == holds[:7]
    )


def test_compaction_preserves_row_replacements(spark, tmp_path):
    table, expected = (
        KeyedTable(spark, str(tmp_path), "id bigint, batch int", ["id"]),
        {},
    )
    table.loose_layers = 2
    for batch_id in range(4):
        old_df = table.read_before(batch_id, spark.range(batch_id, batch_id + 4))
        new_df = spark.range(batch_id + 1, batch_id + 4).withColumn(
            "batch", lit(batch_id)
        )
        upserts = dict(values(new_df, "*"))
        assert dict(values(table.replace(old_df, new_df, batch_id), "*")) == upserts
        expected = {
            key: value for key, value in expected.items() if key != batch_id
        } | upserts
        assert sorted(values(table.read(), "*")) == sorted(expected.items())


def test_change_batch_aggregates_old_and_new_rows_once(
    spark, library, written, tmp_path
):
    holds = library.holds(
        library.title(copies=1), 500, patron_record_id=library.patron()
    )
    tables = SourceTables.of(spark, written())
    incremental = IncrementalTables(spark, str(tmp_path), tables, DEFAULT_POLICY)
    changes_df = tables.holds.select("id", struct("*").alias("after"))
    assert (
        0
        < count_rows_read(spark, lambda: incremental.deliver(changes_df))
        < 2.5 * len(holds)
    )
    assert count_rows_read(spark, lambda: incremental.deliver(changes_df)) < 7.5 * len(
        holds
    )
    assert values(incremental.counts(), "count_active_holds") == [len(holds)]
    latest_version_dir = max((tmp_path / "bib_hold_counts" / "rows").glob("version-*"))
    assert not list(latest_version_dir.rglob("*.parquet"))


def test_refresh_handles_null_keys_duplicate_ids_and_offsetting_changes(library, run):
    net_zero_title, null_patron_title, duplicate_hold_title = (
        library.title(copies=1) for _ in range(3)
    )
    outgoing_hold = library.hold(net_zero_title)
    incoming_hold = library.hold(None)
    null_patron_hold = library.hold(null_patron_title)
    duplicate_id = library.hold(duplicate_hold_title)
    library.hold(duplicate_hold_title, id=duplicate_id)
    next_snapshot = library.export_again(duplicate_id)
    (
        next_snapshot[outgoing_hold]["record_id"],
        next_snapshot[incoming_hold]["record_id"],
    ) = (None, net_zero_title)
    next_snapshot[null_patron_hold]["patron_record_id"] = None
    columns = ("record_id", "active_holds_before", "active_holds_after")
    assert sorted(values(run(refresh_counts_from_changes), *columns)) == [
        (net_zero_title, 1, 1),
        (null_patron_title, 1, 0),
        (duplicate_hold_title, 2, None),
    ]


def test_partition_pruning_scans_keys_once_for_all_layers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parted, "ROWS_PER_PART", 4)
    table = KeyedTable(spark, f"{tmp_path}/table", "id bigint, batch int", ["id"])
    for batch_id, size in enumerate([30, 10, 4, 0]):
        table.update(spark.range(size).withColumn("batch", lit(batch_id)), batch_id)
    spark.range(3_000).select((col("id") % 3 * 7).alias("id")).write.parquet(
        f"{tmp_path}/keys"
    )
    keys_df = spark.read.parquet(f"{tmp_path}/keys")
    actual = []
    num_rows_read = count_rows_read(
        spark, lambda: actual.extend(values(table.read_before(4, keys_df), "*"))
    )
    assert sorted(actual) == [(0, 2), (7, 1), (14, 0)]
    assert num_rows_read < 2.5 * 3_000
