"""Tests for source tables, the shared checkpoint directory and versioned output."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from holdshelf import DEFAULT_POLICY, SourceTables
from holdshelf.audits.integrity import load_source_tables
from holdshelf.plans.baseline import baseline_holds
from holdshelf.plans.reports import bib_ratio_report, get_reported_titles
from holdshelf.sources.schemas import SCHEMAS, SourceError
from holdshelf.sources.versioned import VersionedFolder
from holdshelf.sources.workspace import (
    materialize,
    materialize_with_metrics,
    new_temp_path,
)
from tests.support.compare import values


def rewrite_table(folder, table, transform):
    path = Path(folder, f"{table}.parquet")
    pq.write_table(transform(pq.read_table(path)), path)


def test_source_error_names_missing_table(spark, tmp_path):
    with pytest.raises(SourceError, match="hold_request"):
        load_source_tables(spark, str(tmp_path))


def test_schema_validation_reports_missing_columns_and_type_mismatches(spark, written):
    folder = written()
    load_source_tables(spark, folder)
    rewrite_table(
        folder,
        "bib_record",
        lambda table: pa.table({"record_id": ["1"], "bcode2": ["a"]}),
    )
    message = "bib_record: column record_id is string instead of bigint; .*_date_gmt is missing"
    with pytest.raises(SourceError, match=message):
        load_source_tables(spark, folder)


def test_extra_columns_are_preserved_without_affecting_reports(spark, library, written):
    library.title(copies=1, holds=4)
    folder = written()
    for name in SCHEMAS:
        rewrite_table(
            folder,
            name,
            lambda t: t.append_column("loaded.by", pa.repeat("me", len(t))),
        )
    baseline_df = baseline_holds(spark, folder)
    assert baseline_df.columns[10:13] == ["note", "loaded.by", "patron_ptype_code"]
    assert values(baseline_df, "`loaded.by`") == ["me"] * 4
    assert bib_ratio_report(spark, folder).count() == 1
    assert load_source_tables(spark, folder).count() == 12


def test_source_tables_load_from_catalog_and_support_overrides(spark, library, written):
    library.title(copies=1, holds=4)
    parquet_tables = SourceTables.from_folder(spark, written())
    for name in SCHEMAS:
        parquet_tables[name].createOrReplaceGlobalTempView(name)
    tables = SourceTables.from_catalog(spark, "global_temp")
    assert get_reported_titles(tables, DEFAULT_POLICY).count() == 1
    overridden_tables = tables.replacing(hold_request=tables.holds.limit(3))
    assert get_reported_titles(overridden_tables, DEFAULT_POLICY).count() == 0
    with pytest.raises(SourceError, match="holds"):
        tables.replacing(holds=tables.holds)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in materialize(spark.range(9), "numbers").inputFiles()
    )


def test_temp_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_path(SimpleNamespace(conf={}, sparkContext=context), "numbers")


@pytest.mark.parametrize(("size", "expected"), [(5, [5, 4]), (0, [0, None])])
def test_metrics_are_collected_during_write(spark, size, expected):
    df, *metrics = materialize_with_metrics(
        spark.range(size), "numbers", count("*"), F.max("id")
    )
    assert (df.count(), metrics) == (size, expected)


def test_failed_replacement_preserves_current_version(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        folder.current()
    for size in range(4):
        with folder.replacement() as staged_version:
            staged_version.store(spark.range(size), "numbers")
            staged_version.notes["size"] = size
        with pytest.raises(InterruptedError), folder.replacement() as staged_version:
            staged_version.store(spark.range(99), "numbers")
            raise InterruptedError
        assert folder.current().notes == {"size": size}
        assert folder.current().read("numbers").count() == size
    version_paths = folder.committed().values()
    assert [
        spark.read.parquet(f"{path}/numbers").count() for path in version_paths
    ] == [0, 1, 2, 3]
