"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

They are written as Parquet. Unlike a cache, that survives the loss of any executor; unlike
``checkpoint()``, it tells the optimizer their true size and lets later steps skip columns.
"""

import uuid
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from holdshelf.sources import files

_RUN_ID = f"holdshelf-{uuid.uuid4().hex}"
_BUCKET_SPEC_KEY = "holdshelf.buckets"
_created_run_folders: set[str] = set()
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_local_folder: str | None = None


def set_local_workspace(folder: str | None) -> None:
    """Name the folder for local sessions without ``spark.checkpoint.dir``; else their warehouse."""
    global _local_folder
    _local_folder = folder


def _run_folder(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and spark.sparkContext.master.startswith("local"):
        root = _local_folder or spark.conf.get("spark.sql.warehouse.dir")
    if not root:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"{root.rstrip('/')}/{_RUN_ID}"


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this run's subfolder of the shared folder."""
    _created_run_folders.add(run_folder := _run_folder(spark))
    return f"{run_folder}/{label}-{uuid.uuid4().hex[:12]}"


def remove_run_folders(spark: SparkSession) -> None:
    """Delete this run's temporary folders. Its tables cannot be read afterwards."""
    while _created_run_folders:
        files.remove(spark, _created_run_folders.pop())


def with_bucket_spec(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Mark ``rows`` for bucketing by ``key``. Identically bucketed tables join with no shuffle."""
    return rows.withMetadata(key, {_BUCKET_SPEC_KEY: buckets})


def _write_bucketed(rows: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Write a bucketed table. It needs a catalog entry only until loaded; its files remain."""
    spark = rows.sparkSession
    name = f"spark_catalog.default.holdshelf_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(buckets, key)
    writer.saveAsTable(name, format="parquet", path=path, compression="zstd")
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table at ``path`` and return that table."""
    for field in rows.schema:
        if buckets := field.metadata.get(_BUCKET_SPEC_KEY):
            qualified_path = files.qualify_path(rows.sparkSession, path)
            return _write_bucketed(rows, qualified_path, field.name, buckets)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a temporary table to compute them once and truncate their lineage."""
    folder = new_temp_path(rows.sparkSession, label)
    _table_folders[table := store(rows, folder)] = folder
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. They must not be read again."""
    for table in tables:
        files.remove(table.sparkSession, _table_folders.pop(table))


def materialize_with_metrics(
    rows: DataFrame, label: str, *metrics: Column
) -> tuple[Any, ...]:
    """Materialize ``rows`` and return the table followed by the metrics observed on write."""
    observation = Observation()
    aliased_metrics = [metric.alias(f"measure_{i}") for i, metric in enumerate(metrics)]
    table = materialize(rows.observe(observation, *aliased_metrics), label)
    return table, *(observation.get[f"measure_{i}"] for i in range(len(metrics)))


def stage(rows: DataFrame, view_name: str) -> DataFrame:
    """Materialize ``rows`` and create or replace the temporary view ``view_name``."""
    table = materialize(rows, view_name)
    table.createOrReplaceTempView(view_name)
    return table
