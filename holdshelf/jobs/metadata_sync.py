"""Incremental sync of record metadata to a local replica."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from holdshelf.functions.dates import timestamp_lit
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.tables import Source, SourceTables
from holdshelf.sources.versioned import VersionedFolder
from holdshelf.sources.workspace import materialize_with_metrics

_TABLE = "record_metadata"
_VALUE_COLUMNS = ("record_type_code", "record_num", "record_last_updated_gmt")


def changed_since(watermark: datetime) -> Column:
    """Check that the record's update timestamp is at or after ``watermark``, or is null."""
    updated_at = col("record_last_updated_gmt")
    return updated_at.isNull() | (updated_at >= timestamp_lit(watermark))


def merge_changes(replica_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply inserts, updates and deletes to ``replica_df`` by id.

    ``sync_action`` records the last sync operation on the row; replaying a change leaves it
    unchanged. A full outer join is avoided so that a small change set can be broadcast without
    shuffling the large replica.
    """
    existing = replica_df.select(
        "id", struct(*_VALUE_COLUMNS).alias("old"), "sync_action"
    )
    incoming = changes.select(
        "id", struct(*_VALUE_COLUMNS).alias("new"), "deletion_date_gmt"
    )
    is_replayed_insert = (col("sync_action") == "inserted") & (col("old") == col("new"))
    action = when(isnull("new") | is_replayed_insert, col("sync_action")).otherwise(
        "updated"
    )
    joined = existing.join(incoming, "id", "left").withColumn("sync_action", action)
    matched_ids = existing.join(incoming, "id", "left_semi").select("id")
    inserts = incoming.join(matched_ids, "id", "left_anti").withColumn(
        "sync_action", lit("inserted")
    )
    return (
        joined.unionByName(inserts, allowMissingColumns=True)
        .filter(isnull("deletion_date_gmt"))
        .withColumn("row", coalesce("new", "old"))
        .select("id", "row.*", "sync_action")
    )


def initialize_replica(
    records: DataFrame, replica: VersionedFolder, snapshot_time: datetime
) -> None:
    """Initialize the replica from ``records``, the live records at ``snapshot_time``."""
    with replica.replacement() as staged:
        staged.store(
            records.select("id", *_VALUE_COLUMNS, lit("kept").alias("sync_action")),
            _TABLE,
        )
        staged.notes["synced_until"] = snapshot_time.isoformat()


def get_sync_watermark(replica: VersionedFolder) -> datetime:
    """Return the timestamp from which the next sync reads changes."""
    return datetime.fromisoformat(replica.current().notes["synced_until"])


def sync_replica(
    metadata: DataFrame, replica: VersionedFolder, as_of: datetime
) -> DataFrame:
    """Sync the replica with ``metadata``, extracted at ``as_of``, and return its rows.

    The first sync loads all live records. The watermark moves to the latest update timestamp
    seen, capped at ``as_of`` in case a record is future-dated.
    """
    if replica.is_empty():
        initialize_replica(metadata.limit(0), replica, datetime.min)
    watermark = get_sync_watermark(replica)
    changes, max_updated_at = materialize_with_metrics(
        metadata.filter(changed_since(watermark)),
        "changes",
        F.max("record_last_updated_gmt"),
    )
    with replica.replacement() as staged:
        staged.notes["synced_until"] = min(
            max_updated_at or watermark, as_of
        ).isoformat()
        return staged.store(
            merge_changes(replica.current().read(_TABLE), changes), _TABLE
        )


def sync_metadata(
    spark: SparkSession,
    source: Source,
    target: str,
    policy: HoldsPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Merge the records that changed since the last sync into the replica at ``target``."""
    metadata = SourceTables.of(spark, source).metadata
    return sync_replica(metadata, VersionedFolder(spark, target), policy.as_of)
