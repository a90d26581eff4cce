"""Sessionization of each patron's holds. A late hold can extend or merge sessions.

Spark's session windows require a watermark and would drop late holds, so new sessions are merged
with the stored ones instead.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    explode,
    lit,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from holdshelf.functions.dates import interval_seconds, time_bucket
from holdshelf.functions.rules import is_true
from holdshelf.sources.tables import Source, SourceTables
from holdshelf.sources.workspace import new_temp_path
from holdshelf.streaming.feeds import replay
from holdshelf.streaming.keyed_table import KeyedTable

SESSION_GAP_SECONDS = 30 * 60


def sessions_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the sessions table: one row per sequence of a patron's holds with no long gap."""
    schema = (
        "patron_record_id bigint, first_placed_gmt timestamp_ntz, last_placed_gmt timestamp_ntz,"
        " holds bigint, smallest_id bigint"
    )
    keys = ["patron_record_id", "first_placed_gmt"]
    return KeyedTable(spark, target, schema, keys, located_by=keys[:1])


def _build_partial_sessions(holds: DataFrame, pause_seconds: int) -> DataFrame:
    """Pre-aggregate holds per patron and time bucket. No gap within a bucket can end a session."""
    bucket = time_bucket(col("placed_gmt"), pause_seconds).alias("slot")
    return (
        holds.groupBy("patron_record_id", bucket)
        .agg(
            F.min("placed_gmt").alias("first_placed_gmt"),
            F.max("placed_gmt").alias("last_placed_gmt"),
            count("*").alias("holds"),
            F.min("id").alias("smallest_id"),
        )
        .drop("slot")
    )


def _merge_sessions(
    existing: DataFrame, partials: DataFrame, pause_seconds: int
) -> DataFrame:
    """Return the sessions that ``partials`` create or update, and superseded (``absorbed``) ones.

    A patron has at most one existing and one partial session per time bucket, so window size is
    bounded by the time range, regardless of how many holds the patron places.
    """
    combined = existing.withColumn("is_new", lit(False)).unionByName(
        partials.withColumn("is_new", lit(True))
    )
    first = col("first_placed_gmt")
    start = col("start")
    window = Window.partitionBy("patron_record_id").orderBy(first, "is_new")
    prev_end = F.max("last_placed_gmt").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_superseded = ~col("is_new") & (first != start)
    return (
        combined.withColumn(
            "continues", is_true(first - prev_end <= interval_seconds(pause_seconds))
        )
        .withColumn("start", F.max(when(~col("continues"), first)).over(window))
        # A superseded session counts towards the merged one and emits a tombstone for its old key.
        .withColumn(
            "key", explode(array_compact(array(start, when(is_superseded, first))))
        )
        .groupBy("patron_record_id", "key", (col("key") != start).alias("absorbed"))
        .agg(
            F.max("last_placed_gmt").alias("last_placed_gmt"),
            F.sum("holds").alias("holds"),
            F.min("smallest_id").alias("smallest_id"),
            bool_or("is_new").alias("has_changed"),
        )
        .filter(col("has_changed") | col("absorbed"))
        .withColumnRenamed("key", "first_placed_gmt")
    )


def track_sessions(
    holds: DataFrame, target: str, pause_seconds: int = SESSION_GAP_SECONDS
) -> DataStreamWriter:
    """Maintain the sessions table. A gap strictly longer than ``pause_seconds`` ends a session."""
    sessions = sessions_table(holds.sparkSession, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing = sessions.read_before(batch_id, batch_df)
        changes = _merge_sessions(
            existing, _build_partial_sessions(batch_df, pause_seconds), pause_seconds
        )
        sessions.update(changes, batch_id, removed=col("absorbed"))

    events = holds.select("id", "patron_record_id", "placed_gmt").dropna()
    return sessions.fed_by(events, process_batch)


def stream_patron_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Replay an extract's holds and return each patron's sessions."""
    holds = SourceTables.of(spark, source).holds
    target = new_temp_path(spark, "sessions")
    replay(partial(track_sessions, target=target), {"holds": holds})
    return sessions_table(spark, target).read()
