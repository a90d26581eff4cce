"""Duplicate request detection: holds with the same patron and record within a few minutes."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lag,
    sequence,
    shiftright,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from holdshelf.functions.dates import interval_seconds, time_bucket
from holdshelf.sources.tables import Source, SourceTables
from holdshelf.sources.workspace import new_temp_path
from holdshelf.streaming.feeds import replay
from holdshelf.streaming.keyed_table import KeyedTable

REPEAT_WINDOW_SECONDS = 600

_REQUEST_KEYS = ["patron_record_id", "record_id"]
_HOLD_SCHEMA = (
    "id bigint, patron_record_id bigint, record_id bigint, placed_gmt timestamp_ntz"
)
_ID_BLOCK_BITS = 16


def find_repeat_holds(
    holds: DataFrame, within_seconds: int = REPEAT_WINDOW_SECONDS
) -> DataFrame:
    """Return holds placed at most ``within_seconds`` after one for the same patron and record.

    No window partition spans all holds of a patron and record. Holds with identical timestamps,
    e.g. from a bulk load, get their ``previous_id`` within blocks of IDs. The first hold of each
    block then looks up its predecessor in its own time bucket and the previous one.
    """
    id_block = Window.partitionBy(
        *_REQUEST_KEYS, "placed_gmt", shiftright("id", _ID_BLOCK_BITS)
    )
    linked_holds = holds.select(
        "id",
        *_REQUEST_KEYS,
        "placed_gmt",
        lag("id").over(id_block.orderBy("id")).alias("previous_id"),
        F.max("id").over(id_block).alias("last_id"),
    )
    bucket = time_bucket(col("placed_gmt"), within_seconds)
    is_linked = isnotnull("previous_id")
    buckets = when(is_linked, array(bucket)).otherwise(array(bucket, bucket + 1))
    # Already linked holds pass through unchanged; partitioning by previous_id isolates them.
    window = Window.partitionBy(*_REQUEST_KEYS, "slot", "previous_id").orderBy(
        "placed_gmt", "id"
    )
    follows_block = (col("slot") == bucket) & (
        col("pause") <= interval_seconds(within_seconds)
    )
    return (
        linked_holds.withColumn("slot", explode(buckets))
        .withColumns(
            {
                "block_before": lag("last_id").over(window),
                "pause": col("placed_gmt") - lag("placed_gmt").over(window),
            }
        )
        .filter(is_linked | follows_block)
        .withColumn("previous_id", coalesce("previous_id", "block_before"))
        .drop("slot", "pause", "last_id", "block_before")
    )


def repeats_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table of repeat holds, each with the ID of the preceding hold."""
    return KeyedTable(spark, target, f"{_HOLD_SCHEMA}, previous_id bigint", ["id"])


def track_repeats(
    holds: DataFrame, target: str, within_seconds: int = REPEAT_WINDOW_SECONDS
) -> DataStreamWriter:
    """Maintain the repeats table by rechecking stored holds close in time to each new hold.

    A late hold can create a repeat or become its predecessor, but never invalidates one.
    """
    spark = holds.sparkSession
    repeats = repeats_table(spark, target)
    seen_schema = f"{_HOLD_SCHEMA}, slot bigint"
    partition_cols = [*_REQUEST_KEYS, "slot"]
    seen = KeyedTable(
        spark, f"{target}/seen", seen_schema, keys=[], located_by=partition_cols
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bucketed = batch_df.withColumn(
            "slot", time_bucket(col("placed_gmt"), within_seconds)
        )
        nearby_buckets = explode(sequence(col("slot") - 1, col("slot") + 1))
        lookup_keys = (
            bucketed.select(partition_cols)
            .distinct()
            .withColumn("slot", nearby_buckets)
        )
        history = seen.read_before(batch_id, lookup_keys, thinned=True).drop("slot")
        observation = Observation()
        observed = batch_df.observe(observation, count("*").alias("rows"))
        repeats.update(
            find_repeat_holds(observed.unionByName(history), within_seconds), batch_id
        )
        # Spark prunes an empty stage from the plan, along with its observed metrics.
        seen.append(
            bucketed, batch_id, observation.get["rows"] if batch_df.take(1) else 0
        )

    return repeats.fed_by(
        holds.select("id", *_REQUEST_KEYS, "placed_gmt").dropna(), process_batch
    )


def stream_repeat_holds(spark: SparkSession, source: Source) -> DataFrame:
    """Replay an extract's holds and return those that repeat a request within ten minutes."""
    holds = SourceTables.of(spark, source).holds
    target = new_temp_path(spark, "repeats")
    replay(partial(track_repeats, target=target), {"holds": holds})
    return repeats_table(spark, target).read()
