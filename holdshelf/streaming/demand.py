"""Streaming aggregations of holds: by pickup branch and week, and by requested record."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import DataStreamWriter

from holdshelf.functions.rules import first_in_queue, is_local_unfrozen
from holdshelf.sources.tables import Source, SourceTables
from holdshelf.sources.workspace import new_temp_path
from holdshelf.streaming.feeds import replay
from holdshelf.streaming.keyed_table import KeyedTable


def branch_demand_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table of hold counts per pickup branch and 7-day window from each midnight."""
    schema = (
        "pickup_location_code string, window_start timestamp_ntz, window_end timestamp_ntz,"
        " holds bigint, frozen_holds bigint, inter_library_holds bigint"
    )
    return KeyedTable(spark, target, schema, ["pickup_location_code", "window_start"])


def track_branch_demand(holds: DataFrame, target: str) -> DataStreamWriter:
    """Maintain hold counts over 7-day sliding windows. State is one row per branch and day."""
    windowed_counts = (
        holds.groupBy("pickup_location_code", window("placed_gmt", "7 days", "1 day"))
        .agg(
            count("*").alias("holds"),
            count_if("is_frozen").alias("frozen_holds"),
            count_if(col("is_ir") | col("is_ill")).alias("inter_library_holds"),
        )
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
    )
    return branch_demand_table(holds.sparkSession, target).fed_by(windowed_counts)


def queue_heads_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table of each record's queue length and first hold (local, unfrozen only)."""
    schema = (
        "record_id bigint, queue_length bigint, head_id bigint, head_patron_record_id bigint,"
        " head_placed_gmt timestamp_ntz"
    )
    return KeyedTable(spark, target, schema, ["record_id"])


def track_queue_heads(holds: DataFrame, target: str) -> DataStreamWriter:
    """Maintain the queue heads table. State is one row per record, regardless of queue length."""
    head_fields = ("id", "patron_record_id", "placed_gmt")
    heads = (
        holds.filter(col("record_id").isNotNull() & is_local_unfrozen())
        .groupBy("record_id")
        .agg(
            count("*").alias("queue_length"),
            first_in_queue("patron_record_id").alias("head"),
        )
        .withColumns({f"head_{name}": col("head")[name] for name in head_fields})
    )
    return queue_heads_table(holds.sparkSession, target).fed_by(heads)


def stream_branch_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Replay an extract's holds and return demand per pickup branch and 7-day sliding window."""
    holds = SourceTables.of(spark, source).holds
    target = new_temp_path(spark, "demand")
    replay(partial(track_branch_demand, target=target), {"holds": holds})
    return branch_demand_table(spark, target).read()


def stream_queue_heads(spark: SparkSession, source: Source) -> DataFrame:
    """Replay an extract's holds and return each queue's length and first hold."""
    holds = SourceTables.of(spark, source).holds
    target = new_temp_path(spark, "heads")
    replay(partial(track_queue_heads, target=target), {"holds": holds})
    return queue_heads_table(spark, target).read()
