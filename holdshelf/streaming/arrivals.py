"""Incremental updates to the baseline and ratio alerts from the holds stream.

Static tables are resolved once at job setup rather than for every batch. For the alerts, each
batch reads only the partitions of the static tables and running counts that match its holds.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from holdshelf.functions.rules import is_local_unfrozen, is_over_threshold
from holdshelf.operators.joins import lookup
from holdshelf.plans.baseline import (
    active_patrons,
    build_baseline,
    filter_qualifying_holds,
    with_patron_data,
)
from holdshelf.plans.counts import with_supply
from holdshelf.plans.records import get_baseline_records, resolve_records
from holdshelf.plans.reports import with_ratio
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.parted import PartitionedTable
from holdshelf.sources.tables import Source, SourceTables
from holdshelf.sources.workspace import materialize, new_temp_path, release
from holdshelf.streaming.feeds import replay
from holdshelf.streaming.keyed_table import KeyedTable


def track_baseline(
    holds: DataFrame, tables: SourceTables, target: str
) -> DataStreamWriter:
    """Append each qualifying hold, exactly once, to the Parquet table ``<target>/rows``."""
    records = materialize(resolve_records(tables), "records")
    return (
        with_patron_data(filter_qualifying_holds(holds, records), tables.patrons)
        .writeStream.format("parquet")
        .options(path=f"{target}/rows", checkpointLocation=f"{target}/checkpoint")
    )


def alerts_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table of titles and volumes over their threshold, given all holds so far."""
    schema = (
        "record_id bigint, record_type_code string, bib_record_id bigint,"
        " count_active_holds bigint, total_count_copies bigint, ratio_holds_to_copies double"
    )
    return KeyedTable(spark, target, schema, ["record_id"])


def track_ratio_alerts(
    holds: DataFrame, tables: SourceTables, target: str, policy: HoldsPolicy
) -> DataStreamWriter:
    """Maintain a table of the titles and volumes that exceed their threshold as holds arrive.

    Running counts are stored in a table rather than in streaming state: Spark disables adaptive
    query execution for stateful streams, so it could not split a join skewed by a busy patron.
    """
    spark = holds.sparkSession
    alerts = alerts_table(spark, target)
    count_schema = "record_id bigint, count_active_holds bigint"
    counts = KeyedTable(spark, f"{target}/counts", count_schema, ["record_id"])
    supply = PartitionedTable.of(
        with_supply(get_baseline_records(tables), tables, policy), "record_id"
    )
    patrons = PartitionedTable.of(active_patrons(tables, policy), "patron_record_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = materialize(
            lookup(
                batch_df, patrons.read(batch_df), "patron_record_id", "left_semi", "id"
            )
            .select("record_id", lit(1).alias("count_active_holds"))
            .unionByName(counts.read_before(batch_id, batch_df))
            .groupBy("record_id")
            .agg(F.sum("count_active_holds").alias("count_active_holds")),
            "totals",
        )
        counts.update(totals, batch_id)
        changes = with_ratio(totals.join(supply.read(totals), "record_id", "left"))
        alerts.update(changes, batch_id, removed=~is_over_threshold(policy))
        release(totals)

    requests = holds.filter(is_local_unfrozen()).select(
        "id", "record_id", "patron_record_id"
    )
    return alerts.fed_by(requests.dropna(), process_batch)


def stream_baseline_holds(spark: SparkSession, source: Source) -> DataFrame:
    """Replay an extract's holds into a baseline table and return it."""
    tables = SourceTables.of(spark, source)
    target = new_temp_path(spark, "baseline")
    replay(
        partial(track_baseline, tables=tables, target=target), {"holds": tables.holds}
    )
    return spark.read.schema(build_baseline(tables).schema).parquet(f"{target}/rows")


def stream_ratio_alerts(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Replay an extract's holds and return the records that exceed their threshold."""
    tables = SourceTables.of(spark, source)
    target = new_temp_path(spark, "alerts")
    build_writer = partial(
        track_ratio_alerts, tables=tables, target=target, policy=policy
    )
    replay(build_writer, {"holds": tables.holds})
    return alerts_table(spark, target).read()
