"""Incremental counts of copies on order per title, from the order line and receipt streams."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from holdshelf.operators.joins import lookup
from holdshelf.plans.supply import (
    merge_order_states,
    build_order_events,
    sum_open_orders,
)
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.parted import PartitionedTable
from holdshelf.sources.tables import Source, SourceTables
from holdshelf.sources.workspace import materialize, new_temp_path, release
from holdshelf.streaming.feeds import replay
from holdshelf.streaming.keyed_table import KeyedTable


def on_order_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table of copies on order for each title with an open order line."""
    schema = "bib_record_id bigint, count_copies_on_order bigint"
    return KeyedTable(spark, target, schema, ["bib_record_id"])


def track_copies_on_order(
    lines: DataFrame,
    receipts: DataFrame,
    tables: SourceTables,
    target: str,
    policy: HoldsPolicy,
) -> DataStreamWriter:
    """Maintain an order state table and recompute totals for titles whose orders change.

    A receipt closes its order whether it arrives before or after the order's lines. Each batch
    reads links and states only for its own orders and for other orders of the same titles.
    """
    spark = lines.sparkSession
    totals = on_order_table(spark, target)
    order_schema = "order_record_id bigint, branch_lines bigint, copies bigint, is_received boolean"
    orders = KeyedTable(spark, f"{target}/orders", order_schema, ["order_record_id"])
    links = tables.title_orders.select("bib_record_id", "order_record_id").dropna()
    links_by_title, links_by_order = (
        PartitionedTable.of(links, key) for key in links.columns
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_states = orders.read_before(batch_id, batch_df)
        orders.update(
            merge_order_states(batch_df.unionByName(previous_states)), batch_id
        )
        order_ids = batch_df.select("order_record_id").distinct()
        order_links = lookup(
            links_by_order.read(order_ids), order_ids, "order_record_id"
        )
        titles = materialize(order_links.select("bib_record_id").distinct(), "titles")
        title_links = lookup(links_by_title.read(titles), titles, "bib_record_id")
        sums = sum_open_orders(
            title_links, orders.read_before(batch_id + 1, title_links)
        )
        changes = titles.join(
            sums.withColumn("is_open", lit(True)), "bib_record_id", "left"
        )
        totals.update(changes, batch_id, removed=isnull("is_open"))
        release(titles)

    return totals.fed_by(build_order_events(lines, receipts, policy), process_batch)


def stream_copies_on_order(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Replay an extract's order lines and receipts and return each title's copies on order."""
    tables = SourceTables.of(spark, source)
    target = new_temp_path(spark, "on-order")
    build_writer = partial(
        track_copies_on_order, tables=tables, target=target, policy=policy
    )
    replay(build_writer, {"lines": tables.order_lines, "receipts": tables.receipts})
    return on_order_table(spark, target).read()
