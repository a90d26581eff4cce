"""Supply metrics: active copies available to fill holds, and copies on order.

Supply is counted per link row: duplicate links are not deduplicated, and a shared copy counts
toward each of its titles. ``holdshelf.audits.links`` reports the affected records.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from holdshelf.functions.arithmetic import coalesce_zero
from holdshelf.functions.rules import is_active_copy, is_branch_line
from holdshelf.operators.joins import lookup
from holdshelf.plans.records import MAIN_LEVELS, with_title_columns
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.schemas import TITLE, VOLUME
from holdshelf.sources.tables import Source, SourceTables

_COPY_LINKS = {
    TITLE: ("bib_record_item_record_link", "bib_record_id"),
    VOLUME: ("volume_record_item_record_link", "volume_record_id"),
}


def get_known_copies(tables: SourceTables) -> DataFrame:
    """Return the copies (``item_record_id``) that have both an item row and a metadata row."""
    copies = tables.copies.select(
        col("record_id").alias("item_record_id"),
        "is_suppressed",
        "item_status_code",
        "location_code",
    )
    metadata = tables.metadata.select(
        col("id").alias("item_record_id"),
        "record_last_updated_gmt",
        "creation_date_gmt",
    )
    return copies.join(metadata, "item_record_id")


def active_copies(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """Return the ``item_record_id``, status and location of copies that count as supply."""
    active_copies = get_known_copies(tables).filter(is_active_copy(policy))
    return active_copies.select("item_record_id", "item_status_code", "location_code")


def get_shelved_copies(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """Return the ``item_record_id`` and location of active copies with the on-shelf status."""
    is_on_shelf = col("item_status_code") == policy.on_shelf_status
    return active_copies(tables, policy).filter(is_on_shelf).drop("item_status_code")


def get_copy_links(
    tables: SourceTables, levels: Sequence[str] = MAIN_LEVELS
) -> DataFrame:
    """Return links from titles, volumes or both (``record_id``, ``record_type_code``) to copies."""

    def get_level_links(level: str) -> DataFrame:
        table_name, parent_key = _COPY_LINKS[level]
        return tables[table_name].select(
            col(parent_key).alias("record_id"),
            lit(level).alias("record_type_code"),
            "item_record_id",
        )

    links = reduce(DataFrame.unionByName, map(get_level_links, levels))
    return links.filter(
        col("record_id").isNotNull() & col("item_record_id").isNotNull()
    )


def get_active_copy_links(
    tables: SourceTables, policy: HoldsPolicy, levels: Sequence[str] = MAIN_LEVELS
) -> DataFrame:
    """Return the rows of :func:`get_copy_links` that reference an active copy."""
    links = get_copy_links(tables, levels)
    return lookup(links, active_copies(tables, policy), "item_record_id", "left_semi")


def _record_key(levels: Sequence[str]) -> list[str]:
    """Return the key columns. A single level uses only the ID so operations can share a shuffle."""
    return ["record_id", "record_type_code"] if len(levels) > 1 else ["record_id"]


def count_active_copies(
    tables: SourceTables, policy: HoldsPolicy, levels: Sequence[str] = MAIN_LEVELS
) -> DataFrame:
    """Count active copies for each title or volume that has any, with or without holds."""
    return (
        get_active_copy_links(tables, policy, levels)
        .groupBy(*_record_key(levels))
        .agg(count("*").alias("count_active_copies"))
    )


def count_title_copies(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """Count active copies per ``bib_record_id``, including copies in the title's volumes."""
    counts = count_active_copies(tables, policy, [TITLE])
    return counts.select(col("record_id").alias("bib_record_id"), "count_active_copies")


def build_order_events(
    lines: DataFrame, receipts: DataFrame, policy: HoldsPolicy
) -> DataFrame:
    """Convert branch order lines and receipts, batch or streaming, to partial order states."""
    line_events = lines.filter(is_branch_line(policy)).select(
        "order_record_id",
        lit(1).alias("branch_lines"),
        "copies",
        lit(False).alias("is_received"),
    )
    receipt_events = receipts.select(
        "order_record_id", lit(0), lit(None).cast("int"), lit(True)
    )
    return line_events.union(receipt_events).filter(col("order_record_id").isNotNull())


def merge_order_states(states: DataFrame) -> DataFrame:
    """Aggregate events or previous states into one state per order."""
    return states.groupBy("order_record_id").agg(
        F.sum("branch_lines").alias("branch_lines"),
        F.sum("copies").alias("copies"),
        bool_or("is_received").alias("is_received"),
    )


def build_order_states(
    lines: DataFrame, receipts: DataFrame, policy: HoldsPolicy
) -> DataFrame:
    """Compute ``branch_lines``, ``copies`` and ``is_received`` for each order."""
    return merge_order_states(build_order_events(lines, receipts, policy))


def sum_open_orders(title_orders: DataFrame, orders: DataFrame) -> DataFrame:
    """Sum the copies of unreceived ``orders`` per linked title. Any receipt closes an order."""
    links = title_orders.select("bib_record_id", "order_record_id")
    return (
        lookup(links, orders.filter(~col("is_received")), "order_record_id")
        .filter(col("bib_record_id").isNotNull())
        .groupBy("bib_record_id")
        .agg(F.sum("copies").alias("count_copies_on_order"))
    )


def count_ordered_copies(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """Count copies on order per title with an open order line; null if all quantities are null."""
    orders = build_order_states(tables.order_lines, tables.receipts, policy)
    return sum_open_orders(tables.title_orders, orders)


def with_ordered_copies(
    rows: DataFrame,
    tables: SourceTables,
    policy: HoldsPolicy,
    levels: Sequence[str] = MAIN_LEVELS,
) -> DataFrame:
    """Add the ``count_copies_on_order`` of each row's title, or null if it has none."""
    return with_title_columns(rows, count_ordered_copies(tables, policy), levels)


def with_active_copies(
    records: DataFrame,
    tables: SourceTables,
    policy: HoldsPolicy,
    levels: Sequence[str] = MAIN_LEVELS,
) -> DataFrame:
    """Add ``count_active_copies`` (default 0) to a DataFrame with one row per title or volume."""
    copy_counts = count_active_copies(tables, policy, levels)
    joined = records.join(copy_counts, _record_key(levels), "left")
    return joined.withColumn(
        "count_active_copies", coalesce_zero("count_active_copies")
    )


def with_title_copies(
    titles: DataFrame, tables: SourceTables, policy: HoldsPolicy
) -> DataFrame:
    """Add ``count_active_copies`` (default 0) to a DataFrame with one row per ``bib_record_id``."""
    joined = titles.join(count_title_copies(tables, policy), "bib_record_id", "left")
    return joined.withColumn(
        "count_active_copies", coalesce_zero("count_active_copies")
    )


def active_copies_by_bib(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count each title's active copies."""
    return count_title_copies(SourceTables.of(spark, source), policy)


def active_copies_by_volume(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count each volume's active copies."""
    counts = count_active_copies(SourceTables.of(spark, source), policy, [VOLUME])
    return counts.select(
        col("record_id").alias("volume_record_id"), "count_active_copies"
    )


def copies_on_order(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count each title's copies that are ordered but not yet received."""
    return count_ordered_copies(SourceTables.of(spark, source), policy)
