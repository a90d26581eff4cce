"""Purchase order audits for mismatched totals, overdue deliveries, missing copies and no demand."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    when,
)

from holdshelf.functions.arithmetic import coalesce_zero
from holdshelf.functions.dates import timestamp_lit
from holdshelf.functions.rules import (
    is_branch_line,
    is_local_unfrozen,
    is_over_threshold,
)
from holdshelf.operators.joins import lookup
from holdshelf.plans.counts import build_counts
from holdshelf.plans.records import (
    get_baseline_records,
    deduplicate_links,
    get_title_details,
)
from holdshelf.plans.reports import lacks_active_copy
from holdshelf.plans.supply import (
    count_ordered_copies,
    build_order_states,
    with_title_copies,
)
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.schemas import HOLDABLE_TYPES, TITLE
from holdshelf.sources.tables import Source, SourceTables


def _received_orders(tables: SourceTables) -> DataFrame:
    return tables.receipts.groupBy("order_record_id").agg(
        count("*").alias("receipts"),
        F.max("received_date_gmt").alias("last_received_gmt"),
    )


def find_disagreeing_totals(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """Return orders whose total line differs from the sum of their branch lines."""

    def sum_copies_if(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("copies"))), lit(0))

    is_branch = is_branch_line(policy)
    return (
        tables.order_lines.filter(col("order_record_id").isNotNull())
        .groupBy("order_record_id")
        .agg(
            bool_or(~is_branch).alias("has_total"),
            sum_copies_if(~is_branch).alias("multi_copies"),
            sum_copies_if(is_branch).alias("branch_copies"),
            count_if(is_branch).alias("branch_lines"),
        )
        .filter(col("has_total") & (col("multi_copies") != col("branch_copies")))
        .join(_received_orders(tables), "order_record_id", "left")
        .select(
            "order_record_id",
            "multi_copies",
            "branch_copies",
            "branch_lines",
            col("receipts").isNotNull().alias("is_received"),
        )
    )


def find_received_without_copies(
    tables: SourceTables, policy: HoldsPolicy
) -> DataFrame:
    """Return titles that have holds and a received order but no active copy."""
    links = deduplicate_links(tables.title_orders, "bib_record_id", "order_record_id")
    received_by_title = (
        lookup(links, _received_orders(tables), "order_record_id")
        .groupBy("bib_record_id")
        .agg(
            count("*").alias("received_orders"),
            F.max("last_received_gmt").alias("last_received_gmt"),
        )
    )
    linked_copy_counts = tables.title_copies.groupBy("bib_record_id").agg(
        count_distinct("item_record_id").alias("linked_copies")
    )
    days_since_received = datediff(
        lit(policy.as_of.date()), col("last_received_gmt").cast("date")
    )
    return (
        build_counts(tables, policy, [TITLE])
        .filter(lacks_active_copy())
        .join(received_by_title, "bib_record_id")
        .join(linked_copy_counts, "bib_record_id", "left")
        .select(
            "bib_record_id",
            "count_active_holds",
            "received_orders",
            "last_received_gmt",
            days_since_received.alias("days_since_received"),
            coalesce_zero("linked_copies"),
        )
    )


def find_unwanted_orders(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """Return catalogued titles with copies on order and no baseline hold at any level."""
    held_record_ids = (
        tables.holds.filter(is_local_unfrozen()).select("record_id").distinct()
    )
    titles_with_holds = held_record_ids.join(
        get_baseline_records(tables, HOLDABLE_TYPES), "record_id"
    ).select("bib_record_id")
    titles_without_holds = (
        count_ordered_copies(tables, policy)
        .filter(col("count_copies_on_order") > 0)
        .join(get_title_details(tables).filter("is_catalogued"), "bib_record_id")
        .join(titles_with_holds.distinct(), "bib_record_id", "left_anti")
        .select("bib_record_id", "bcode2", "count_copies_on_order")
    )
    return with_title_copies(titles_without_holds, tables, policy)


def find_overdue_orders(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """Return titles in the hold counts that have copies on overdue orders.

    An order counts as supply until it is received, regardless of its age. ``hides_shortage`` flags
    titles that would only appear on the ratio report if the overdue copies were excluded.
    """
    created_at = col("creation_date_gmt")
    cutoff = policy.days_ago(policy.overdue_order_days)
    old_records = tables.metadata.filter(created_at < timestamp_lit(cutoff))
    old_open_orders = (
        build_order_states(tables.order_lines, tables.receipts, policy)
        .filter(~col("is_received"))
        .join(
            old_records.select(col("id").alias("order_record_id"), created_at),
            "order_record_id",
        )
    )
    overdue_by_title = (
        lookup(tables.title_orders, old_open_orders, "order_record_id")
        .groupBy("bib_record_id")
        .agg(
            count_distinct("order_record_id").alias("overdue_orders"),
            F.sum("copies").alias("overdue_copies"),
            F.min(created_at).alias("oldest_order_gmt"),
        )
        .filter(col("overdue_copies") > 0)
    )
    non_overdue_copies = col("count_copies_on_order") - col("overdue_copies")
    return (
        build_counts(tables, policy, [TITLE])
        .join(overdue_by_title, "bib_record_id")
        .withColumn("is_reported", is_over_threshold(policy))
        .withColumn("count_copies_on_order", non_overdue_copies)
        .select(
            *overdue_by_title.columns,
            "count_active_holds",
            "count_active_copies",
            (is_over_threshold(policy) & ~col("is_reported")).alias("hides_shortage"),
        )
    )


def multi_order_reconciliation(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Reconcile each order's total line with the branch lines used by the reports."""
    return find_disagreeing_totals(SourceTables.of(spark, source), policy)


def received_without_copies(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find titles with holds that still have no active copy after an order was received."""
    return find_received_without_copies(SourceTables.of(spark, source), policy)


def orders_without_demand(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find titles with copies on order but no baseline holds."""
    return find_unwanted_orders(SourceTables.of(spark, source), policy)


def overdue_orders(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find titles with holds whose supply includes overdue orders."""
    return find_overdue_orders(SourceTables.of(spark, source), policy)
