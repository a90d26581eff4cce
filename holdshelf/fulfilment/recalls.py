"""Find overdue loans to recall for active holds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit

from holdshelf.fulfilment.pull_list import find_eligible_copies
from holdshelf.functions.rules import first_in_queue
from holdshelf.operators.joins import lookup
from holdshelf.plans.baseline import active_holds
from holdshelf.plans.supply import active_copies
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.schemas import HOLDABLE_TYPES
from holdshelf.sources.tables import Source, SourceTables


def find_recalls(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """Return active copies that were due before the as-of date and could fill an active hold.

    Holds on the copy, its volumes and its titles all count, including the borrower's own. Holds
    are aggregated per queue before the join to copies.
    """
    days_overdue = datediff(lit(policy.as_of.date()), col("due_date_gmt").cast("date"))
    overdue_loans = (
        tables.loans.filter(col("due_date_gmt").cast("date") < policy.as_of.date())
        .join(active_copies(tables, policy), "item_record_id")
        .withColumn("days_overdue", days_overdue)
        .select("item_record_id", "patron_record_id", "location_code", "days_overdue")
    )
    queues = (
        active_holds(tables, policy, HOLDABLE_TYPES)
        .groupBy("record_id")
        .agg(count("*").alias("holds"), first_in_queue().alias("head"))
    )
    return (
        lookup(find_eligible_copies(tables, overdue_loans), queues, "record_id")
        .groupBy(*overdue_loans.columns)
        .agg(
            F.sum("holds").alias("waiting_holds"),
            F.min("head")["id"].alias("first_hold_id"),
        )
    )


def overdue_loan_recalls(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """List the overdue loans to recall, with the borrower and the longest-waiting hold."""
    return find_recalls(SourceTables.of(spark, source), policy)
