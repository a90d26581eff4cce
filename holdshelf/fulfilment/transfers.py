"""Compare each title's supply and demand by branch, and plan transfers between branches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, last, lead, lit, when

from holdshelf.operators.joins import lookup
from holdshelf.plans.baseline import active_holds
from holdshelf.plans.records import deduplicate_links
from holdshelf.plans.supply import get_shelved_copies
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.schemas import TITLE
from holdshelf.sources.tables import Source, SourceTables


def measure_gaps(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """Count active title holds, shelved copies and their ``gap`` per requested title and branch.

    The window runs after aggregation, so it has one row per branch regardless of the hold count.
    """
    holds = active_holds(tables, policy, [TITLE]).select(
        "bib_record_id",
        col("pickup_location_code").alias("location_code"),
        lit(True).alias("is_hold"),
    )
    links = deduplicate_links(tables.title_copies, "bib_record_id", "item_record_id")
    copies = lookup(links, get_shelved_copies(tables, policy), "item_record_id").select(
        "bib_record_id", "location_code", lit(False).alias("is_hold")
    )
    return (
        holds.unionByName(copies)
        .filter(col("location_code").isNotNull())
        .groupBy("bib_record_id", "location_code")
        .agg(
            count_if("is_hold").alias("wanted"),
            count_if(~col("is_hold")).alias("available"),
        )
        .withColumn(
            "title_holds", F.sum("wanted").over(Window.partitionBy("bib_record_id"))
        )
        .filter(col("title_holds") > 0)
        .drop("title_holds")
        .withColumn("gap", col("wanted") - col("available"))
    )


def plan_transfers(gaps: DataFrame) -> DataFrame:
    """Allocate each title's surplus copies to uncovered holds, largest surplus and deficit first.

    Separate running totals of surpluses and deficits give each branch an interval. Every endpoint
    on either side closes one transfer, between the donor and receiver whose intervals end next.
    Merging the two sorted sequences avoids a pairwise join of donors and receivers.
    """
    gap_size = F.abs("gap")
    sides = (col("gap") < 0, col("gap") > 0)
    title_window = Window.partitionBy("bib_record_id")
    size_window = title_window.orderBy(gap_size.desc(), "location_code")
    running_totals = [
        when(side, F.sum(when(side, gap_size)).over(size_window)) for side in sides
    ]

    # Branches with the same endpoint share a range frame; the second row gets the full quantity.
    reverse_window = title_window.orderBy(desc("end"))
    donor, receiver = (
        last(when(side, col("location_code")), ignorenulls=True).over(reverse_window)
        for side in sides
    )
    return (
        gaps.filter(col("gap") != 0)
        .withColumn("end", coalesce(*running_totals))
        .select(
            "bib_record_id",
            donor.alias("from_location_code"),
            receiver.alias("to_location_code"),
            (col("end") - lead("end", default=0).over(reverse_window)).alias("copies"),
        )
        .filter(col("copies") > 0)
        .dropna()
    )


def branch_supply_gap(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each requested title's holds and shelved copies by branch."""
    return measure_gaps(SourceTables.of(spark, source), policy)


def copy_transfer_plan(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Plan transfers from branches with surplus copies to branches with uncovered holds."""
    return plan_transfers(branch_supply_gap(spark, source, policy))
