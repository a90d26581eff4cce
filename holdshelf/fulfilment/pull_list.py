"""Which copy staff should pull for which hold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from holdshelf.functions.arithmetic import coalesce_zero
from holdshelf.operators.joins import lookup
from holdshelf.operators.matching import match_in_order
from holdshelf.plans.baseline import active_holds, get_holds_for_records
from holdshelf.plans.records import get_baseline_records, deduplicate_links
from holdshelf.plans.supply import active_copies, get_copy_links, get_shelved_copies
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.schemas import COPY, HOLDABLE_TYPES
from holdshelf.sources.tables import Source, SourceTables


def find_eligible_copies(
    tables: SourceTables, copies: DataFrame, records: DataFrame | None = None
) -> DataFrame:
    """Each row of ``copies`` once for every title, volume or copy (``record_id``) that it fills.

    If ``records`` are given, each once and with its type, all other links are dropped first.
    """
    record = ["record_id", "record_type_code"]
    themselves = tables.copies.select(
        "record_id",
        lit(COPY).alias("record_type_code"),
        col("record_id").alias("item_record_id"),
    )
    links = get_copy_links(tables).distinct().unionByName(themselves)
    if records is not None:
        links = lookup(links, records.select(record), record).drop("record_type_code")
        return lookup(links, copies, "item_record_id")
    records = tables.metadata.select(col("id").alias("record_id"), "record_type_code")
    linked = lookup(links, copies, "item_record_id")
    return lookup(linked, records, record).drop("record_type_code")


def build_pull_list(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """The active holds that get a shelved copy when all are served in the order of placement.

    Title, volume and copy holds compete for the same copies, and each takes the free one with
    the smallest id.
    """
    requests = active_holds(tables, policy, HOLDABLE_TYPES).select(
        "id", col("record_id").alias("queue"), "record_type_code", "placed_gmt"
    )
    shelved = find_eligible_copies(tables, get_shelved_copies(tables, policy))
    options = shelved.select("record_id", "item_record_id").toDF("queue", "item")
    served = match_in_order(requests, options, ["placed_gmt", "id"])
    return served.select(
        "id",
        col("queue").alias("record_id"),
        "record_type_code",
        col("item").alias("item_record_id"),
    )


def suggest_other_copies(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """The holds on an inactive copy, each with an active copy of the same title if there is one.

    A copy at the hold's pickup branch is preferred; after that, the smallest id.
    """
    active = active_copies(tables, policy)
    links = deduplicate_links(tables.title_copies, "bib_record_id", "item_record_id")
    at_branch = (
        lookup(links, active, "item_record_id")
        .groupBy("bib_record_id", col("location_code").alias("pickup_location_code"))
        .agg(count("*").alias("copies"), F.min("item_record_id").alias("nearby_copy"))
    )
    anywhere = at_branch.groupBy("bib_record_id").agg(
        F.sum("copies").alias("other_active_copies"),
        F.min("nearby_copy").alias("any_copy"),
    )
    unusable = (
        get_baseline_records(tables, [COPY])
        .join(active, col("record_id") == col("item_record_id"), "left_anti")
        .join(
            tables.copies.select("record_id", "item_status_code"), "record_id", "left"
        )
    )
    return (
        get_holds_for_records(unusable, tables.holds)
        .transform(lookup, anywhere, "bib_record_id", "left")
        .transform(lookup, at_branch, ["bib_record_id", "pickup_location_code"], "left")
        .select(
            "id",
            "record_id",
            "bib_record_id",
            "item_status_code",
            coalesce_zero("other_active_copies"),
            coalesce("nearby_copy", "any_copy").alias("suggested_item_record_id"),
        )
    )


def allocate_copies_to_holds(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build the pull list: give the copies on the shelves to holds, first come first served."""
    return build_pull_list(SourceTables.of(spark, source), policy)


def item_holds_on_inactive_copies(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find holds stuck on an unusable copy and suggest another copy to move them to."""
    return suggest_other_copies(SourceTables.of(spark, source), policy)
