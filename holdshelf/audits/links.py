"""Faults in the links between titles, volumes and copies, and what they do to the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, count_distinct, lit, size

from holdshelf.functions.arithmetic import coalesce_zero
from holdshelf.functions.keys import format_id_list
from holdshelf.functions.rules import is_over_threshold, is_reportable_material, is_true
from holdshelf.operators.joins import lookup
from holdshelf.plans.counts import count_demand
from holdshelf.plans.records import deduplicate_links, get_secondary_title_links
from holdshelf.plans.supply import (
    active_copies,
    get_active_copy_links,
    with_ordered_copies,
)
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.tables import Source, SourceTables


def find_ambiguous_parents(tables: SourceTables) -> DataFrame:
    """The volumes and copies with several titles: the one that gets their holds, and the rest."""
    holds = tables.holds.groupBy("record_id").agg(count("*").alias("holds"))
    return (
        get_secondary_title_links(tables)
        .distinct()
        .groupBy("level", "record_id", "chosen_bib_record_id")
        .agg(collect_list("bib_record_id").alias("others"))
        .join(holds, "record_id", "left")
        .select(
            "level",
            "record_id",
            (size("others") + 1).cast("long").alias("titles"),
            "chosen_bib_record_id",
            format_id_list(col("others")).alias("other_bib_record_ids"),
            coalesce_zero("holds"),
        )
    )


def find_inflated_counts(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """The held records whose active copies are overcounted because links are repeated.

    ``hidden`` marks those that a true count would put on a ratio report.
    """
    inflated = (
        get_active_copy_links(tables, policy)
        .groupBy("record_id", "record_type_code")
        .agg(
            count("*").alias("count_active_copies"),
            count_distinct("item_record_id").alias("distinct_active_copies"),
        )
        .filter(col("distinct_active_copies") < col("count_active_copies"))
    )
    demand = count_demand(tables, policy).filter(is_reportable_material(policy))
    held = demand.join(inflated, ["record_id", "record_type_code"])
    truly_over = is_over_threshold(policy, active_copies="distinct_active_copies")
    return with_ordered_copies(held, tables, policy).select(
        "record_id",
        "record_type_code",
        "count_active_holds",
        "count_active_copies",
        "distinct_active_copies",
        (truly_over & ~is_over_threshold(policy)).alias("hidden"),
    )


def find_unlinked_volume_copies(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """Each title, volume and copy where the copy is in the title's volume but not in the title."""
    direct = deduplicate_links(tables.title_copies, "bib_record_id", "item_record_id")
    through_volumes = lookup(
        deduplicate_links(tables.title_volumes, "bib_record_id", "volume_record_id"),
        deduplicate_links(tables.volume_copies, "volume_record_id", "item_record_id"),
        "volume_record_id",
    )
    active = active_copies(tables, policy).withColumn("is_active", lit(True))
    copies = (
        direct.groupBy("item_record_id")
        .agg(count("*").alias("linked_titles"))
        .join(active, "item_record_id", "full")
    )
    missing = lookup(
        through_volumes, direct, ["item_record_id", "bib_record_id"], "left_anti"
    )
    return lookup(missing, copies, "item_record_id", "left").select(
        *missing.columns,
        is_true(col("is_active")).alias("is_active"),
        coalesce_zero("linked_titles")
    )


def ambiguous_parent_links(spark: SparkSession, source: Source) -> DataFrame:
    """Find volumes and copies linked to several titles, of which only one gets their holds."""
    return find_ambiguous_parents(SourceTables.of(spark, source))


def inflated_copy_counts(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find held titles and volumes whose copy count is inflated by repeated links."""
    return find_inflated_counts(SourceTables.of(spark, source), policy)


def volume_copies_missing_from_title(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find copies of a volume that the supply of the volume's title misses."""
    return find_unlinked_volume_copies(SourceTables.of(spark, source), policy)
