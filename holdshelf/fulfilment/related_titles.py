"""Find titles related through shared stock or replacement editions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from holdshelf.functions.arithmetic import coalesce_zero
from holdshelf.functions.keys import key_to_id
from holdshelf.operators.graphs import find_connected_components, find_terminal_nodes
from holdshelf.operators.joins import lookup
from holdshelf.plans.counts import count_title_holds
from holdshelf.plans.records import get_secondary_title_links
from holdshelf.plans.supply import get_active_copy_links, count_title_copies
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.schemas import REPLACED_BY_TAG, TITLE
from holdshelf.sources.tables import Source, SourceTables


def group_by_shared_stock(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """Return titles that share a copy or volume, with totals for their connected component.

    Titles sharing a copy are linked to the one with the smallest id rather than pairwise.
    """
    edges = (
        get_secondary_title_links(tables)
        .select("chosen_bib_record_id", "bib_record_id")
        .distinct()
    )
    components = find_connected_components(edges.toDF("a", "b")).toDF(
        "bib_record_id", "group_id"
    )
    demand = (
        components.join(count_title_holds(tables), "bib_record_id", "left")
        .groupBy("group_id")
        .agg(
            count("*").alias("group_titles"),
            F.sum("waiting_holds").alias("group_holds"),
        )
    )
    supply = (
        get_active_copy_links(tables, policy, [TITLE])
        .transform(lookup, components.toDF("record_id", "group_id"), "record_id")
        .groupBy("group_id")
        .agg(count_distinct("item_record_id").alias("group_active_copies"))
    )
    return lookup(
        components, demand.join(supply, "group_id", "left"), "group_id"
    ).fillna(0)


def follow_replacements(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """Return each replaced title's hold count, latest edition and that edition's active copy count.

    Only references between known titles are followed. If a title has several, the smallest target
    id is used. The latest edition is null if the chain contains a cycle.
    """
    titles = tables.titles.select("record_id")
    edges = (
        tables.fields(REPLACED_BY_TAG)
        .select(
            col("record_id").alias("node"),
            key_to_id(col("field_content")).alias("target"),
        )
        .transform(lookup, titles.toDF("target"), "target", "left_semi")
        .groupBy("node")
        .agg(F.min("target").alias("successor"))
        .join(titles.toDF("node"), "node")
    )
    copy_counts = count_title_copies(tables, policy).withColumnRenamed(
        "bib_record_id", "end"
    )
    final_copy_count = when(
        col("end").isNotNull(), coalesce_zero("count_active_copies")
    )
    return (
        lookup(find_terminal_nodes(edges), copy_counts, "end", "left")
        .withColumnRenamed("node", "bib_record_id")
        .join(count_title_holds(tables), "bib_record_id", "left")
        .select(
            "bib_record_id",
            col("end").alias("final_bib_record_id"),
            col("hops").cast("int"),
            coalesce_zero("waiting_holds"),
            final_copy_count.alias("final_active_copies"),
        )
    )


def shared_copy_title_groups(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Group titles that share stock and aggregate their demand and supply."""
    return group_by_shared_stock(SourceTables.of(spark, source), policy)


def replacement_title_chains(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Resolve each replaced title to its latest edition, to which its holds could be moved."""
    return follow_replacements(SourceTables.of(spark, source), policy)
