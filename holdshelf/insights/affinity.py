"""Market basket analysis of titles held by the same patrons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from holdshelf.functions.keys import format_id_list
from holdshelf.operators.baskets import find_frequent_itemsets, find_nearest_neighbours
from holdshelf.operators.grouping import apply_per_group
from holdshelf.plans.baseline import active_holds
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.tables import Source, SourceTables
from holdshelf.sources.workspace import materialize


def _build_baskets(holds: DataFrame) -> DataFrame:
    basket_items = (
        holds.select("patron_record_id", "bib_record_id")
        .dropna()
        .toDF("basket", "item")
    )
    return apply_per_group(
        materialize(basket_items, "interests"), ["basket"], lambda df: df.distinct()
    )


def find_similar_titles(
    holds: DataFrame, num_neighbours: int = 5, min_patrons: int = 3
) -> DataFrame:
    """Find each title's nearest neighbours by overlap of waiting patrons.

    ``similarity`` is the Jaccard index: patrons waiting for both over those waiting for either.
    """
    return find_nearest_neighbours(
        _build_baskets(holds), num_neighbours, min_patrons
    ).select(
        col("item").alias("bib_record_id"),
        col("rank").alias("neighbour_rank"),
        col("other").alias("other_bib_record_id"),
        col("shared").alias("shared_patrons"),
        "similarity",
    )


def find_title_sets(holds: DataFrame, min_patrons: int = 5) -> DataFrame:
    """Find all itemsets of three or more titles with a support of at least ``min_patrons``."""
    return find_frequent_itemsets(_build_baskets(holds), min_patrons).select(
        format_id_list(col("items")).alias("bib_record_ids"),
        size("items").alias("set_size"),
        col("baskets").alias("patrons"),
    )


def co_held_titles(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """List the five most similar titles per title, as recommendations for waiting patrons."""
    return find_similar_titles(active_holds(SourceTables.of(spark, source), policy))


def frequent_title_sets(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find sets of titles, such as series, that patrons frequently hold together."""
    return find_title_sets(active_holds(SourceTables.of(spark, source), policy))
