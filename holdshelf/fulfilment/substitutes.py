"""Find other catalogue records of the same work for titles with holds but no active copies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    desc,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from holdshelf.functions.rules import is_reportable_material
from holdshelf.functions.text import title_name
from holdshelf.operators.joins import lookup
from holdshelf.operators.ranking import rank_in_groups
from holdshelf.plans.counts import count_demand
from holdshelf.plans.records import get_title_details
from holdshelf.plans.supply import with_title_copies
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.schemas import TITLE, TITLE_TEXT_TAG
from holdshelf.sources.tables import Source, SourceTables
from holdshelf.sources.workspace import materialize

# Join on the name's hash, which lookups require, and on its text to guard against hash collisions.
_NAME_KEYS = ["name_hash", "name"]


def _get_title_names(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """Return the distinct names of each title with active copies or reportable active holds."""
    demand = (
        count_demand(tables, policy, [TITLE])
        .filter(is_reportable_material(policy))
        .select("bib_record_id", "count_active_holds")
    )
    titles = (
        with_title_copies(
            get_title_details(tables).drop("is_catalogued"), tables, policy
        )
        .join(demand, "bib_record_id", "left")
        .filter((col("count_active_copies") > 0) | (col("count_active_holds") > 0))
    )
    names = tables.fields(TITLE_TEXT_TAG).select(
        col("record_id").alias("bib_record_id"),
        title_name(col("field_content")).alias("name"),
    )
    named_titles = lookup(names.dropna().distinct(), titles, "bib_record_id")
    return named_titles.withColumn("name_hash", xxhash64("name"))


def _count_candidates(unstocked: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count the distinct ``candidates`` that share any name with each ``unstocked`` title.

    Names are ranked by descending candidate count and each title's names are processed in that
    order. Each name adds the candidates that match none of the preceding names. That count is
    computed once per distinct prefix of names, so candidates with a common name are enumerated
    once, regardless of how many titles share it or which rarer names they also have.
    """

    def explode_name_prefixes(titles: DataFrame) -> DataFrame:
        grouped = lookup(titles, name_ranks, _NAME_KEYS).groupBy("bib_record_id")
        rank_arrays = grouped.agg(sort_array(collect_list("number")).alias("names"))
        return rank_arrays.select(
            "*", posexplode("names").alias("place", "number")
        ).select(
            "bib_record_id", "number", F.slice("names", 1, col("place")).alias("before")
        )

    name_counts = lookup(
        candidates.groupBy(*_NAME_KEYS).count(),
        unstocked.select(*_NAME_KEYS).distinct(),
        _NAME_KEYS,
    )
    name_ranks = rank_in_groups(name_counts, [], [desc("count"), "name"], "number")
    prefixes = materialize(explode_name_prefixes(unstocked), "name-steps")
    candidate_prefixes = explode_name_prefixes(candidates).select(
        "number", col("before").alias("commoner_names")
    )
    incremental_counts = (
        lookup(
            candidate_prefixes, prefixes.select("number", "before").distinct(), "number"
        )
        .filter(~arrays_overlap("before", "commoner_names"))
        .groupBy("number", "before")
        .count()
    )
    title_name_counts = lookup(prefixes, incremental_counts, ["number", "before"])
    return title_name_counts.groupBy("bib_record_id").agg(
        F.sum("count").alias("candidates")
    )


def find_substitutes(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """Find the best substitute for each title with holds but no active copies.

    Candidates have the same name and an active copy. They are ranked by matching material type,
    then most copies, then smallest id. Thousands of titles may share a name such as "Poems", so
    candidates are counted and ranked per name to avoid a many-to-many join with the titles.
    """
    named_titles = materialize(_get_title_names(tables, policy), "named-titles")
    candidates = named_titles.filter(col("count_active_copies") > 0)
    unstocked = named_titles.filter(col("count_active_copies") == 0)

    best_candidate = F.max(
        struct(
            col("count_active_copies").alias("copies"),
            bitwise_not("bib_record_id").alias("smaller_id_first"),
            col("bib_record_id").alias("id"),
        )
    )
    best_by_name = candidates.groupBy(*_NAME_KEYS).agg(best_candidate.alias("any"))
    best_by_material = candidates.groupBy(*_NAME_KEYS, "bcode2").agg(
        best_candidate.alias("same")
    )
    matches = (
        lookup(
            lookup(unstocked, best_by_name, _NAME_KEYS),
            best_by_material,
            [*_NAME_KEYS, "bcode2"],
            "left",
        )
        .groupBy("bib_record_id", "count_active_holds")
        .agg(
            F.max("same").isNotNull().alias("same_material"),
            coalesce(F.max("same"), F.max("any")).alias("best"),
        )
    )
    return matches.join(
        _count_candidates(unstocked, candidates), "bib_record_id"
    ).select(
        "bib_record_id",
        "count_active_holds",
        "candidates",
        col("best.id").alias("substitute_bib_record_id"),
        "same_material",
        col("best.copies").alias("substitute_active_copies"),
    )


def substitute_titles(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find a record with the same title text and active copies for titles that have none."""
    return find_substitutes(SourceTables.of(spark, source), policy)
