"""Recommend titles to waiting patrons using association rules ("patrons who hold A also want B").

Rules are mined with a skip-gram style window: each hold is paired with the same patron's next few
holds. Every hold is used, even for the largest accounts, while the number of pairs, rules and
scores stays linear in the number of holds.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, explode, lit, when

from holdshelf.operators.grouping import apply_per_group, spread_by_size
from holdshelf.operators.joins import lookup
from holdshelf.operators.ranking import explode_range, rank_in_groups, top_n_per_group
from holdshelf.plans.baseline import active_holds
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.tables import Source, SourceTables
from holdshelf.sources.workspace import materialize, release

# Titles held by more than this share of patrons are too popular to be useful recommendations.
_UBIQUITOUS_SHARE = 0.25

_PAIR = ["patron_record_id", "bib_record_id"]


@dataclass(frozen=True)
class RuleSettings:
    """Rule mining hyperparameters. The defaults were tuned with :func:`count_validation_hits`."""

    # Maximum distance between two paired holds, with each patron's holds ordered by id.
    window: int = 3
    # Number of highest-confidence rules to keep per title.
    rules_per_title: int = 10
    # Smoothing term that penalizes low-support rules. Confidence is estimated as if this many
    # more patrons held only A, and one fewer held both.
    doubting_patrons: int = 5


def hold_out_latest(pairs: DataFrame) -> DataFrame:
    """Flag the latest title as held out (``is_hidden``) for patrons with at least three titles."""
    holdout_ids = pairs.groupBy("patron_record_id").agg(
        when(count("*") >= 3, F.max("first_id")).alias("hidden_id")
    )
    return lookup(pairs, holdout_ids, "patron_record_id").select(
        *_PAIR,
        "first_id",
        col("first_id").eqNullSafe(col("hidden_id")).alias("is_hidden")
    )


def split_train_test_pairs(holds: DataFrame) -> DataFrame:
    """Split distinct patron-title pairs into train and test sets, excluding overly popular titles.

    ``first_id`` is each pair's smallest hold id, and ``is_hidden`` flags the test set.
    """

    def deduplicate_holds(df: DataFrame) -> DataFrame:
        return df.groupBy(*_PAIR).agg(F.min("id").alias("first_id"))

    holds = materialize(holds.dropna(subset=_PAIR).select(*_PAIR, "id"), "title-holds")
    pairs = materialize(
        apply_per_group(holds, ["patron_record_id"], deduplicate_holds), "interests"
    )
    release(holds)
    patron_count = pairs.select("patron_record_id").distinct().count()
    patrons_per_title = pairs.groupBy("bib_record_id").count()
    ubiquitous_titles = patrons_per_title.filter(
        col("count") > patron_count * _UBIQUITOUS_SHARE
    )
    return hold_out_latest(
        lookup(pairs, ubiquitous_titles, "bib_record_id", "left_anti")
    )


def mine_association_rules(pairs: DataFrame, settings: RuleSettings) -> DataFrame:
    """Return each title's top ``bib_record_id`` -> ``suggested`` rules by ``confidence``."""
    ranked = rank_in_groups(
        pairs, ["patron_record_id"], ["first_id", "bib_record_id"], "place"
    )
    offsets = [
        offset for offset in range(-settings.window, settings.window + 1) if offset
    ]
    neighbors = ranked.select(
        *_PAIR, "place", explode(lit(offsets)).alias("distance")
    ).select(
        "patron_record_id",
        (col("place") + col("distance")).alias("place"),
        col("bib_record_id").alias("suggested"),
    )
    estimated_rows = pairs.count() * len(offsets)
    join_keys = ["patron_record_id", "place"]
    neighbors = spread_by_size(
        neighbors.filter(col("place") > 0), estimated_rows, *join_keys
    )
    cooccurrences = (
        spread_by_size(ranked, estimated_rows, *join_keys)
        .join(neighbors, join_keys)
        .transform(spread_by_size, estimated_rows, "bib_record_id", "suggested")
        .groupBy("bib_record_id", "suggested")
        .agg(count("*").alias("shared"))
    )
    confidence = (col("shared") - 1) / (col("count") + settings.doubting_patrons)
    patrons_per_title = pairs.groupBy("bib_record_id").count()
    rules = lookup(
        cooccurrences.filter(col("shared") > 1), patrons_per_title, "bib_record_id"
    )
    rules = rules.select("bib_record_id", "suggested", confidence.alias("confidence"))
    sort_order = [desc("confidence"), "suggested"]
    return top_n_per_group(
        rules, ["bib_record_id"], sort_order, settings.rules_per_title, "rule"
    )


def recommend_titles(
    pairs: DataFrame, top_n: int = 10, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return each patron's ``top_n`` titles from ``pairs``, excluding those they already hold.

    A title's score is the summed confidence of the patron's matching rules. Other titles rank lower
    and fall back to popularity order, where only ``top_n`` candidates plus one per held title are
    needed. If there is no ``first_id`` column, each patron's titles are ordered by title id.
    """
    first_id = col("first_id" if "first_id" in pairs.columns else "bib_record_id")
    pairs = materialize(
        pairs.select(*_PAIR, first_id.alias("first_id")), "training-pairs"
    )
    rules = materialize(mine_association_rules(pairs, settings), "rules")
    rule_candidates = lookup(pairs, rules.hint("shuffle_hash"), "bib_record_id").select(
        "patron_record_id", col("suggested").alias("bib_record_id"), "confidence"
    )
    patrons_per_title = pairs.groupBy("bib_record_id").count()
    ranked_titles = rank_in_groups(
        patrons_per_title, [], [desc("count"), "bib_record_id"], "popularity"
    )
    fallback_limits = pairs.groupBy("patron_record_id").agg(
        (count("*") + top_n).alias("depth")
    )
    # Every patron joins to the top few ranks; a hash join avoids sorting those skewed keys.
    fallback_ranks = explode_range(fallback_limits, "depth", "popularity")
    fallback_candidates = lookup(
        fallback_ranks, ranked_titles.hint("shuffle_hash"), "popularity"
    )
    candidates = rule_candidates.unionByName(
        fallback_candidates.select(*_PAIR, "popularity"), allowMissingColumns=True
    ).unionByName(pairs.withColumn("is_own", lit(True)), allowMissingColumns=True)

    def select_top_candidates(df: DataFrame) -> DataFrame:
        score = coalesce(F.round(F.sum("confidence"), 9), 1 / F.min("popularity") - 1)
        scored = (
            df.groupBy(*_PAIR)
            .agg(score.alias("score"), count("is_own").alias("own"))
            .filter(col("own") == 0)
        )
        sort_order = [desc("score"), "bib_record_id"]
        rank_col = "recommendation_rank"
        top_candidates = top_n_per_group(
            scored, ["patron_record_id"], sort_order, top_n, rank_col
        )
        return top_candidates.select(
            "patron_record_id", rank_col, "bib_record_id", "score"
        )

    fan_out = max(settings.rules_per_title, top_n)
    return apply_per_group(
        candidates,
        ["patron_record_id"],
        select_top_candidates,
        origin=pairs,
        growth=fan_out,
    )


def count_validation_hits(train_pairs: DataFrame, settings: RuleSettings) -> int:
    """Hold out a validation set from ``train_pairs`` and count its pairs that get recommended.

    Use this to compare settings without touching the final model's test set.
    """
    split = materialize(hold_out_latest(train_pairs), "validation")
    recommendations = recommend_titles(
        split.filter(~col("is_hidden")), settings=settings
    )
    return recommendations.join(split.filter("is_hidden"), _PAIR).count()


def title_recommendations(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Recommend ten more titles to each waiting patron, holding out a test set from training."""
    pairs = split_train_test_pairs(active_holds(SourceTables.of(spark, source), policy))
    return recommend_titles(pairs.filter(~col("is_hidden")))
