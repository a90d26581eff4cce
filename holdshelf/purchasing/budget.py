"""Compute the copies each record needs and allocate a limited purchase budget."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, sequence

from holdshelf.functions.arithmetic import ceil_div, fraction_sort_keys, to_wide_decimal
from holdshelf.functions.rules import holds_per_copy, ratio_threshold, total_copies
from holdshelf.operators.ranking import rank_in_groups
from holdshelf.plans.counts import build_counts
from holdshelf.plans.reports import get_reported_titles
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.tables import Source, SourceTables
from holdshelf.sources.workspace import materialize_with_metrics

_LEVELS_PER_PASS = 128


def count_needed_copies(counts: DataFrame, policy: HoldsPolicy) -> DataFrame:
    """Return records with a shortage and the minimum extra copies to meet their threshold."""
    required_copies = ceil_div(col("count_active_holds"), ratio_threshold(policy))
    return (
        counts.filter(col("count_active_holds") > 0)
        .select(
            "record_id",
            "bib_record_id",
            "record_type_code",
            "count_active_holds",
            total_copies().alias("total_count_copies"),
            ratio_threshold(policy).alias("threshold"),
            (required_copies - total_copies()).alias("copies_to_buy"),
        )
        .filter(col("copies_to_buy") > 0)
    )


def _copies_to_reach(steps: Column, step_size: Fraction) -> Column:
    """Return the extra copies a title needs for coverage of at least ``steps * step_size``."""
    required_copies = ceil_div(
        to_wide_decimal(steps) * step_size.numerator * col("count_active_holds"),
        to_wide_decimal(col("threshold")) * step_size.denominator,
    )
    return greatest(required_copies - col("total_count_copies"), lit(0))


def allocate_budget(shortages: DataFrame, budget: int | None = None) -> DataFrame:
    """Allocate ``budget`` copies greedily, each to the title currently furthest over its threshold.

    ``shortages`` is the output of :func:`count_needed_copies` for the reported titles. The budget
    defaults to half of the total copies needed.

    A title's coverage is ``threshold * copies / holds``. Allocating one copy at a time raises all
    titles to a common coverage (water-filling), so this searches for that level directly, with one
    aggregation per pass. Once the next level costs at most one copy per title, the remaining budget
    goes to the titles with the lowest coverage, compared as exact fractions with ties broken by ID.
    """
    target_copies = col("total_count_copies") + col("copies_to_buy")
    shortages, total_needed, max_target_copies = materialize_with_metrics(
        shortages, "needs", F.sum("copies_to_buy"), F.max(target_copies)
    )
    budget = (total_needed or 0) // 2 if budget is None else budget
    if budget < 0:
        raise ValueError(f"The budget cannot be negative: {budget}")

    # Invariant: coverage steps * step_size costs `spent` and fits the budget; the next does not.
    steps = 0
    step_size = Fraction(1 if budget < (total_needed or 0) else budget + 2)
    spent = 0
    while step_size * (max_target_copies or 0) > 1:
        steps = steps * _LEVELS_PER_PASS
        step_size = step_size / _LEVELS_PER_PASS
        candidate_steps = sequence(lit(steps), lit(steps + _LEVELS_PER_PASS - 1))
        steps, spent = (
            shortages.withColumn("steps", explode(candidate_steps))
            .groupBy("steps")
            .agg(F.sum(_copies_to_reach(col("steps"), step_size)).alias("cost"))
            .filter(col("cost") <= budget)
            .agg(F.max("steps"), F.max("cost"))
            .first()
        )

    allocated = shortages.withColumn(
        "granted", _copies_to_reach(lit(steps), step_size)
    ).withColumn(
        "is_next", _copies_to_reach(lit(steps + 1), step_size) > col("granted")
    )
    holds = col("count_active_holds")
    copies = col("total_count_copies")
    coverage_keys = fraction_sort_keys(
        col("threshold") * (copies + col("granted")), holds
    )
    ranked = rank_in_groups(
        allocated, ["is_next"], [*coverage_keys, "bib_record_id"], "turn"
    )
    added = col("granted") + (col("is_next") & (col("turn") <= budget - spent)).cast(
        "long"
    )
    return ranked.select(
        "bib_record_id",
        added.alias("copies_added"),
        holds_per_copy(holds, copies + added).alias("ratio_after"),
        (added < col("copies_to_buy")).alias("still_reported"),
    )


def copies_to_buy(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the minimum copies to order to bring each record with holds within its threshold."""
    counts = build_counts(SourceTables.of(spark, source), policy)
    return count_needed_copies(counts, policy)


def allocate_purchase_budget(
    spark: SparkSession,
    source: Source,
    policy: HoldsPolicy = DEFAULT_POLICY,
    budget: int | None = None,
) -> DataFrame:
    """Allocate a limited number of new copies across the titles in the ratio report."""
    reported_titles = get_reported_titles(SourceTables.of(spark, source), policy)
    return allocate_budget(count_needed_copies(reported_titles, policy), budget)
