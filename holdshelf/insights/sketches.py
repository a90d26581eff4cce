"""Approximate aggregations for very large backlogs. Only fixed-size sketches are shuffled."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    trunc,
    when,
)

from holdshelf.functions.dates import timestamp_lit, seconds_between
from holdshelf.insights.backlog import WAIT_PERCENTILES
from holdshelf.operators.ranking import rank_in_groups
from holdshelf.plans.baseline import build_baseline
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.tables import Source, SourceTables
from holdshelf.sources.versioned import VersionedFolder
from holdshelf.sources.workspace import new_temp_path

# 2**13 entries give HyperLogLog and theta sketches a standard error of about 1.1%.
_SKETCH_BITS = 13

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000

_MERGE_SALT_BUCKETS = 256


def _merge_salt() -> Column:
    """Return a salt key for merging large sketches in two stages, so no task merges them all."""
    return (spark_partition_id() % _MERGE_SALT_BUCKETS).alias("lane")


def summarize_patrons(holds: DataFrame) -> DataFrame:
    """Count ``holds`` and build a HyperLogLog sketch of ``patrons`` per pickup branch and month."""
    month = trunc(col("placed_gmt").cast("date"), "month").alias("placed_month")
    return (
        holds.dropna(subset=["patron_record_id", "pickup_location_code", "placed_gmt"])
        .groupBy("pickup_location_code", month)
        .agg(
            count("*").alias("holds"),
            hll_sketch_agg("patron_record_id", _SKETCH_BITS).alias("patrons"),
        )
    )


def roll_up_patrons(summaries: DataFrame) -> DataFrame:
    """Estimate distinct patrons per branch and month, per branch and overall from the sketches."""
    level = when(grouping("pickup_location_code") == 1, "total")
    level = level.when(grouping("placed_month") == 1, "branch").otherwise(
        "branch_month"
    )
    return (
        summaries.rollup("pickup_location_code", "placed_month")
        .agg(
            level.alias("level"),
            F.sum("holds").alias("holds"),
            hll_sketch_estimate(hll_union_agg("patrons")).alias("approx_patrons"),
        )
        .select(
            "level", "pickup_location_code", "placed_month", "holds", "approx_patrons"
        )
    )


def estimate_wait_quantiles(baseline: DataFrame, policy: HoldsPolicy) -> DataFrame:
    """Estimate the median and tail wait times in seconds per home library."""
    as_of = timestamp_lit(policy.as_of)
    probabilities = [percentile / 100 for percentile in WAIT_PERCENTILES]
    wait_seconds = seconds_between(col("placed_gmt"), as_of)
    quantiles = percentile_approx(wait_seconds, probabilities, _QUANTILE_ACCURACY)
    return (
        baseline.filter(col("placed_gmt") <= as_of)
        .groupBy("patron_home_library_code")
        .agg(
            count("*").alias("holds"),
            *[
                quantiles[i].alias(f"p{p}_seconds")
                for i, p in enumerate(WAIT_PERCENTILES)
            ],
        )
    )


def estimate_most_held(holds: DataFrame, one_in_n: int = 5000) -> DataFrame:
    """Find records with more than ``1 / one_in_n`` of all holds, using a frequent-items sketch.

    The sketch never undercounts, and overcounts by less than half of that threshold. So no heavy
    hitter is missed, and no record below half of the threshold is returned.
    """
    max_items_tracked = lit(8 * one_in_n)
    top_k = lit(2 * one_in_n)
    merged = (
        holds.filter(col("record_id").isNotNull())
        .groupBy(_merge_salt())
        .agg(
            count("*").alias("holds"),
            call_function(
                "approx_top_k_accumulate", "record_id", max_items_tracked
            ).alias("sketch"),
        )
        # Without a grouping key, Spark would try to combine zero sketches on empty input.
        .groupBy(lit("all"))
        .agg(
            F.sum("holds").alias("total_holds"),
            call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
                "sketch"
            ),
        )
    )
    estimates = call_function("approx_top_k_estimate", "sketch", top_k)
    return (
        merged.select(inline(estimates), "total_holds")
        .toDF("record_id", "approx_holds", "total_holds")
        .filter(col("approx_holds") * one_in_n > col("total_holds"))
    )


def estimate_branch_overlap(holds: DataFrame) -> DataFrame:
    """Estimate the union size and Jaccard index of held records for each pair of pickup branches.

    The holds are reduced to one theta sketch per branch, and only those sketches are compared.
    """
    sketches = (
        holds.dropna(subset=["record_id", "pickup_location_code"])
        .groupBy(col("pickup_location_code").alias("branch"), _merge_salt())
        .agg(theta_sketch_agg("record_id", _SKETCH_BITS).alias("sketch"))
        .groupBy("branch")
        .agg(theta_union_agg("sketch", _SKETCH_BITS).alias("sketch"))
    )
    ranked = rank_in_groups(sketches, [], ["branch"], "number")
    preceding_ranks = explode(sequence(lit(1), col("number") - 1))
    pairs = ranked.filter(col("number") > 1).select("branch", "sketch", preceding_ranks)
    union_size = theta_sketch_estimate(theta_union("a", "b", _SKETCH_BITS + 1))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return (
        pairs.toDF("branch_b", "b", "number")
        .join(ranked.toDF("branch_a", "a", "number"), "number")
        .select(
            "branch_a",
            "branch_b",
            union_size.alias("approx_records_in_either"),
            least(intersection_size / union_size, lit(1.0)).alias("approx_overlap"),
        )
    )


def approx_waiting_patrons(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write a sketch per pickup branch and month, and estimate distinct patrons from them."""
    output_folder = VersionedFolder(
        spark, target or new_temp_path(spark, "waiting-patrons")
    )
    with output_folder.replacement() as staged:
        staged.store(
            summarize_patrons(SourceTables.of(spark, source).holds), "summaries"
        )
    return roll_up_patrons(output_folder.current().read("summaries"))


def approx_wait_quantiles(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate the median and tail wait times per home library."""
    return estimate_wait_quantiles(
        build_baseline(SourceTables.of(spark, source)), policy
    )


def approx_most_held_records(spark: SparkSession, source: Source) -> DataFrame:
    """Find the records with the largest shares of all holds, with approximate counts."""
    return estimate_most_held(SourceTables.of(spark, source).holds)


def approx_branch_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate pairwise demand overlap between branches to identify which should share stock."""
    return estimate_branch_overlap(SourceTables.of(spark, source).holds)
