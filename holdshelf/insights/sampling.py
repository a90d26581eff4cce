"""Stratified sampling of unfilled holds for staff to audit at the shelf."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from holdshelf.functions.arithmetic import ceil_div
from holdshelf.operators.ranking import rank_in_groups
from holdshelf.plans.reports import unfilled_holds
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.tables import Source


def sample_by_library(
    unfilled: DataFrame, one_in_n: int = 20, seed: int = 0
) -> DataFrame:
    """Sample exactly ``1 / one_in_n`` of each home library's holds, rounded up.

    Each row includes its sampling ``weight``. Rows are ranked by a hash of the seed and id, so
    the sample is deterministic regardless of row order or retries.
    """
    stratum_key = "patron_home_library_code"
    holds = unfilled.select("id", stratum_key, "days_waiting")
    sort_keys = [xxhash64(lit(seed), "id"), "id"]
    sample_size = ceil_div(col("stratum_size"), one_in_n)
    return (
        rank_in_groups(holds, [stratum_key], sort_keys, "draw", "stratum_size")
        .filter(col("draw") <= sample_size)
        .select(
            *holds.columns,
            "stratum_size",
            (col("stratum_size") / sample_size).alias("weight")
        )
    )


def unfilled_holds_audit_sample(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Draw a reproducible 5% sample of each home library's unfilled holds."""
    return sample_by_library(unfilled_holds(spark, source, policy))
