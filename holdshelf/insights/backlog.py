"""Backlog metrics for waiting holds by age, branch and title.

The window functions here run over daily aggregates, so partition size is bounded by the date range.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    grouping_id,
    lead,
    lit,
    sequence,
    when,
)

from holdshelf.functions.dates import days_between, timestamp_lit
from holdshelf.functions.rules import first_matching_rule
from holdshelf.operators.grouping import apply_per_group
from holdshelf.operators.ranking import top_n_per_group
from holdshelf.plans.baseline import active_holds, get_waiting_holds
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.tables import Source, SourceTables
from holdshelf.sources.workspace import materialize, release

AGE_BAND_DAYS = (30, 90, 365)
WAIT_PERCENTILES = (50, 90, 99)


def count_age_bands(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """Count baseline holds by age band per home library and material, with subtotals and total."""
    placed_at = col("placed_gmt")
    bands = {
        f"up_to_{days}": placed_at >= timestamp_lit(policy.days_ago(days))
        for days in AGE_BAND_DAYS
    }
    bands |= {
        f"over_{AGE_BAND_DAYS[-1]}": placed_at.isNotNull(),
        "undated": placed_at.isNull(),
    }
    home_libraries = tables.patrons.select(
        col("record_id").alias("patron_record_id"),
        col("home_library_code").alias("patron_home_library_code"),
    )
    level_names = lit(["library_material", "library", "material", "total"])
    return (
        get_waiting_holds(tables)
        .withColumn("band", first_matching_rule(**bands))
        .groupBy("patron_record_id", "bcode2")
        .agg(
            count("*").alias("holds"),
            *[count_if(col("band") == band).alias(band) for band in bands],
        )
        .join(home_libraries, "patron_record_id", "left")
        .cube("patron_home_library_code", "bcode2")
        .agg(
            level_names[grouping_id()].alias("level"),
            count_distinct("patron_record_id").alias("patrons"),
            *[F.sum(name).alias(name) for name in ("holds", *bands)],
        )
        .select(
            "level", "patron_home_library_code", "bcode2", "holds", "patrons", *bands
        )
    )


def summarize_waits(holds: DataFrame, policy: HoldsPolicy) -> DataFrame:
    """Compute exact percentiles of days waited per material and level, using a histogram."""
    group_keys = ("bcode2", "record_type_code")
    as_of = timestamp_lit(policy.as_of)
    histogram = (
        holds.filter(col("placed_gmt") <= as_of)
        .groupBy(*group_keys, days_between(col("placed_gmt"), as_of).alias("days"))
        .count()
        .withColumns(
            {
                "so_far": F.sum("count").over(
                    Window.partitionBy(*group_keys).orderBy("days")
                ),
                "in_all": F.sum("count").over(Window.partitionBy(*group_keys)),
            }
        )
    )
    percentile_reached = {
        p: col("so_far") * 100 >= col("in_all") * p for p in WAIT_PERCENTILES
    }
    return histogram.groupBy(*group_keys).agg(
        F.sum("count").alias("holds"),
        (F.sum(col("days") * col("count")) / F.sum("count")).alias("mean_days"),
        *[
            F.min(when(percentile_reached[p], col("days"))).alias(f"p{p}_days")
            for p in percentile_reached
        ],
        F.max("days").alias("max_days"),
    )


def accumulate_by_day(holds: DataFrame, policy: HoldsPolicy) -> DataFrame:
    """Compute daily holds placed, running total and 7-day moving average per pickup branch.

    Days without holds are zero-filled through the as-of date.
    """
    as_of_date = lit(policy.as_of.date())
    branch_window = Window.partitionBy("pickup_location_code")
    date_window = branch_window.orderBy("placed_date")
    gap_end_date = coalesce(
        date_sub(lead("day").over(branch_window.orderBy("day")), 1), as_of_date
    )
    placed_count = when(col("placed_date") == col("day"), col("count")).otherwise(0)
    return (
        holds.groupBy(
            "pickup_location_code", col("placed_gmt").cast("date").alias("day")
        )
        .count()
        .filter(col("pickup_location_code").isNotNull() & (col("day") <= as_of_date))
        .withColumn("until", gap_end_date)
        .withColumn("placed_date", explode(sequence("day", "until")))
        .withColumn("placed", placed_count)
        .select(
            "pickup_location_code",
            "placed_date",
            "placed",
            F.sum("placed").over(date_window).alias("backlog"),
            (F.sum("placed").over(date_window.rowsBetween(-6, 0)) / 7).alias(
                "mean_7_days"
            ),
        )
    )


def rank_titles_by_branch(holds: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` titles per pickup branch, by patron count, hold count, then id."""
    group_keys = ["pickup_location_code", "bib_record_id"]

    def count_demand(df: DataFrame) -> DataFrame:
        patron_count = count_distinct("patron_record_id").alias("patrons")
        return df.groupBy(group_keys).agg(patron_count, count("*").alias("holds"))

    holds = materialize(
        holds.dropna(subset=group_keys).select(*group_keys, "patron_record_id"),
        "wanted",
    )
    title_demand = materialize(
        apply_per_group(holds, group_keys, count_demand), "branch-titles"
    )
    release(holds)
    branch_totals = title_demand.groupBy("pickup_location_code").agg(
        F.sum("holds").alias("all_holds")
    )
    sort_keys = [desc("patrons"), desc("holds"), "bib_record_id"]
    return (
        top_n_per_group(
            title_demand, ["pickup_location_code"], sort_keys, top_n, "title_rank"
        )
        .join(branch_totals, "pickup_location_code")
        .select(
            "pickup_location_code",
            "title_rank",
            "bib_record_id",
            "patrons",
            "holds",
            (col("holds") / col("all_holds")).alias("share_of_branch"),
        )
    )


def hold_age_cube(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count the waiting holds by age band for every home library and material."""
    return count_age_bands(SourceTables.of(spark, source), policy)


def wait_percentiles(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the exact median and tail wait times per material and hold level."""
    return summarize_waits(get_waiting_holds(SourceTables.of(spark, source)), policy)


def daily_backlog(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Show how each pickup branch's current backlog accumulated by day."""
    return accumulate_by_day(get_waiting_holds(SourceTables.of(spark, source)), policy)


def top_titles_per_branch(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Rank the ten titles with the most active demand at each pickup branch."""
    return rank_titles_by_branch(active_holds(SourceTables.of(spark, source), policy))
