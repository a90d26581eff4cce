"""Hold usage metrics per patron."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct

from holdshelf.functions.rules import is_unfilled
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.tables import Source, SourceTables


def parked_hold_conditions(policy: HoldsPolicy) -> dict[str, Column]:
    """Return the condition for each category of parked hold: frozen, delayed and old."""
    return {
        "frozen": col("is_frozen"),
        "delayed": col("delay_days") > 0,
        "old": is_unfilled(policy),
    }


def profile_patrons(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """Return total and parked hold counts and the usual pickup branch per patron with holds."""
    holds = tables.holds.filter(col("patron_record_id").isNotNull())
    conditions = {
        f"{name}_holds": condition
        for name, condition in parked_hold_conditions(policy).items()
    }
    counts = holds.groupBy("patron_record_id").agg(
        count("*").alias("holds"),
        count_distinct("record_id").alias("records"),
        *[count_if(condition).alias(name) for name, condition in conditions.items()],
    )
    most_frequent_pickup = F.min(struct(-col("count"), "pickup_location_code"))[
        "pickup_location_code"
    ]
    usual_pickups = (
        holds.filter(col("pickup_location_code").isNotNull())
        .groupBy("patron_record_id", "pickup_location_code")
        .count()
        .groupBy("patron_record_id")
        .agg(most_frequent_pickup.alias("usual_pickup_code"))
    )
    patron_types = tables.patrons.select(
        col("record_id").alias("patron_record_id"), "ptype_code"
    )
    return (
        counts.join(usual_pickups, "patron_record_id", "left")
        .join(patron_types, "patron_record_id", "left")
        .select(
            "patron_record_id",
            "ptype_code",
            "holds",
            "records",
            *conditions,
            "usual_pickup_code",
        )
    )


def patron_hold_summary(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Profile each patron's outstanding holds to identify heavy users and parked holds."""
    return profile_patrons(SourceTables.of(spark, source), policy)
