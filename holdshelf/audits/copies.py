"""Audits of copies excluded from supply and the reasons for their exclusion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from holdshelf.functions.arithmetic import coalesce_zero
from holdshelf.functions.rules import (
    days_since_update,
    first_matching_rule,
    is_active_copy,
    is_false,
    is_in_transit,
    is_true,
)
from holdshelf.operators.joins import lookup
from holdshelf.plans.counts import count_title_holds
from holdshelf.plans.records import (
    deduplicate_links,
    get_parent_titles,
    get_title_details,
)
from holdshelf.plans.supply import get_known_copies
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.schemas import COPY
from holdshelf.sources.tables import Source, SourceTables


def find_stale_transits(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """Return unsuppressed copies whose time in transit has reached the limit or is unknown."""
    stale = (
        get_known_copies(tables)
        .filter(is_false("is_suppressed") & is_in_transit(policy))
        .select(
            "item_record_id",
            "location_code",
            days_since_update(policy).alias("age_days"),
        )
        .filter(~is_true(col("age_days") < policy.transit_grace_days))
    )
    titles = get_parent_titles(tables, COPY)
    with_titles = stale.join(
        titles.toDF("item_record_id", "bib_record_id"), "item_record_id", "left"
    )
    with_hold_counts = lookup(
        with_titles, count_title_holds(tables), "bib_record_id", "left"
    )
    return with_hold_counts.withColumn("waiting_holds", coalesce_zero("waiting_holds"))


def count_copy_states(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """Count distinct (title, copy) pairs per material type, broken down by copy state."""
    state_conditions = {
        "suppressed": ~is_false("is_suppressed"),
        "active": is_active_copy(policy),
        "stale_transit": is_in_transit(policy),
        "other_status": lit(True),
    }
    copies = get_known_copies(tables).withColumn(
        "state", first_matching_rule(**state_conditions)
    )
    title_copy_links = deduplicate_links(
        tables.title_copies, "bib_record_id", "item_record_id"
    )
    return (
        lookup(title_copy_links, copies, "item_record_id", "left")
        .groupBy("bib_record_id")
        .agg(
            count("*").alias("copies"),
            count_if(col("state").isNull()).alias("no_record"),
            *[
                count_if(col("state") == state).alias(state)
                for state in state_conditions
            ],
        )
        .join(get_title_details(tables), "bib_record_id")
        .groupBy("bcode2")
        .agg(
            *[
                F.sum(column).alias(column)
                for column in ("copies", "no_record", *state_conditions)
            ]
        )
    )


def stale_in_transit_copies(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """List copies in transit too long to count as supply, with their title's waiting hold count."""
    return find_stale_transits(SourceTables.of(spark, source), policy)


def copy_status_by_material(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count copies per material type, broken down by active status or exclusion reason."""
    return count_copy_states(SourceTables.of(spark, source), policy)
