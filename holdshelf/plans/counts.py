"""Demand and supply counts per held title or volume.

Holds, copies and orders are each aggregated to one row per record before they are joined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from holdshelf.functions.rules import (
    has_record_type,
    is_active_patron,
    is_local_unfrozen,
    is_reportable_material,
)
from holdshelf.operators.joins import lookup
from holdshelf.plans.baseline import active_patrons
from holdshelf.plans.records import MAIN_LEVELS, get_baseline_records, get_title_details
from holdshelf.plans.supply import with_active_copies, with_ordered_copies
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.schemas import TITLE, VOLUME
from holdshelf.sources.tables import Source, SourceTables
from holdshelf.sources.workspace import stage

COUNT_COLUMNS = (
    "bib_record_id",
    "record_id",
    "record_type_code",
    "bcode2",
    "count_active_holds",
    "count_active_copies",
    "count_copies_on_order",
)


def flag_active(
    holds: DataFrame, tables: SourceTables, policy: HoldsPolicy
) -> DataFrame:
    """Add ``is_active``: true if the hold belongs to an active patron, otherwise null."""
    patrons = active_patrons(tables, policy).withColumn("is_active", lit(True))
    return lookup(holds, patrons, "patron_record_id", "left", "id")


def count_demand(
    tables: SourceTables, policy: HoldsPolicy, levels: Sequence[str] = MAIN_LEVELS
) -> DataFrame:
    """Compute ``count_holds`` and ``count_active_holds`` for each record with a baseline hold.

    Holds are aggregated before the record join, so individual holds are never shuffled by record.
    """
    hold_counts = (
        flag_active(tables.holds.filter(is_local_unfrozen()), tables, policy)
        .groupBy("record_id")
        .agg(
            count("*").alias("count_holds"),
            count("is_active").alias("count_active_holds"),
        )
    )
    return hold_counts.join(get_baseline_records(tables, levels), "record_id")


def count_baseline_demand(
    baseline: DataFrame,
    tables: SourceTables,
    policy: HoldsPolicy,
    weight: Column | int = 1,
) -> DataFrame:
    """Compute the same counts as :func:`count_demand` from a materialized baseline.

    Each hold contributes ``weight`` to the counts.
    """
    is_active = is_active_patron(col("patron_ptype_code"), policy)
    hold_counts = baseline.groupBy(
        "record_id", "record_type_code", "bib_record_id"
    ).agg(
        F.sum(lit(weight)).alias("count_holds"),
        F.sum(when(is_active, weight).otherwise(0)).alias("count_active_holds"),
    )
    material_types = get_title_details(tables).drop("is_catalogued")
    return lookup(hold_counts, material_types, "bib_record_id", "left")


def count_title_holds(tables: SourceTables) -> DataFrame:
    """Count baseline title and volume holds per ``bib_record_id`` as ``waiting_holds``."""
    hold_counts = tables.holds.filter(is_local_unfrozen()).groupBy("record_id").count()
    return (
        hold_counts.join(get_baseline_records(tables), "record_id")
        .groupBy("bib_record_id")
        .agg(F.sum("count").alias("waiting_holds"))
    )


def with_supply(
    demand: DataFrame,
    tables: SourceTables,
    policy: HoldsPolicy,
    levels: Sequence[str] = MAIN_LEVELS,
) -> DataFrame:
    """Filter to records eligible for the ratio reports and add active and ordered copy counts.

    Orders are tracked per title, so each volume gets its title's full count.
    ``count_copies_on_order`` is null if there are no orders.
    """
    reportable = demand.filter(
        has_record_type(*levels) & is_reportable_material(policy)
    )
    demand_with_copies = with_active_copies(reportable, tables, policy, levels)
    return with_ordered_copies(demand_with_copies, tables, policy, levels)


def build_counts(
    tables: SourceTables,
    policy: HoldsPolicy,
    levels: Sequence[str] = MAIN_LEVELS,
    baseline: DataFrame | None = None,
) -> DataFrame:
    """Count active holds, active copies and copies on order per held record at the given levels.

    A title's hold count excludes holds on its volumes, while its copy count includes their
    copies. Pass a materialized ``baseline`` to count holds from it instead of the source table.
    """
    if baseline is None:
        demand = count_demand(tables, policy, levels)
    else:
        demand = count_baseline_demand(baseline, tables, policy)
    return with_supply(demand, tables, policy, levels).select(*COUNT_COLUMNS)


def active_hold_counts(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count total and active baseline holds per held title or volume."""
    return count_demand(SourceTables.of(spark, source), policy).select(
        "record_id",
        "record_type_code",
        "bib_record_id",
        "count_holds",
        "count_active_holds",
    )


def volume_hold_counts(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count holds, copies and orders per held volume and stage the result as a session table."""
    counts = build_counts(SourceTables.of(spark, source), policy, [VOLUME])
    return stage(counts, "volume_hold_counts")


def bib_hold_counts(
    spark: SparkSession, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count holds, copies and orders per held title and stage the result as a session table."""
    counts = build_counts(SourceTables.of(spark, source), policy, [TITLE])
    return stage(counts, "bib_hold_counts")
