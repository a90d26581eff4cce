"""The baseline set of holds that feeds every staff report.

A hold is in the baseline if it is local, not frozen, on a title or volume, and not for an
uncatalogued title. The all-levels baseline also includes holds on any other record.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from holdshelf.functions.rules import is_active_patron, is_local_unfrozen
from holdshelf.operators.joins import lookup
from holdshelf.plans.records import (
    ALL_LEVELS,
    MAIN_LEVELS,
    Levels,
    get_baseline_records,
    drop_uncatalogued,
    resolve_records,
)
from holdshelf.policy import HoldsPolicy
from holdshelf.sources.schemas import SCHEMAS
from holdshelf.sources.tables import Source, SourceTables
from holdshelf.sources.workspace import materialize_with_metrics, stage

_RECORD_COLUMNS = ("record_type_code", "record_num", "bib_record_id")


def active_patrons(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """Return the ``patron_record_id`` of active patrons, whose holds count as demand."""
    active_patrons = tables.patrons.filter(is_active_patron(col("ptype_code"), policy))
    return active_patrons.select(col("record_id").alias("patron_record_id"))


def of_active_patrons(
    holds: DataFrame, tables: SourceTables, policy: HoldsPolicy
) -> DataFrame:
    """Filter ``holds`` to those placed by active patrons."""
    return lookup(
        holds, active_patrons(tables, policy), "patron_record_id", "left_semi", "id"
    )


def get_holds_for_records(records: DataFrame, holds: DataFrame) -> DataFrame:
    """Return the local, unfrozen ``holds`` on ``records``, joined with the record columns."""
    holds = holds.select(*SCHEMAS["hold_request"].names).filter(is_local_unfrozen())
    return lookup(holds, records, "record_id", row_id="id")


def get_active_holds_for_records(
    records: DataFrame, tables: SourceTables, policy: HoldsPolicy
) -> DataFrame:
    """Return the holds on ``records`` that count as demand, ignoring delay, expiry and blocks."""
    return get_holds_for_records(
        records, of_active_patrons(tables.holds, tables, policy)
    )


def get_waiting_holds(tables: SourceTables) -> DataFrame:
    """Return baseline holds with their title and ``bcode2``, avoiding the cost of a patron join."""
    return get_holds_for_records(get_baseline_records(tables), tables.holds)


def active_holds(
    tables: SourceTables, policy: HoldsPolicy, levels: Sequence[str] = MAIN_LEVELS
) -> DataFrame:
    """Return the waiting holds at the given levels that count as demand."""
    return get_active_holds_for_records(
        get_baseline_records(tables, levels), tables, policy
    )


def filter_qualifying_holds(
    holds: DataFrame, records: DataFrame, keep_unknown: bool = False
) -> DataFrame:
    """Join batch or streaming ``holds`` to resolved ``records`` and apply the baseline filters."""
    join_type = "left" if keep_unknown else "inner"
    resolved = lookup(
        holds.filter(is_local_unfrozen()),
        records.drop("bcode2"),
        "record_id",
        join_type,
    )
    return drop_uncatalogued(resolved)


def with_patron_data(qualifying_holds: DataFrame, patrons: DataFrame) -> DataFrame:
    """Left-join patron data, keeping all hold columns and any holds with no matching patron."""
    aliases = {name: f"patron_{name}" for name in SCHEMAS["patron_record"].names}
    patrons = patrons.select(*aliases).withColumnsRenamed(aliases)
    joined = lookup(qualifying_holds, patrons, "patron_record_id", "left")
    leading_cols = [
        f"`{name}`" for name in joined.columns if name not in _RECORD_COLUMNS
    ]
    return joined.select(*leading_cols, *_RECORD_COLUMNS)


def build_baseline(
    tables: SourceTables, levels: Levels = MAIN_LEVELS, records: DataFrame | None = None
) -> DataFrame:
    """Return one row per baseline hold, enriched with patron data, record type and title.

    Pass ``records`` to reuse resolved records that are already materialized for these levels.
    """
    records = resolve_records(tables, levels) if records is None else records
    holds = filter_qualifying_holds(
        tables.holds, records, keep_unknown=levels is ALL_LEVELS
    )
    return with_patron_data(holds, tables.patrons)


def preview_baseline(tables: SourceTables, rows: int) -> DataFrame:
    """Return the first ``rows`` holds of the all-levels baseline, ordered by id.

    The limit is applied to a narrow projection of ids; full hold and patron rows are fetched only
    for the selected holds.
    """
    records = resolve_records(tables, ALL_LEVELS)
    preview_keys, max_id = materialize_with_metrics(
        filter_qualifying_holds(tables.holds, records, keep_unknown=True)
        .select("id", "patron_record_id", *_RECORD_COLUMNS)
        .orderBy("id")
        .limit(rows),
        "first-holds",
        F.max("id"),
    )
    holds = lookup(
        tables.holds.filter(col("id") <= max_id),
        preview_keys.drop("patron_record_id"),
        "id",
    )
    patron_ids = preview_keys.select(col("patron_record_id").alias("record_id"))
    patrons = tables.patrons.join(patron_ids, "record_id", "left_semi")
    return with_patron_data(holds, patrons).orderBy("id").limit(rows)


def baseline_holds(spark: SparkSession, source: Source) -> DataFrame:
    """Build the baseline of title and volume holds and stage it as a session table."""
    return stage(build_baseline(SourceTables.of(spark, source)), "baseline_holds")


def baseline_holds_all_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Build the baseline of holds on any record and stage it as a session table."""
    baseline = build_baseline(SourceTables.of(spark, source), ALL_LEVELS)
    return stage(baseline, "baseline_holds_all_levels")


def preview_holds(spark: SparkSession, source: Source, rows: int = 100) -> DataFrame:
    """Preview the all-levels baseline holds with the lowest ids, as a spot check."""
    return preview_baseline(SourceTables.of(spark, source), rows)
