"""Change detection for holds placed, updated or closed between two exports."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, lit, struct, when

from holdshelf.functions.rules import first_matching_rule
from holdshelf.jobs.snapshots import SnapshotStore
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.tables import Source, SourceTables

OUTCOMES = ("filled", "cancelled", "expired")
UNKNOWN = "unknown"
_DEFAULT_EXPORT_INTERVAL = timedelta(weeks=4)


@dataclass(frozen=True)
class Period:
    """Inclusive date range from the earlier export to the later export."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"The later export ({self.end}) is before the earlier ({self.start})"
            )

    @classmethod
    def after(cls, policy: HoldsPolicy, later_day: date | None) -> Self:
        """Return the period from the as-of date to ``later_day`` (default: four weeks later)."""
        return cls(
            policy.as_of.date(),
            later_day or policy.as_of.date() + _DEFAULT_EXPORT_INTERVAL,
        )


def find_changed_holds(earlier_df: DataFrame, later_df: DataFrame) -> DataFrame:
    """Return each changed ``id`` with ``before`` and ``after`` structs, null for a missing row.

    All columns common to both exports are compared using exact, null-safe equality.
    """
    common_cols = [name for name in earlier_df.columns if name in later_df.columns]
    # Flat columns shuffle less data than a struct that duplicates the id.
    flat_dfs, row_structs = [], []
    for side, export_df in (("before", earlier_df), ("after", later_df)):
        aliases = {
            name: "id" if name == "id" else f"{side}_{i}"
            for i, name in enumerate(common_cols)
        }
        columns = [col(f"`{name}`").alias(aliases[name]) for name in common_cols]
        flat_dfs.append(export_df.select(lit(True).alias(f"has_{side}"), *columns))
        row_struct = struct(*[col(aliases[name]).alias(name) for name in common_cols])
        row_structs.append(when(col(f"has_{side}"), row_struct).alias(side))
    joined = flat_dfs[0].join(flat_dfs[1], "id", "full").select("id", *row_structs)
    return joined.filter(~col("before").eqNullSafe(col("after")))


def _get_latest_closures(closures: DataFrame, period: Period) -> DataFrame:
    """Return the latest closure with a known outcome in the period for each hold (``id``)."""
    is_in_period = col("closed_date_gmt").cast("date").between(period.start, period.end)
    valid_closures = closures.filter(col("outcome_code").isin(*OUTCOMES) & is_in_period)
    latest = F.max(struct("closed_date_gmt", "id", "outcome_code"))
    return valid_closures.groupBy("hold_id").agg(latest).toDF("id", "closure")


def _outcome_columns(is_closed: Column) -> list[Column]:
    return [
        when(is_closed, coalesce("closure.outcome_code", lit(UNKNOWN))).alias(
            "outcome"
        ),
        when(is_closed, col("closure.closed_date_gmt").cast("date")).alias(
            "closed_date"
        ),
    ]


def compare_exports(
    earlier_df: DataFrame, later_df: DataFrame, closures: DataFrame, period: Period
) -> DataFrame:
    """Return one row per ``placed``, ``changed`` or ``gone`` hold, with its outcome if ``gone``.

    The closure log contains duplicate and conflicting entries, so the latest one is used. If
    there is no entry, the outcome is ``unknown``.
    """
    changes = find_changed_holds(earlier_df, later_df)
    before, after = col("before"), col("after")
    changed_cols = [
        when(~before[name].eqNullSafe(after[name]), name)
        for name in changes.schema["before"].dataType.names
    ]
    change_type = first_matching_rule(
        placed=isnull(before), gone=isnull(after), changed=lit(True)
    )
    classified = changes.select(
        "id",
        change_type.alias("change"),
        when(change_type == "changed", concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
        coalesce(after, before)["record_id"].alias("record_id"),
        coalesce(after, before)["patron_record_id"].alias("patron_record_id"),
    )
    joined = classified.join(_get_latest_closures(closures, period), "id", "left")
    return joined.select(
        *classified.columns, *_outcome_columns(col("change") == "gone")
    )


def with_outcomes(holds: DataFrame, tables: SourceTables, period: Period) -> DataFrame:
    """Add ``outcome`` and ``closed_date`` to holds from the earlier export, null if still waiting.

    Only the id column is read from the later export.
    """
    waiting_ids = tables.later_holds.select("id", lit(True).alias("still_waits"))
    closures = _get_latest_closures(tables.closures, period)
    joined = holds.join(waiting_ids, "id", "left").join(closures, "id", "left")
    return joined.select(*holds.columns, *_outcome_columns(isnull("still_waits")))


def snapshot_changes(
    spark: SparkSession,
    source: Source,
    policy: HoldsPolicy = DEFAULT_POLICY,
    later_day: date | None = None,
    snapshots: str | None = None,
) -> DataFrame:
    """List the holds placed, changed or removed between the as-of date and a later export.

    Compares the source's ``hold_request`` and ``hold_request_later`` tables or, if ``snapshots``
    is set, the snapshots for the two dates in that store.
    """
    tables = SourceTables.of(spark, source)
    period = Period.after(policy, later_day)
    if snapshots:
        exports = map(
            SnapshotStore(spark, snapshots).read_complete, (period.start, period.end)
        )
    else:
        exports = tables.holds, tables.later_holds
    return compare_exports(*exports, tables.closures, period)
