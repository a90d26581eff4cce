"""Incremental refresh of the stored baseline and counts from changed holds."""

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, struct

from holdshelf.functions.rules import has_record_type, is_over_threshold, is_true
from holdshelf.outcomes.changes import find_changed_holds
from holdshelf.plans.baseline import build_baseline
from holdshelf.plans.counts import COUNT_COLUMNS, count_baseline_demand, with_supply
from holdshelf.plans.records import MAIN_LEVELS, drop_uncatalogued, resolve_records
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.schemas import TITLE, VOLUME
from holdshelf.sources.tables import Source, SourceTables
from holdshelf.sources.workspace import (
    materialize,
    materialize_with_metrics,
    new_temp_path,
    release,
)
from holdshelf.streaming.keyed_table import KeyedTable

_RECORD_COLUMNS = ["record_id", "record_type_code", "bib_record_id", "bcode2"]
_COUNT_INPUT_COLUMNS = (
    "id",
    "record_id",
    "bib_record_id",
    "record_type_code",
    "patron_ptype_code",
)
_HOLD_COUNT_COLUMNS = ("count_holds", "count_active_holds")
_COUNTS_SCHEMA = (
    "bib_record_id bigint, record_id bigint, record_type_code string, bcode2 string,"
    " count_holds bigint, count_active_holds bigint, count_active_copies bigint,"
    " count_copies_on_order bigint"
)


class IncrementalTables:
    """A baseline table and its title and volume counts, updated in incremental batches.

    A batch writes only the rows that it changes and is complete once its last table is committed.
    An interrupted batch is rerun from the state of the previous batch.
    """

    def __init__(
        self, spark: SparkSession, path: str, tables: SourceTables, policy: HoldsPolicy
    ):
        self._tables, self._policy = tables, policy
        baseline_schema = build_baseline(tables).schema
        self._baseline = KeyedTable(
            spark, f"{path}/baseline_holds", baseline_schema, ["id"]
        )
        self._counts = {
            level: KeyedTable(spark, f"{path}/{name}", _COUNTS_SCHEMA, ["record_id"])
            for level, name in (
                (VOLUME, "volume_hold_counts"),
                (TITLE, "bib_hold_counts"),
            )
        }

    def deliveries(self) -> int:
        """Return the number of completed batches."""
        return self._counts[TITLE].next_batch()

    def baseline(self) -> DataFrame:
        """Return the baseline as of the last completed batch."""
        return self._baseline.read_before(self.deliveries())

    def counts(self, *levels: str) -> DataFrame:
        """Return counts for titles, volumes or both (default) as of the last completed batch."""
        return self._stored_counts(levels or MAIN_LEVELS).select(*COUNT_COLUMNS)

    def _stored_counts(
        self, levels: Sequence[str], lookup_keys: DataFrame | None = None
    ) -> DataFrame:
        level_counts = [
            self._counts[level].read_before(self.deliveries(), lookup_keys)
            for level in levels
        ]
        return reduce(DataFrame.unionByName, level_counts)

    @cached_property
    def _records(self) -> DataFrame:
        return materialize(resolve_records(self._tables), "records")

    @cached_property
    def _supply(self) -> DataFrame:
        """Copy and order counts per record, shared by all batches because only holds change."""
        records = drop_uncatalogued(self._records).select(_RECORD_COLUMNS).distinct()
        return materialize(with_supply(records, self._tables, self._policy), "supply")

    def _moves(self, old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
        """Compute hold count deltas per record, omitting records with no net change."""
        added = new_rows.select(*_COUNT_INPUT_COLUMNS, lit(1).alias("sign"))
        signed_rows = added.unionByName(old_rows.withColumn("sign", lit(-1)))
        deltas = count_baseline_demand(
            signed_rows, self._tables, self._policy, col("sign")
        )
        return deltas.filter(
            (col("count_holds") != 0) | (col("count_active_holds") != 0)
        )

    def deliver(self, changes: DataFrame) -> None:
        """Apply a batch of ``changes``: each hold's ``id`` and ``after`` row (null for a delete).

        Counts are adjusted by the delta between the new and stored baseline rows. The delta is
        zero for changes that were already applied, so this operation is idempotent.
        """
        batch_id = self.deliveries()
        holds = changes.filter(isnotnull("after")).select("after.*")
        new_rows = build_baseline(
            self._tables.replacing(hold_request=holds), records=self._records
        )
        old_rows = materialize(
            self._baseline.read_before(batch_id, changes).select(*_COUNT_INPUT_COLUMNS),
            "old-rows",
        )
        new_rows = self._baseline.replace(old_rows, new_rows, batch_id)

        deltas = materialize(self._moves(old_rows, new_rows), "moves")
        demand = (
            deltas.unionByName(
                self._stored_counts(MAIN_LEVELS, deltas).select(deltas.columns)
            )
            .groupBy(_RECORD_COLUMNS)
            .agg(*[F.sum(name).alias(name) for name in _HOLD_COUNT_COLUMNS])
        )
        counts, *row_counts = materialize_with_metrics(
            demand.join(self._supply, _RECORD_COLUMNS),
            "counts",
            *[count_if(has_record_type(level)) for level in self._counts],
        )
        has_no_holds = col("count_holds") == 0
        for (level, table), row_count in zip(
            self._counts.items(), row_counts, strict=True
        ):
            table.update(
                counts.filter(has_record_type(level)),
                batch_id,
                removed=has_no_holds,
                size=row_count,
            )
        release(old_rows, deltas, counts)


def compare_counts(
    before: DataFrame, after: DataFrame, policy: HoldsPolicy
) -> DataFrame:
    """Compare each record's active hold count and report status between two snapshots."""
    join_keys = ["record_id", "record_type_code", "bib_record_id"]
    before, after = (
        counts.select(
            *join_keys,
            col("count_active_holds").alias(f"active_holds_{suffix}"),
            is_over_threshold(policy).alias(f"reported_{suffix}"),
        )
        for suffix, counts in (("before", before), ("after", after))
    )
    reported_flags = [
        is_true(col(name)).alias(name) for name in ("reported_before", "reported_after")
    ]
    joined = before.join(after, join_keys, "full")
    return joined.select(
        *join_keys, "active_holds_before", "active_holds_after", *reported_flags
    )


def refresh_counts_from_changes(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    policy: HoldsPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Apply the later export's changes to the stored counts and show the effect on the reports.

    An empty ``target`` is bootstrapped from the earlier export. Only the holds may differ between
    refreshes of one target. Without a target this is a dry run, which applies the changes twice.
    """
    tables = SourceTables.of(spark, source)
    state = IncrementalTables(
        spark, target or new_temp_path(spark, "refresh"), tables, policy
    )
    if not state.deliveries():
        state.deliver(tables.holds.select("id", struct("*").alias("after")))
    before = state.counts()
    changes = materialize(
        find_changed_holds(tables.holds, tables.later_holds).drop("before"), "changes"
    )
    for _ in range(1 if target else 2):
        state.deliver(changes)
    return compare_counts(before, state.counts(), policy)
