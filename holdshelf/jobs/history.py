"""Historical title ratio reports, and a watchlist tracking how long titles have been reported."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    lit,
    max_by,
    posexplode,
    when,
)

from holdshelf.functions.dates import timestamp_lit
from holdshelf.functions.rules import (
    is_active_copy,
    is_branch_line,
    is_local_unfrozen,
    is_reportable_material,
    is_true,
)
from holdshelf.operators.joins import lookup
from holdshelf.plans.baseline import of_active_patrons
from holdshelf.plans.records import get_baseline_records
from holdshelf.plans.reports import filter_over_threshold
from holdshelf.plans.supply import get_copy_links, get_known_copies
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources import files
from holdshelf.sources.schemas import TITLE
from holdshelf.sources.tables import Source, SourceTables
from holdshelf.sources.versioned import VersionedFolder, read_union
from holdshelf.sources.workspace import materialize, new_temp_path

_DATES_PER_PASS = 12


def month_starts(as_of: datetime, months: int = 4) -> list[date]:
    """Return the last ``months`` month starts, oldest first, through the month of ``as_of``."""
    last_index = as_of.year * 12 + as_of.month - 1
    month_indices = range(last_index - months + 1, last_index + 1)
    return [date(index // 12, index % 12 + 1, 1) for index in month_indices]


def _existed_as_of(timestamp_column: str, policy: HoldsPolicy) -> Column:
    return ~is_true(col(timestamp_column) > timestamp_lit(policy.as_of))


def report_at_dates(
    tables: SourceTables, dates: Sequence[date], policy: HoldsPolicy
) -> DataFrame:
    """Compute the title report as of the policy's ``history_time`` on each date, in one pass.

    Holds, copies and receipts dated after an as-of time are excluded from that report; undated
    ones are always included. Each measure is an array with one entry per date until all three
    have been joined.
    """
    as_of_policies = [
        policy.at(datetime.combine(day, policy.history_time)) for day in dates
    ]

    was_placed = [_existed_as_of("placed_gmt", p) for p in as_of_policies]
    holds = (
        tables.holds.filter(is_local_unfrozen())
        .transform(of_active_patrons, tables, policy)
        .groupBy("record_id")
        .agg(array([count_if(condition) for condition in was_placed]).alias("holds"))
    )
    was_active = [
        is_active_copy(p) & _existed_as_of("creation_date_gmt", p)
        for p in as_of_policies
    ]
    copies = (
        lookup(
            get_copy_links(tables, [TITLE]), get_known_copies(tables), "item_record_id"
        )
        .groupBy("record_id")
        .agg(array([count_if(condition) for condition in was_active]).alias("copies"))
    )
    was_received = [
        bool_or(_existed_as_of("received_date_gmt", p)) for p in as_of_policies
    ]
    receipts = tables.receipts.groupBy("order_record_id").agg(
        array(was_received).alias("closed")
    )
    orders = (
        tables.order_lines.filter(is_branch_line(policy))
        .groupBy("order_record_id")
        .agg(F.sum("copies").alias("copies"))
        .join(receipts, "order_record_id", "left")
    )
    open_quantities = [
        when(~is_true(col("closed")[i]), col("copies"))
        for i in range(len(as_of_policies))
    ]
    copies_on_order = (
        tables.title_orders.select(
            col("bib_record_id").alias("record_id"), "order_record_id"
        )
        .transform(lookup, orders, "order_record_id")
        .groupBy("record_id")
        .agg(array([F.sum(quantity) for quantity in open_quantities]).alias("ordered"))
    )

    counts = (
        holds.join(get_baseline_records(tables, [TITLE]), "record_id")
        .filter(is_reportable_material(policy))
        .join(copies, "record_id")
        .join(copies_on_order, "record_id", "left")
        .select("*", posexplode(lit(list(dates))).alias("clock", "report_date"))
        .withColumns(
            {
                "count_active_holds": col("holds")[col("clock")],
                "count_active_copies": col("copies")[col("clock")],
                "count_copies_on_order": col("ordered")[col("clock")],
            }
        )
    )
    return filter_over_threshold(counts, policy).select(
        "report_date",
        "bib_record_id",
        "count_active_holds",
        "count_active_copies",
        "count_copies_on_order",
        "ratio_holds_to_copies",
    )


@dataclass(frozen=True)
class RatioHistory:
    """Stored title reports, one folder per report date. Each date is versioned independently."""

    spark: SparkSession
    path: str

    def _folder(self, report_date: date) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/{report_date}")

    def dates(self) -> list[date]:
        """Return the dates that have a committed report, including empty reports."""
        folders = files.glob_paths(self.spark, f"{self.path}/????-??-??")
        folder_dates = [
            date.fromisoformat(folder.rpartition("/")[2]) for folder in folders
        ]
        return [day for day in folder_dates if not self._folder(day).is_empty()]

    def read(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Read the reports for ``dates``, or for all stored dates by default."""
        versions = [self._folder(day).current() for day in dates or self.dates()]
        if not versions:
            raise FileNotFoundError(f"Nothing has been stored in {self.path} yet")
        return read_union(versions, "report")

    def fill(
        self,
        tables: SourceTables,
        dates: Sequence[date],
        policy: HoldsPolicy,
        again: bool = False,
    ) -> list[date]:
        """Backfill the missing ``dates``, or all if ``again`` is set; return the dates written."""
        pending_dates = sorted(set(dates) - set([] if again else self.dates()))
        for start in range(0, len(pending_dates), _DATES_PER_PASS):
            batch_dates = pending_dates[start : start + _DATES_PER_PASS]
            reports = materialize(
                report_at_dates(tables, batch_dates, policy), "history"
            )
            for day in batch_dates:
                with self._folder(day).replacement() as staged:
                    staged.store(reports.filter(col("report_date") == day), "report")
        return pending_dates


def merge_into_watchlist(
    watchlist: VersionedFolder, report: DataFrame, report_date: date
) -> None:
    """Upsert a title report into the watchlist, unless ``report_date`` is already merged.

    New titles are inserted, existing ones updated, and those missing from the latest report are
    retained as closed. The rows and the list of merged dates are committed together.
    """
    entries = report.select(
        "bib_record_id",
        lit(report_date).alias("first_reported"),
        lit(report_date).alias("last_reported"),
        lit(1).alias("times_reported"),
        col("ratio_holds_to_copies").alias("last_ratio"),
    )
    merged_dates = [report_date.isoformat()]
    if not watchlist.is_empty():
        current_version = watchlist.current()
        if report_date.isoformat() in current_version.notes["merged_dates"]:
            return
        merged_dates += current_version.notes["merged_dates"]
        entries = entries.unionByName(current_version.read("watchlist").drop("is_open"))

    merged = entries.groupBy("bib_record_id").agg(
        F.min("first_reported").alias("first_reported"),
        F.max("last_reported").alias("last_reported"),
        F.sum("times_reported").cast("int").alias("times_reported"),
        max_by("last_ratio", "last_reported").alias("last_ratio"),
        (F.max("last_reported") == date.fromisoformat(max(merged_dates))).alias(
            "is_open"
        ),
    )
    with watchlist.replacement() as staged:
        staged.store(merged, "watchlist")
        staged.notes["merged_dates"] = sorted(merged_dates)


def backfill_ratio_history(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    dates: Sequence[date] | None = None,
    policy: HoldsPolicy = DEFAULT_POLICY,
    again: bool = False,
) -> DataFrame:
    """Backfill ``dates``, by default the last four month starts, and return the full history."""
    history = RatioHistory(spark, f"{target or new_temp_path(spark, 'ratios')}/history")
    tables = SourceTables.of(spark, source)
    history.fill(tables, dates or month_starts(policy.as_of), policy, again)
    return history.read()


def ratio_watchlist_upsert(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    dates: Sequence[date] | None = None,
    policy: HoldsPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Upsert the reports for ``dates`` and then the as-of date, and return the watchlist.

    ``dates`` defaults to the last four month starts. The as-of date is merged only once even if
    it is among them.
    """
    target = target or new_temp_path(spark, "ratios")
    report_dates = [*sorted(dates or month_starts(policy.as_of)), policy.as_of.date()]
    history = RatioHistory(spark, f"{target}/history")
    history.fill(SourceTables.of(spark, source), report_dates, policy)
    watchlist = VersionedFolder(spark, f"{target}/watchlist")
    for day in report_dates:
        merge_into_watchlist(watchlist, history.read([day]), day)
    return watchlist.current().read("watchlist")
