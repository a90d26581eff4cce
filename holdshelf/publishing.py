"""Run reports by name and publish the results as tables in a catalog schema."""

import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from holdshelf.catalog import REPORTS
from holdshelf.functions.rules import has_record_type
from holdshelf.plans.counts import build_counts
from holdshelf.plans.reports import (
    report_no_active_copies,
    report_titles,
    report_volumes,
)
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.purchasing.budget import count_needed_copies
from holdshelf.sources.catalog_tables import create_schema, replace_table
from holdshelf.sources.schemas import TITLE, VOLUME, SourceError
from holdshelf.sources.tables import Source, SourceTables
from holdshelf.sources.workspace import materialize, release

# Reports derived from the hold and copy counts of titles and volumes with holds.
_COUNT_REPORT_BUILDERS: dict[
    str, Callable[[DataFrame, SourceTables, HoldsPolicy], DataFrame]
] = {
    "bib_ratio_report": lambda counts, tables, policy: report_titles(
        counts.filter(has_record_type(TITLE)), policy
    ),
    "volume_ratio_report": lambda counts, tables, policy: report_volumes(
        counts.filter(has_record_type(VOLUME)), tables, policy
    ),
    "holds_without_active_copies": lambda counts, tables, policy: report_no_active_copies(
        counts
    ),
    "copies_to_buy": lambda counts, tables, policy: count_needed_copies(counts, policy),
}


def run_report(
    spark: SparkSession, name: str, source: Source, policy: HoldsPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Run the report ``name`` against a folder, catalog schema or database."""
    if name not in REPORTS:
        raise SourceError(f"There is no report called {name}")
    accepts_policy = "policy" in inspect.signature(REPORTS[name]).parameters
    return REPORTS[name](
        spark, source, **({"policy": policy} if accepts_policy else {})
    )


def publish_reports(
    spark: SparkSession,
    reports: Sequence[str],
    source: Source,
    schema: str,
    policy: HoldsPolicy = DEFAULT_POLICY,
    location: str | None = None,
) -> dict[str, DataFrame]:
    """Create or replace one catalog table per report, creating the schema if needed.

    All reports are planned first, so an invalid report name, table or column fails before any
    table is modified. Hold and copy counts shared by several reports are computed once.
    """
    tables = SourceTables.of(spark, source)
    names = list(dict.fromkeys(reports))
    shared_names = _COUNT_REPORT_BUILDERS.keys() & names
    shared_names = shared_names if len(shared_names) > 1 else set()
    plans = {
        name: run_report(spark, name, tables, policy)
        for name in names
        if name not in shared_names
    }
    if shared_names:
        counts = materialize(build_counts(tables, policy), "counts")
        plans |= {
            name: _COUNT_REPORT_BUILDERS[name](counts, tables, policy)
            for name in shared_names
        }
    create_schema(spark, schema, location)
    published = {name: replace_table(plans[name], schema, name) for name in names}
    if shared_names:
        release(counts)
    return published
