"""Nightly jobs that build the ratio reports, their upstream tables and the staff worklist."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdshelf.functions.rules import has_record_type
from holdshelf.plans.baseline import build_baseline
from holdshelf.plans.counts import build_counts
from holdshelf.plans.reports import (
    RATIO_COLUMNS,
    flag_problem_holds,
    report_titles,
    report_volumes,
)
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.schemas import TITLE, VOLUME
from holdshelf.sources.tables import Source, SourceTables
from holdshelf.sources.versioned import Version, VersionedFolder
from holdshelf.sources.workspace import materialize, new_temp_path


def store_ratio_reports(
    tables: SourceTables, output: VersionedFolder, policy: HoldsPolicy
) -> None:
    """Replace the baseline, both counts tables and both ratio reports in a single commit."""
    tables.check_all()
    with output.replacement() as draft:
        draft.notes["as_of"] = policy.as_of.isoformat()
        baseline_df = draft.store(build_baseline(tables), "baseline_holds")
        filters = {
            "volume_hold_counts": has_record_type(VOLUME),
            "bib_hold_counts": has_record_type(TITLE),
        }
        draft.store_apart(
            build_counts(tables, policy, baseline=baseline_df), "counts", filters
        )
        volume_counts_df, title_counts_df = map(draft.read, filters)
        draft.store(
            report_volumes(volume_counts_df, tables, policy), "volume_ratio_report"
        )
        draft.store(report_titles(title_counts_df, policy), "bib_ratio_report")


def read_ratio_reports(version: Version) -> DataFrame:
    """Read and union both ratio reports, labeling each row's origin in a ``report`` column."""
    volumes_df, titles_df = (
        version.read(f"{report}_ratio_report").withColumn("report", lit(report))
        for report in ("volume", "bib")
    )
    return volumes_df.unionByName(titles_df, allowMissingColumns=True).select(
        "report", "bib_num", "vol_num", "vol", *RATIO_COLUMNS
    )


def store_worklist(
    tables: SourceTables, output: VersionedFolder, policy: HoldsPolicy
) -> None:
    """Replace the ``problem_holds`` table, deriving all three reports from one baseline."""
    baseline_df = build_baseline(tables).select(
        "id",
        "record_id",
        "record_type_code",
        "bib_record_id",
        "patron_record_id",
        "patron_ptype_code",
        "placed_gmt",
    )
    baseline_df = materialize(baseline_df, "baseline")
    counts_df = build_counts(tables, policy, baseline=baseline_df)
    with output.replacement() as draft:
        draft.notes["as_of"] = policy.as_of.isoformat()
        draft.store(flag_problem_holds(baseline_df, counts_df, policy), "problem_holds")


def system_wide_holds_job(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    policy: HoldsPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Write the baseline, counts and both ratio reports as one version, and return the reports."""
    output = VersionedFolder(spark, target or new_temp_path(spark, "system-wide"))
    store_ratio_reports(SourceTables.of(spark, source), output, policy)
    return read_ratio_reports(output.current())


def problem_holds_worklist(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    policy: HoldsPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Write and return one row per hold flagged by any of the three staff reports."""
    output = VersionedFolder(spark, target or new_temp_path(spark, "worklist"))
    store_worklist(SourceTables.of(spark, source), output, policy)
    return output.current().read("problem_holds")
