"""Jobs that run each staff report independently from a shared, stored baseline."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from holdshelf.plans import reports
from holdshelf.plans.baseline import build_baseline
from holdshelf.plans.counts import build_counts
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.schemas import TITLE, VOLUME, SourceError, validate_schema
from holdshelf.sources.tables import Source, SourceTables
from holdshelf.sources.versioned import VersionedFolder
from holdshelf.sources.workspace import new_temp_path

_BASELINE_TABLE = "baseline_holds"
_REQUIRED_SCHEMA = (
    "id bigint, record_id bigint, patron_record_id bigint, placed_gmt timestamp_ntz,"
    " delay_days int, patron_ptype_code int, patron_home_library_code string,"
    " record_type_code string, bib_record_id bigint"
)

# None of these reports reads the source holds or patrons tables.
BASELINE_REPORTS: dict[
    str, Callable[[DataFrame, SourceTables, HoldsPolicy], DataFrame]
] = {
    "bib_ratio_report": lambda baseline, tables, policy: reports.report_titles(
        build_counts(tables, policy, [TITLE], baseline), policy
    ),
    "volume_ratio_report": lambda baseline, tables, policy: reports.report_volumes(
        build_counts(tables, policy, [VOLUME], baseline), tables, policy
    ),
    "unfilled_holds": lambda baseline, tables, policy: reports.report_unfilled(
        baseline, policy
    ),
    "holds_without_active_copies": lambda baseline, tables, policy: reports.report_no_active_copies(
        build_counts(tables, policy, baseline=baseline)
    ),
}


def union_reports(report_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union reports by column name, adding a ``report`` label and null-filling missing columns."""
    labeled_dfs = [
        df.select(lit(name).alias("report"), "*") for name, df in report_dfs.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )


def store_baseline(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Write and return the baseline for downstream reports, replacing any previous version."""
    with VersionedFolder(spark, target).replacement() as draft:
        return draft.store(
            build_baseline(SourceTables.of(spark, source)), _BASELINE_TABLE
        )


def read_baseline(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest baseline written to ``path`` by ``store_baseline`` or the nightly job."""
    versions = VersionedFolder(spark, path)
    if (
        versions.is_empty()
        or _BASELINE_TABLE not in (current := versions.current()).schemas
    ):
        raise SourceError(f"There is no stored {_BASELINE_TABLE} in {path}")
    baseline_df = spark.read.parquet(current.folder_of(_BASELINE_TABLE))
    return validate_schema(
        _BASELINE_TABLE, baseline_df, StructType.fromDDL(_REQUIRED_SCHEMA)
    )


def report_from_baseline(
    spark: SparkSession,
    report: str,
    baseline: str,
    source: Source,
    target: str,
    policy: HoldsPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Write and return one staff report from a stored baseline, without reading source holds."""
    if report not in BASELINE_REPORTS:
        raise SourceError(f"{report} is not one of {', '.join(BASELINE_REPORTS)}")
    tables = SourceTables.of(spark, source)
    report_df = BASELINE_REPORTS[report](read_baseline(spark, baseline), tables, policy)
    with VersionedFolder(spark, f"{target}/{report}").replacement() as draft:
        draft.notes["as_of"] = policy.as_of.isoformat()
        return draft.store(report_df, report)


def reports_from_stored_baseline(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    policy: HoldsPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Write the baseline once, run the four staff reports from it, and return their union."""
    target = target or new_temp_path(spark, "staff-reports")
    store_baseline(spark, source, baseline_path := f"{target}/{_BASELINE_TABLE}")
    report_dfs = {
        report: report_from_baseline(
            spark, report, baseline_path, source, target, policy
        )
        for report in BASELINE_REPORTS
    }
    return union_reports(report_dfs).select(
        "report",
        "bib_num",
        "vol_num",
        "vol",
        "id",
        "record_id",
        "count_active_holds",
        "count_active_copies",
        "count_copies_on_order",
        "ratio_holds_to_copies",
        "days_waiting",
    )
