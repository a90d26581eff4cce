"""CSV export of the unfilled-holds report, partitioned by home branch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdshelf.functions.text import branch_name, single_line
from holdshelf.plans.baseline import build_baseline
from holdshelf.plans.reports import report_unfilled
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.tables import Source, SourceTables
from holdshelf.sources.versioned import Version, VersionedFolder
from holdshelf.sources.workspace import new_temp_path

_FOLDER = "unfilled_holds"

_FILE_COLUMNS = {
    "id": "bigint",
    "bib_num": "string",
    "patron_record_id": "bigint",
    "placed_gmt": "timestamp_ntz",
    "days_waiting": "int",
    "note": "string",
}

# Use RFC 4180 quoting, which spreadsheets expect, and preserve whitespace and microseconds.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_branch_files(
    baseline: DataFrame, output_folder: VersionedFolder, policy: HoldsPolicy
) -> None:
    """Write a full new version of the export, partitioned by branch, longest waits first.

    A small branch gets one file; Spark splits a large one across several tasks and files.
    """
    report = (
        report_unfilled(baseline, policy, "note")
        .withColumn("note", single_line(col("note")))
        .select(
            branch_name(col("patron_home_library_code")).alias("branch"), *_FILE_COLUMNS
        )
        .hint("rebalance", "branch")
        .sortWithinPartitions("branch", "placed_gmt", "id")
    )
    with output_folder.replacement() as staged:
        report.write.partitionBy("branch").options(**_CSV_OPTIONS).csv(
            f"{staged.path}/{_FOLDER}"
        )


def read_branch_files(version: Version) -> DataFrame:
    """Read the CSV files of all branches from an export version."""
    columns = {"branch": "string", **_FILE_COLUMNS}
    schema = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
    df = version.spark.read.options(**_CSV_OPTIONS).csv(
        f"{version.path}/{_FOLDER}", schema
    )
    return df.select(*columns)


def branch_worklist_files(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    policy: HoldsPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Export each branch's unfilled holds as CSV files and return the exported rows."""
    output_folder = VersionedFolder(
        spark, target or new_temp_path(spark, "branch-files")
    )
    write_branch_files(
        build_baseline(SourceTables.of(spark, source)), output_folder, policy
    )
    return read_branch_files(output_folder.current())
