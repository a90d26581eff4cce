"""Validate incoming holds and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from holdshelf.functions.dates import timestamp_lit
from holdshelf.functions.rules import has_record_type, first_matching_rule, is_true
from holdshelf.operators.joins import lookup
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.schemas import HOLDABLE_TYPES
from holdshelf.sources.tables import Source, SourceTables
from holdshelf.sources.versioned import Version, VersionedFolder
from holdshelf.sources.workspace import new_temp_path


def find_faults(tables: SourceTables, policy: HoldsPolicy) -> DataFrame:
    """Add a ``reason`` column with each hold's first failed validation rule, or null if valid."""
    records_df = tables.metadata.select(
        col("id").alias("record_id"),
        isnotnull("deletion_date_gmt").alias("_is_deleted"),
        is_true(has_record_type(*HOLDABLE_TYPES)).alias("_can_be_held"),
    )
    patrons_df = tables.patrons.select(
        col("record_id").alias("patron_record_id"), lit(True).alias("_has_patron")
    )
    reason = first_matching_rule(
        unknown_record=isnull("_is_deleted"),
        deleted_record=col("_is_deleted"),
        bad_record_type=~col("_can_be_held"),
        unknown_patron=isnull("_has_patron"),
        null_flag=isnull("is_ir") | isnull("is_ill") | isnull("is_frozen"),
        bad_placed_time=~is_true(col("placed_gmt") <= timestamp_lit(policy.as_of)),
    )
    return (
        tables.holds.transform(lookup, records_df, "record_id", "left")
        .transform(lookup, patrons_df, "patron_record_id", "left")
        .withColumn("reason", reason)
        .drop("_is_deleted", "_can_be_held", "_has_patron")
    )


def store_validated(
    tables: SourceTables, output: VersionedFolder, policy: HoldsPolicy
) -> None:
    """Replace the clean and quarantine partitions together, in a single pass over the holds."""
    destination = when(isnull("reason"), "clean").otherwise("quarantine")
    validated_df = find_faults(tables, policy).withColumn("table", destination)
    with output.replacement() as draft:
        draft.store(validated_df, "holds", partition_by=["table"])


def read_clean(version: Version) -> DataFrame:
    """Read valid holds from the ``holds/table=clean`` partition."""
    return version.read("holds").filter(col("table") == "clean").drop("table", "reason")


def read_quarantine(version: Version) -> DataFrame:
    """Read invalid holds and their ``reason`` from the ``holds/table=quarantine`` partition."""
    return version.read("holds").filter(col("table") == "quarantine").drop("table")


def validate_holds(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    policy: HoldsPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Write valid holds, quarantine the rest, and return the quarantined holds with reasons."""
    output = VersionedFolder(spark, target or new_temp_path(spark, "validated"))
    store_validated(SourceTables.of(spark, source), output, policy)
    quarantine_df = read_quarantine(output.current())
    return quarantine_df.select("id", "record_id", "patron_record_id", "reason")
