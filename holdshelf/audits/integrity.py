"""Table-level integrity checks on the source data, to run before relying on any report."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    trim,
    when,
)

from holdshelf.sources.schemas import SCHEMAS
from holdshelf.sources.tables import Source, SourceTables
from holdshelf.sources.workspace import materialize_with_metrics

# (table, column) pairs for every column that references a record id.
_RECORD_COLUMNS = [
    (table, column)
    for table, schema in SCHEMAS.items()
    for column in schema.names
    if column.endswith("record_id")
]

_LOCATION_COLUMNS = {
    "hold_request": "pickup_location_code",
    "patron_record": "home_library_code",
    "item_record": "location_code",
    "order_record_cmf": "location_code",
}


def _label_counts(
    counts: DataFrame, names: list[tuple[str, ...]], *columns: str
) -> DataFrame:
    """Replace the ``subject`` index with its labels in ``names``, filling missing counts with 0."""
    labels = counts.sparkSession.range(len(names), numPartitions=1).select(
        col("id").cast("int").alias("subject"),
        *[
            lit(list(values))[col("id")].alias(column)
            for column, values in zip(columns, zip(*names, strict=True), strict=True)
        ],
    )
    return labels.join(counts, "subject", "left").drop("subject").fillna(0)


def profile_tables(tables: SourceTables) -> DataFrame:
    """Count the rows, null keys, distinct keys and duplicate rows in each source table.

    The key is the table's first column. Tables with unique, non-null keys cannot have duplicate
    rows, so these tables, which are the large ones, skip the full-row shuffle.
    """
    table_names = list(SCHEMAS)
    key_dfs = [
        tables[name].select(lit(index), SCHEMAS[name][0].name).toDF("subject", "key")
        for index, name in enumerate(table_names)
    ]
    table_stats, non_unique_indices = materialize_with_metrics(
        reduce(DataFrame.unionByName, key_dfs)
        .groupBy("subject")
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("key")).alias("null_keys"),
            count_distinct("key").alias("distinct_keys"),
        ),
        "table-sizes",
        collect_list(when(col("distinct_keys") < col("row_count"), col("subject"))),
    )
    distinct_dfs = [
        tables[table_names[index]].distinct().select(lit(index).alias("subject"))
        for index in non_unique_indices
    ]
    distinct_rows = reduce(
        DataFrame.unionByName, distinct_dfs, table_stats.select("subject").limit(0)
    )
    counts = (
        table_stats.join(distinct_rows.groupBy("subject").count(), "subject", "left")
        .withColumn("repeated_rows", col("row_count") - col("count"))
        .drop("count")
    )
    return _label_counts(counts, [(name,) for name in table_names], "table_name")


def count_orphans(tables: SourceTables) -> DataFrame:
    """Count null, unknown and deleted record references in each record id column.

    Each table is scanned once, and its ids are aggregated before the join with the metadata.
    """

    def unpivot_record_ids(table_name: str) -> DataFrame:
        id_structs = [
            struct(lit(index).alias("subject"), col(column).alias("id"))
            for index, (table, column) in enumerate(_RECORD_COLUMNS)
            if table == table_name
        ]
        return tables[table_name].select(inline(array(*id_structs)))

    records = tables.metadata.select(
        "id", isnotnull("deletion_date_gmt").alias("is_deleted")
    )
    is_unknown = col("id").isNotNull() & col("is_deleted").isNull()
    counts = (
        reduce(DataFrame.unionByName, map(unpivot_record_ids, dict(_RECORD_COLUMNS)))
        .groupBy("id", "subject")
        .count()
        .join(records, "id", "left")
        .groupBy("subject")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("id").isNull(), col("count"))).alias("null_rows"),
            F.sum(when(is_unknown, col("count"))).alias("unknown_rows"),
            count_if(is_unknown).alias("unknown_ids"),
            F.sum(when(col("is_deleted"), col("count"))).alias("deleted_rows"),
        )
    )
    return _label_counts(counts, _RECORD_COLUMNS, "table_name", "column_name")


def find_location_variants(tables: SourceTables) -> DataFrame:
    """Return location codes that differ from the most common spelling only in case or padding.

    Reports match codes exactly, so each variant is treated as a separate branch, and a variant of
    the code on an order's total line causes that order to be double-counted.
    """
    code_dfs = [
        tables[table].select(lit(table).alias("table_name"), col(column).alias("code"))
        for table, column in _LOCATION_COLUMNS.items()
    ]
    variant_window = Window.partitionBy(lower(trim("code"))).orderBy(
        desc("uses"), "code"
    )
    return (
        reduce(DataFrame.unionByName, code_dfs)
        .groupBy("table_name", "code")
        .agg(count("*").alias("row_count"))
        .withColumn("uses", F.sum("row_count").over(Window.partitionBy("code")))
        .select(
            "table_name",
            "code",
            "row_count",
            first("code").over(variant_window).alias("usual_code"),
        )
        .filter(col("code") != col("usual_code"))
    )


def load_source_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Validate all source table schemas and report row, key and duplicate counts."""
    return profile_tables(SourceTables.of(spark, source))


def orphan_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null, unknown and deleted record ids that the reports silently drop or keep."""
    return count_orphans(SourceTables.of(spark, source))


def location_code_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find inconsistently formatted location codes and the canonical code for each."""
    return find_location_variants(SourceTables.of(spark, source))
