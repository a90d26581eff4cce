"""Write results as tables in the Spark session catalog."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from holdshelf.sources.versioned import VersionedFolder


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_schema(
    spark: SparkSession, schema: str, location: str | None = None
) -> None:
    """Create a schema if it does not exist. ``location`` defaults to the session's warehouse."""
    location_clause = f" LOCATION {_quote_sql_string(location)}" if location else ""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS IDENTIFIER({_quote_sql_string(schema)}){location_clause}"
    )


def replace_table(df: DataFrame, schema: str, name: str) -> DataFrame:
    """Create or replace the table ``<schema>.<name>`` with ``df`` and return the table.

    The data is written as a new version under the schema's location, then the table is pointed at
    it. Readers see either the old or the new data, and no files are deleted. Managed tables are
    rejected because replacing one would lose its files.
    """
    spark, table = df.sparkSession, f"{schema}.{name}"
    catalog = spark.catalog
    identifier = f"IDENTIFIER({_quote_sql_string(table)})"
    if catalog.tableExists(table) and catalog.getTable(table).tableType != "EXTERNAL":
        raise FileExistsError(f"{table} exists and is not an external table")
    versions = VersionedFolder(
        spark, f"{unquote(catalog.getDatabase(schema).locationUri)}/{name}"
    )
    with versions.replacement() as staged:
        staged.store(df, name)

    if catalog.tableExists(table) and spark.table(table).dtypes == df.dtypes:
        spark.sql(
            f"ALTER TABLE {identifier} SET LOCATION {_quote_sql_string(staged.folder_of(name))}"
        )
        catalog.refreshTable(table)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {identifier}")
        catalog.createTable(table, staged.folder_of(name), "parquet", df.schema)
    return spark.table(table)
