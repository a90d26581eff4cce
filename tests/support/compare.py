"""Helpers for comparing Spark results with DuckDB results."""

from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from holdshelf.definitions import build_sql_definition
from holdshelf.sources.schemas import ALL_SCHEMAS


def run_sql(source_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the source tables in ``source_dir``."""
    with duckdb.connect() as connection:
        for table in ALL_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{source_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(query))


def get_definition_rows(source_dir: str, name: str) -> list[dict]:
    """Run the named SQL definition and return its rows as dicts."""
    return run_sql(source_dir, build_sql_definition(name)).to_pylist()


def row_counts(table: pa.Table) -> Counter:
    """Count occurrences of each row, rounding floats to 12 significant digits."""
    columns = [
        (
            [
                None if value is None else f"{value + 0.0:.12g}"
                for value in column.to_pylist()
            ]
            if pa.types.is_floating(column.type)
            else column.to_pylist()
        )
        for column in table.columns
    ]
    return Counter(zip(*columns, strict=True))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = row_counts(actual)
    expected_rows = row_counts(expected)
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert not extra and not missing, (
        f"{len(extra)} surplus rows, such as {extra[:3]};"
        f" {len(missing)} missing rows, such as {missing[:3]}"
    )


def assert_matches_definition(
    actual: DataFrame | pa.Table, source_dir: str, name: str
) -> None:
    """Assert that ``actual`` matches the SQL definition ``name`` run against ``source_dir``."""
    assert_same_rows(actual, run_sql(source_dir, build_sql_definition(name)))


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in row order, as tuples or as scalars for a single column."""
    return [
        row[0] if len(row) == 1 else tuple(row) for row in df.select(*columns).collect()
    ]
