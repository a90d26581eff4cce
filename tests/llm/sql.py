"""Helper for querying the corpus tables in a folder with DuckDB."""

from pathlib import Path

import duckdb
import pyarrow as pa


def run_corpus_sql(folder: str | Path, query: str) -> pa.Table:
    """Run a SQL query against ``documents`` and, if present, ``benchmark``."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            if (path := Path(folder, f"{table}.parquet")).exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        return pa.table(connection.sql(query))
