"""Load a run's source tables from a folder, catalog schema or database."""

from collections.abc import Callable
from functools import lru_cache
from os import PathLike
from typing import Protocol, Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdshelf.sources import files
from holdshelf.sources.schemas import ALL_SCHEMAS, SCHEMAS, SourceError, validate_schema

CATALOG_PREFIX = "catalog:"


@lru_cache(maxsize=64)
def _read_parquet_cached(
    spark: SparkSession, path: str, stamp: tuple[int, int]
) -> DataFrame:
    return spark.read.parquet(path)


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet, reusing an unchanged file's DataFrame to avoid another schema inference job."""
    stamp = files.get_file_signature(spark, path)
    return (
        _read_parquet_cached(spark, path, stamp) if stamp else spark.read.parquet(path)
    )


def _table_property(name: str) -> property:
    return property(lambda tables: tables[name], doc=f"The table ``{name}``.")


class TableProvider(Protocol):
    """A provider of source tables, such as a database connection."""

    def source_tables(self, spark: SparkSession) -> "SourceTables":
        """Return the source tables for the given session."""


# Input to every named report: a folder, ``catalog:<schema>``, a database or ``SourceTables``.
Source = str | PathLike | TableProvider


class SourceTables:
    """Loads each table lazily and validates it against its declared schema.

    A report therefore requires only the tables it reads, and fails before any expensive work
    if one of them is missing or has an invalid schema.
    """

    holds = _table_property("hold_request")
    metadata = _table_property("record_metadata")
    patrons = _table_property("patron_record")
    titles = _table_property("bib_record")
    copies = _table_property("item_record")
    order_lines = _table_property("order_record_cmf")
    receipts = _table_property("order_record_received")
    title_copies = _table_property("bib_record_item_record_link")
    title_volumes = _table_property("bib_record_volume_record_link")
    volume_copies = _table_property("volume_record_item_record_link")
    title_orders = _table_property("bib_record_order_record_link")
    loans = _table_property("checkout")
    later_holds = _table_property("hold_request_later")
    closures = _table_property("hold_closure")
    reviews = _table_property("patron_review")

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> "SourceTables":
        """Resolve any supported source to ``SourceTables``."""
        if not isinstance(source, str | PathLike):
            return source.source_tables(spark)
        if (location := str(source)).startswith(CATALOG_PREFIX):
            return cls.from_catalog(spark, location.removeprefix(CATALOG_PREFIX))
        return cls.from_folder(spark, location)

    def source_tables(self, spark: SparkSession) -> Self:
        """Return ``self`` to satisfy the :class:`TableProvider` protocol."""
        return self

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Load tables from Parquet files or folders named ``<folder>/<table>.parquet``."""
        return cls(lambda name: _read_parquet(spark, f"{folder}/{name}.parquet"))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Self:
        """Load tables registered in the session catalog as ``<database>.<table>``."""
        return cls(lambda name: spark.table(f"{database}.{name}"))

    def replacing(self, **overrides: DataFrame) -> Self:
        """Return a copy with the named tables overridden by batch or streaming DataFrames."""
        if unknown := overrides.keys() - ALL_SCHEMAS.keys():
            raise SourceError(f"Not source tables: {', '.join(sorted(unknown))}")
        return type(self)(
            lambda name: overrides[name] if name in overrides else self[name]
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            try:
                df = self._open_table(name)
            except AnalysisException as error:
                raise SourceError(f"Table {name} cannot be read: {error}") from error
            self._opened[name] = validate_schema(name, df)
        return self._opened[name]

    def has(self, name: str) -> bool:
        """Return whether the table exists in the source. A schema mismatch still raises."""
        try:
            self[name]
        except SourceError as error:
            if not isinstance(error.__cause__, AnalysisException):
                raise
            return False
        return True

    def check_all(self) -> None:
        """Eagerly load and validate the core tables so that a multi-step job fails fast."""
        for name in SCHEMAS:
            self[name]

    def fields(self, tag: str) -> DataFrame:
        """Return ``record_id`` and ``field_content`` of the varfield rows with exactly this tag."""
        tagged_fields = self["varfield"].filter(col("varfield_type_code") == tag)
        return tagged_fields.select("record_id", "field_content")
