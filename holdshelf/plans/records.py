"""Resolve holdable records to their record type, parent title and title attributes.

These are computed per record, so the much larger holds table is joined only once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from holdshelf.functions.rules import has_record_type, is_true
from holdshelf.operators.joins import lookup
from holdshelf.sources.schemas import COPY, TITLE, VOLUME, VOLUME_LABEL_TAG
from holdshelf.sources.tables import SourceTables

# Record types whose holds are included. ALL_LEVELS also includes unknown records.
Levels = Sequence[str] | None
MAIN_LEVELS = (TITLE, VOLUME)
ALL_LEVELS = None

_TITLE_LINKS = {
    VOLUME: ("bib_record_volume_record_link", "volume_record_id"),
    COPY: ("bib_record_item_record_link", "item_record_id"),
}


def get_title_details(tables: SourceTables) -> DataFrame:
    """Return ``bib_record_id``, ``bcode2`` (material type) and ``is_catalogued`` for each title."""
    return tables.titles.select(
        col("record_id").alias("bib_record_id"),
        "bcode2",
        col("cataloging_date_gmt").isNotNull().alias("is_catalogued"),
    )


def deduplicate_links(links: DataFrame, parent_col: str, child_col: str) -> DataFrame:
    """Return the distinct parent-child pairs in a link table, dropping rows with a null key."""
    return links.select(parent_col, child_col).dropna().distinct()


def _get_title_links(tables: SourceTables, level: str) -> DataFrame:
    table_name, child_col = _TITLE_LINKS[level]
    return tables[table_name].select(col(child_col).alias("record_id"), "bib_record_id")


def get_parent_titles(tables: SourceTables, level: str) -> DataFrame:
    """Map each linked volume or copy (``record_id``) to its parent: the lowest linked title id."""
    links = _get_title_links(tables, level)
    return links.groupBy("record_id").agg(F.min("bib_record_id").alias("bib_record_id"))


def get_secondary_title_links(tables: SourceTables) -> DataFrame:
    """Return the links from each volume or copy (``level``, ``record_id``) to non-parent titles."""

    def get_links_for_level(level: str, level_name: str) -> DataFrame:
        links = _get_title_links(tables, level)
        multi_title_records = (
            links.groupBy("record_id")
            .agg(
                F.min("bib_record_id").alias("chosen_bib_record_id"),
                F.max("bib_record_id").alias("last_title"),
            )
            .filter(col("chosen_bib_record_id") != col("last_title"))
        )
        return (
            lookup(links, multi_title_records, "record_id")
            .filter(col("bib_record_id") != col("chosen_bib_record_id"))
            .select(
                lit(level_name).alias("level"), *links.columns, "chosen_bib_record_id"
            )
        )

    return get_links_for_level(VOLUME, "volume").unionByName(
        get_links_for_level(COPY, "item")
    )


def with_title_columns(
    records: DataFrame, titles: DataFrame, levels: Levels
) -> DataFrame:
    """Left-join the ``titles`` columns to each record by ``bib_record_id``.

    If all records are titles, both sides have one row per id. With no key skew, a plain join on
    ``record_id`` is enough and reuses the partitioning of the surrounding steps.
    """
    if levels is ALL_LEVELS or list(levels) != [TITLE]:
        return lookup(records, titles, "bib_record_id", "left")
    return records.join(
        titles.withColumnRenamed("bib_record_id", "record_id"), "record_id", "left"
    )


def resolve_records(
    tables: SourceTables, levels: Levels = MAIN_LEVELS, among: DataFrame | None = None
) -> DataFrame:
    """Return one row per record at the given levels, reading only the required link tables.

    ``bib_record_id`` is the record's title, or null if it has none. ``bcode2`` and
    ``is_catalogued`` describe that title, and are null if it is missing from the titles table.
    If ``among`` is given, only its ``record_id`` values are resolved and its other columns are
    passed through.
    """
    records = tables.metadata.select(
        col("id").alias("record_id"),
        "record_type_code",
        "record_num",
        when(has_record_type(TITLE), col("id")).alias("bib_record_id"),
    )
    if levels is not ALL_LEVELS:
        records = records.filter(has_record_type(*levels))
    if among is not None:
        records = records.join(among, "record_id")
    for level in _TITLE_LINKS:
        if levels is ALL_LEVELS or level in levels:
            parents = get_parent_titles(tables, level).toDF("record_id", "parent")
            title_id = when(has_record_type(level), col("parent")).otherwise(
                col("bib_record_id")
            )
            records = records.join(parents, "record_id", "left")
            records = records.withColumn("bib_record_id", title_id).drop("parent")
    return with_title_columns(records, get_title_details(tables), levels)


def drop_uncatalogued(df: DataFrame) -> DataFrame:
    """Drop rows whose title exists but is not catalogued. Rows with an unknown title are kept."""
    return df.filter(~is_true(~col("is_catalogued"))).drop("is_catalogued")


def get_baseline_records(
    tables: SourceTables,
    levels: Sequence[str] = MAIN_LEVELS,
    among: DataFrame | None = None,
) -> DataFrame:
    """Return the baseline-eligible records with their record type, title and material type."""
    return drop_uncatalogued(resolve_records(tables, levels, among)).drop("record_num")


def with_volume_labels(volumes: DataFrame, tables: SourceTables) -> DataFrame:
    """Return one row per volume and ``label``, with a null label for unlabelled volumes.

    A left join could not split the skewed partition of a volume with many labels, so unlabelled
    volumes get a null label row first and an inner join is used instead.
    """
    labels = tables.fields(VOLUME_LABEL_TAG).withColumnRenamed("field_content", "label")
    unlabelled = (
        tables.metadata.filter(has_record_type(VOLUME))
        .select(col("id").alias("record_id"))
        .join(labels.select("record_id").distinct(), "record_id", "left_anti")
    )
    return lookup(
        volumes, labels.unionByName(unlabelled, allowMissingColumns=True), "record_id"
    )
