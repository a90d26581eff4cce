"""Diagnostic queries that help staff inspect the data behind a report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, nvl2, when

from holdshelf.functions.arithmetic import coalesce_zero
from holdshelf.functions.dates import timestamp_lit
from holdshelf.functions.keys import display_key, key_to_id, metadata_key, record_key
from holdshelf.functions.rules import (
    has_record_type,
    is_true,
    is_local_unfrozen,
    delay_end_time,
)
from holdshelf.operators.joins import lookup
from holdshelf.plans.baseline import get_holds_for_records, get_waiting_holds
from holdshelf.plans.counts import count_demand, with_supply
from holdshelf.plans.records import (
    ALL_LEVELS,
    get_baseline_records,
    drop_uncatalogued,
    resolve_records,
    with_volume_labels,
)
from holdshelf.policy import DEFAULT_POLICY, HoldsPolicy
from holdshelf.sources.schemas import TITLE, TYPED_KEY_TAG, VOLUME
from holdshelf.sources.tables import Source, SourceTables


def compare_record_keys(metadata: DataFrame) -> DataFrame:
    """Compare each record's id-derived display key with the key built from its type and number."""
    key_from_id = display_key(col("id"))
    return metadata.select(
        "id",
        key_from_id.alias("display_key"),
        metadata_key().alias("metadata_key"),
        is_true(key_from_id == metadata_key()).alias("keys_agree"),
    )


def find_title_counts(input_keys: DataFrame, title_counts: DataFrame) -> DataFrame:
    """Look up the title counts for each distinct ``typed_key``.

    Keys are used as entered. A malformed key gets a null id and ``found`` set to false.
    """
    parsed_keys = (
        input_keys.select("typed_key")
        .dropna()
        .distinct()
        .withColumn("bib_record_id", key_to_id(col("typed_key")))
    )
    return lookup(parsed_keys, title_counts, "bib_record_id", "left").select(
        "typed_key",
        "bib_record_id",
        col("record_id").isNotNull().alias("found"),
        "bcode2",
        "count_active_holds",
        "count_active_copies",
        "count_copies_on_order",
    )


def filter_tables_by_title(
    tables: SourceTables, title_ids: Sequence[int]
) -> SourceTables:
    """Filter the source tables to the given titles with predicates that push down to the scans."""
    title_columns = {
        "hold_request": "record_id",
        "record_metadata": "id",
        "bib_record": "record_id",
        "bib_record_item_record_link": "bib_record_id",
        "bib_record_order_record_link": "bib_record_id",
    }
    return tables.replacing(
        **{
            name: tables[name].filter(col(key).isin(*title_ids))
            for name, key in title_columns.items()
        }
    )


def describe_delays(holds: DataFrame, policy: HoldsPolicy) -> DataFrame:
    """Return each hold's delay end time and whether it has passed (false if there is no delay)."""
    is_past_delay = (col("delay_days") != 0) & (
        delay_end_time() <= timestamp_lit(policy.as_of)
    )
    return holds.select(
        "id",
        "is_frozen",
        "placed_gmt",
        "delay_days",
        col("delay_days").alias("interval_delay"),
        delay_end_time().alias("not_wanted_before"),
        is_true(is_past_delay).alias("past_not_wanted_before"),
        "patron_record_id",
    )


def count_holds_by_record_type(tables: SourceTables) -> DataFrame:
    """Count the holds in both baselines by record type, in a single pass over the holds.

    ``count_holds`` includes every hold; ``count`` includes only those with a known record type.
    """
    hold_counts = tables.holds.filter(is_local_unfrozen()).groupBy("record_id").count()
    resolved = hold_counts.join(
        resolve_records(tables, ALL_LEVELS), "record_id", "left"
    )
    baselines = when(has_record_type(TITLE, VOLUME), lit(["main", "all_levels"]))
    return (
        drop_uncatalogued(resolved)
        .groupBy("record_type_code")
        .agg(F.sum("count").alias("count_holds"))
        .select(
            explode(baselines.otherwise(lit(["all_levels"]))).alias("baseline"),
            "record_type_code",
            nvl2("record_type_code", "count_holds", lit(0)).alias("count"),
            "count_holds",
        )
    )


def count_linked_records(tables: SourceTables) -> DataFrame:
    """Count copy and volume links, regardless of status, per held title and hold level."""
    held_record_ids = (
        tables.holds.filter(is_local_unfrozen()).select("record_id").distinct()
    )
    copy_counts = tables.title_copies.groupBy("bib_record_id").agg(
        count("item_record_id").alias("count_items_linked")
    )
    volume_counts = tables.title_volumes.groupBy("bib_record_id").agg(
        count("volume_record_id").alias("count_volumes_linked")
    )
    return (
        held_record_ids.join(get_baseline_records(tables), "record_id")
        .select("bib_record_id", "record_type_code")
        .distinct()
        .join(copy_counts, "bib_record_id", "left")
        .join(volume_counts, "bib_record_id", "left")
        .select(
            "bib_record_id",
            record_key(col("bib_record_id")).alias("bib_record_num"),
            "record_type_code",
            coalesce_zero("count_items_linked"),
            coalesce_zero("count_volumes_linked"),
        )
        .orderBy(col("bib_record_id").asc_nulls_last(), "record_type_code")
    )


def label_volume_holds(tables: SourceTables) -> DataFrame:
    """Return one row per baseline volume hold and volume label, with the title's key.

    The key comes from the title's metadata row; holds are dropped if that row is missing.
    """
    title_keys = tables.metadata.select(
        col("id").alias("bib_record_id"), metadata_key().alias("bib_record_num")
    )
    volumes = lookup(
        get_baseline_records(tables, [VOLUME]), title_keys, "bib_record_id"
    )
    return get_holds_for_records(
        with_volume_labels(volumes, tables), tables.holds
    ).select("id", "record_id", "bib_record_num", col("label").alias("volume_number"))


def record_display_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each record's display key and validate it against the record's type and number."""
    return compare_record_keys(SourceTables.of(spark, source).metadata)


def lookup_bib_counts(
    spark: SparkSession,
    source: Source,
    policy: HoldsPolicy = DEFAULT_POLICY,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Look up title counts for the given keys, defaulting to the keys recorded by staff."""
    tables = demand_tables = SourceTables.of(spark, source)
    if keys:
        input_keys = spark.range(1).select(explode(lit(list(keys))).alias("typed_key"))
        id_rows = input_keys.select(key_to_id(col("typed_key"))).dropna().collect()
        demand_tables = filter_tables_by_title(tables, [row[0] for row in id_rows])
    else:
        input_keys = tables.fields(TYPED_KEY_TAG).select(
            col("field_content").alias("typed_key")
        )
    # Use unfiltered metadata because supply also needs the rows for the titles' copies.
    supply_tables = demand_tables.replacing(record_metadata=tables.metadata)
    counts = with_supply(
        count_demand(demand_tables, policy, [TITLE]), supply_tables, policy, [TITLE]
    )
    return find_title_counts(input_keys, counts)


def hold_delay_status(
    spark: SparkSession,
    source: Source,
    policy: HoldsPolicy = DEFAULT_POLICY,
    patron_id: int | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Show when each baseline hold's delay ends, optionally for one patron or the lowest ids."""
    holds = get_waiting_holds(SourceTables.of(spark, source))
    if patron_id is not None:
        holds = holds.filter(col("patron_record_id") == patron_id)
    delays = describe_delays(holds, policy)
    return delays if rows is None else delays.orderBy("id").limit(rows)


def holds_by_record_type(spark: SparkSession, source: Source) -> DataFrame:
    """Count the holds in both baselines by record type."""
    return count_holds_by_record_type(SourceTables.of(spark, source))


def linked_record_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the copies and volumes linked to each held title."""
    return count_linked_records(SourceTables.of(spark, source))


def volume_hold_labels(spark: SparkSession, source: Source) -> DataFrame:
    """List every volume hold with its title's key and the volume's label."""
    return label_volume_holds(SourceTables.of(spark, source))
