"""Make duplicate rows distinct so that they can be partitioned across tasks without skew."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    explode,
    first,
    least,
    lit,
    sequence,
    sha2,
    sqrt,
    struct,
    to_json,
    xxhash64,
)

from holdshelf.operators.joins import lookup, spread
from holdshelf.sources.workspace import materialize, materialize_with_metrics


def disambiguate_duplicate_rows(docs: DataFrame, index_col: str) -> DataFrame:
    """Make every row of ``docs`` unique. Dropping ``index_col`` restores the original rows.

    Only rows that share a ``doc_id`` (including null) can be duplicates. If all ids are unique,
    only the ids are scanned and ``docs`` is returned unchanged. Otherwise ``index_col`` is added
    with a zero-based index within each group of identical rows. Duplicates are counted with partial
    aggregation and regenerated in chunks, so a task handles about sqrt(n) of n copies at a time.
    """
    rows = docs.select(xxhash64("doc_id").alias("id"), struct("*").alias("row"))
    duplicate_ids, duplicate_id_count = materialize_with_metrics(
        rows.groupBy("id").count().filter(col("count") > 1).select("id"),
        "shared-ids",
        count("*"),
    )
    if not duplicate_id_count:
        return docs

    # JSON distinguishes null from "null" and delimits fields; the cast preserves microseconds.
    digest = sha2(concat(to_json("row"), col("row").cast("string")), 256).alias(
        "digest"
    )
    by_digest = lookup(rows, duplicate_ids, "id", "left_semi").groupBy(digest)
    groups = materialize(
        by_digest.agg(first("row").alias("row"), count("*").alias("size")), "twins"
    )

    group_size, start = col("size"), col("start")
    chunk_size = ceil(sqrt(group_size))
    chunks = groups.withColumn(
        "start", explode(sequence(lit(0), group_size - 1, chunk_size))
    )
    indices = explode(sequence(start, least(start + chunk_size, group_size) - 1))
    indexed = spread(chunks, "digest", "start").select(
        "row.*", indices.alias(index_col)
    )
    return indexed.union(
        lookup(rows, duplicate_ids, "id", "left_anti").select("row.*", lit(0))
    )
