"""Near-duplicate detection using SimHash, Golay-code bucketing and connected components."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    first,
    isnull,
    lit,
    min_by,
    row_number,
    struct,
)

from holdshelf.llm.arrays import concat_ranges
from holdshelf.llm.columns import apply_arrow_kernel, row_key, unique_column_name
from holdshelf.llm.golay import GolayHash, bit_flip_masks
from holdshelf.llm.words import LOWER_CASE, Words
from holdshelf.operators.graphs import find_connected_components
from holdshelf.operators.joins import lookup
from holdshelf.sources.workspace import materialize

MAX_DISTANCE = 4
_HASH_SEED = 42


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(texts, LOWER_CASE)
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(
        shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
    )
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    shingles = words.phrases(
        starts, starts + np.repeat(shingle_lengths, shingle_counts)
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )

    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bin_offsets = 256 * words.text_of[starts]
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than a shingle is treated as one shingle.
    Null texts and texts without words have fingerprint 0.
    """
    kernel = partial(_compute_fingerprints, shingle_words=shingle_words)
    return apply_arrow_kernel(kernel, "long", text.cast("string"))


def _links_through_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build candidate edges in linear work, preserving the connectivity of all close pairs.

    Any two close fingerprints share a midpoint in Hamming space. Every fingerprint within that
    radius of a midpoint is close to the one nearest the midpoint, so a single edge from each to
    that nearest fingerprint is enough.
    """
    flip_masks = np.array(bit_flip_masks(64, (max_distance + 1) // 2), np.uint64).view(
        np.int64
    )
    midpoints = fingerprints.select(
        "fingerprint", explode(lit(flip_masks)).alias("flip")
    ).select(
        col("fingerprint").alias("a"),
        col("fingerprint").bitwiseXOR(col("flip")).alias("midpoint"),
        bit_count("flip").alias("distance"),
    )
    nearest = first("a").over(Window.partitionBy("midpoint").orderBy("distance", "a"))
    return midpoints.select("a", nearest.alias("b")).filter(col("a") != col("b"))


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket_size: int = 32
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting all distinct fingerprints within ``max_distance``.

    Fingerprints are self-joined on their Golay keys, and each pair is verified by Hamming distance.
    Buckets larger than ``max_bucket_size`` are linked through midpoints instead, so a large cluster
    of near-duplicates is never expanded into all pairs. The threshold does not affect the
    resulting connected components.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    golay = GolayHash(max_distance)

    @arrow_udf("array<long>")
    def compute_keys(values: pa.Array) -> pa.Array:
        return golay.keys(values)

    hashed = fingerprints.select(
        "fingerprint", array_distinct(compute_keys("fingerprint")).alias("keys")
    )
    keyed = materialize(hashed, "golay-keys").select(
        "fingerprint", explode("keys").alias("key")
    )
    bucket_sizes = (
        keyed.groupBy("key").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    buckets = materialize(lookup(keyed, bucket_sizes, "key"), "golay-buckets")

    small_buckets = buckets.filter(col("size") <= max_bucket_size)
    left, right = (
        small_buckets.select("key", col("fingerprint").alias(side)) for side in "ab"
    )
    pairs = left.join(right, "key").filter(col("a") < col("b")).select("a", "b")
    large_bucket_members = (
        buckets.filter(col("size") > max_bucket_size).select("fingerprint").distinct()
    )
    candidates = pairs.unionByName(
        _links_through_midpoints(large_bucket_members, max_distance)
    )
    hamming_distance = bit_count(col("a").bitwiseXOR(col("b")))
    return candidates.filter(hamming_distance <= max_distance).distinct()


def _label_groups(
    docs: DataFrame, doc_key: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's ``name`` (its ``doc_key``), ``fingerprint`` and ``group``.

    The text is never shuffled or materialized.
    """
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select(doc_key.alias("name"), fingerprint), "fingerprints"
    )
    edges = link_fingerprints(
        fingerprints.select("fingerprint").distinct(), max_distance
    )
    components = find_connected_components(edges).withColumnRenamed(
        "node", "fingerprint"
    )
    labelled = lookup(fingerprints, components, "fingerprint", "left")
    group = coalesce("component", "fingerprint").alias("group")
    return labelled.select("name", "fingerprint", group)


def group_near_copies(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Texts are not truncated, and
    null and empty texts are duplicates of each other. Duplicate rows each produce an output row.
    Rows with null ids are linked as usual, but ``component_id`` is null only if every id in the
    component is null. Other columns are ignored, and empty input gives empty output.
    """
    labelled = materialize(
        _label_groups(docs, col("doc_id"), shingle_words, max_distance), "near-copies"
    )
    component_ids = labelled.groupBy("group").agg(F.min("name").alias("component_id"))
    return lookup(labelled, component_ids, "group").select(
        col("name").alias("doc_id"), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, unchanged, from each component that ``group_near_copies`` finds.

    The row with the smallest id is kept, with nulls last. Ties on id are broken by row hash, and
    identical rows are deduplicated.
    """
    labelled = _label_groups(docs, row_key(), shingle_words, max_distance)
    key_col = unique_column_name(docs)
    min_key = min_by("name", struct(isnull("name.doc_id"), "name"))
    retained_keys = (
        labelled.groupBy("group").agg(min_key.alias(key_col)).select(key_col)
    )
    retained_docs = docs.withColumn(key_col, row_key()).join(
        retained_keys, key_col, "left_semi"
    )
    numbered = retained_docs.withColumn(
        key_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return numbered.filter(col(key_col) == 1).drop(key_col)
