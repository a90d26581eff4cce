"""Queries that run each operator with its production settings on the tables in a folder.

The folder holds ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``),
``labels.parquet`` (``doc_id``, ``quality``) and ``benchmark.parquet`` (``item_id``, ``text``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from holdshelf.llm.crf import LinearChainCRF
from holdshelf.llm.decontamination import find_benchmark_passages
from holdshelf.llm.fertility import judge_fertility
from holdshelf.llm.language_id import fit_language_model, identify_languages
from holdshelf.llm.lattice import PieceModel
from holdshelf.llm.line_quality import fit_line_model, score_lines
from holdshelf.llm.pieces import encode_pieces
from holdshelf.llm.pii import find_pii, fit_span_model
from holdshelf.llm.sharding import assign_shards
from holdshelf.llm.simhash import group_near_copies
from holdshelf.llm.substrings import remove_repeated_passages
from holdshelf.llm.token_counts import count_tokens
from holdshelf.llm.vocabularies import load_vocabulary, resolve_tokenizer_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_RANKS = "byte_bpe_multi_50k.tiktoken"
MIN_QUALITY = 0.7
SHARDS = 24


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _sha256(text: Column) -> Column:
    return sha2(coalesce(text, lit("")), 256)


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def fertility_verdicts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Check each document against the base rules and the fertility bands of its language."""
    tokenizer_paths = [
        resolve_tokenizer_path(name, tokenizers)
        for name in (PIECE_MODEL, BYTE_LEVEL_RANKS)
    ]
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return judge_fertility(
        docs, list(map(load_vocabulary, tokenizer_paths)), language="lang"
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "script",
        array_join("outside_bands", ",").alias("outside_bands"),
        f"fertility.{PIECE_MODEL.removesuffix('.model')}.*",
    )


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> LinearChainCRF:
    """Fit the line model for ``docs``, holding out one of four label folds for evaluation."""
    return fit_line_model(
        docs, read_table(spark, folder, "labels").filter(~_in_fold(2, 4))
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document by line quality, and flag those in the held-out fold."""
    docs = _texts(spark, folder)
    return score_lines(docs, fit_quality_model(spark, docs, folder)).select(
        "doc_id",
        _in_fold(2, 4).alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
        size("bad_lines").alias("n_bad_lines"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word windows, and return word counts and a hash of the retained words."""
    deduplicated = remove_repeated_passages(_texts(spark, folder), window=20)
    retained_words = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(retained_words).alias("kept_sha256")
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Count the tokens in each document's most likely segmentation."""
    model = PieceModel(resolve_tokenizer_path(PIECE_MODEL, tokenizers))
    return count_tokens(_texts(spark, folder), model).drop("text")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle the documents into 24 shards balanced by row count, and return the assignments."""
    return assign_shards(_texts(spark, folder), SHARDS).select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("long") + 8).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of each document is covered by word 13-grams from the benchmark items."""
    benchmark = read_table(spark, folder, "benchmark")
    overlap = find_benchmark_passages(
        _texts(spark, folder), benchmark, window=13, coverage_percent=5
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates by SimHash, with 3-word shingles and Hamming distance up to 2."""
    groups = group_near_copies(_texts(spark, folder), shingle_words=3, max_distance=2)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def encode_and_verify(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Replace ``text`` with sampled ``piece_ids``, their count and a round-trip check result."""
    return encode_pieces(
        docs, PieceModel(resolve_tokenizer_path(PIECE_MODEL, tokenizers))
    ).drop("text")


def sampled_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode each document as sampled SentencePiece ids, and verify the round trip."""
    return encode_and_verify(_texts(spark, folder), tokenizers)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the language identifier on two of three folds, and predict every document's language."""
    docs = read_table(spark, folder, "documents")
    model = fit_language_model(docs.filter(~_in_fold(1, 3)))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", _in_fold(1, 3).alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's PII spans, with counts and a hash of those flagged ``is_certain``."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(certain_spans, lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    docs = _texts(spark, folder)
    certain_spans = F.filter("pii_spans", lambda span: span["is_certain"])
    return find_pii(docs, fit_span_model(docs)).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        _sha256(format_spans(certain_spans)).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )
