"""Five-stage pipeline that converts raw documents to training token ids with ``holdshelf.llm``.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve their input
columns. Each result is materialized before the next stage reads it, so losing an executor
recomputes at most one stage.

Every stage processes texts of any length without truncation, passes through null ids and arbitrary
extra columns, and returns an empty result for empty input. Only the second stage deduplicates rows.

Run it as ``spark-submit corpus_pipeline.py --source FOLDER --output FOLDER``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from holdshelf.llm.cli import main
from holdshelf.llm.decontamination import decontaminate
from holdshelf.llm.line_quality import drop_low_quality
from holdshelf.llm.pii import fit_span_model, redact_pii
from holdshelf.llm.queries import (
    MIN_QUALITY,
    encode_and_verify,
    fit_quality_model,
    read_table,
)
from holdshelf.llm.simhash import drop_near_duplicates
from holdshelf.sources.workspace import materialize, release


def _with_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the line quality classifier, including null and empty texts."""
    return drop_low_quality(docs, fit_quality_model(spark, docs, sf_dir), MIN_QUALITY)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster; texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that reach 5% benchmark overlap and remove matching passages from the rest."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _with_char_count(
        decontaminate(docs, benchmark, window=13, coverage_percent=5)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders using a model fitted on ``docs``; no rows are dropped."""
    return _with_char_count(redact_pii(docs, fit_span_model(docs)))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as sampled subword ids, preserving nulls, and verify the round trip."""
    return encode_and_verify(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("pii", mask_personal_data),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the encoded corpus."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs


if __name__ == "__main__":
    main(run)
