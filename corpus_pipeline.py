"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, redaction and tokenization.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages except the
last preserve the input columns. The first stage drops null and empty texts, and the second drops duplicate rows.
Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmart.llm.bpe import encode_texts
from dealmart.llm.contamination import drop_contaminated
from dealmart.llm.near_duplicates import drop_near_duplicates
from dealmart.llm.quality_rules import calibrate, drop_low_quality
from dealmart.llm.queries import BYTE_RANKS, WORD_TOKENIZER, read_table
from dealmart.llm.secret_scans import redact_secrets
from dealmart.llm.vocabularies import vocabulary_path
from dealmart.sources.scratch import scratch_folder, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the thresholds calibrated on the ``labels`` table."""
    return drop_low_quality(docs, calibrate(docs, read_table(spark, sf_dir, "labels")))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited copy of an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``."""
    return redact_secrets(docs, vocabulary_path(BYTE_RANKS)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its ``doc_id``, token ``ids`` and ``n_tokens``."""
    return encode_texts(docs, vocabulary_path(WORD_TOKENIZER)).withColumn(
        "n_tokens", F.size("ids").cast("bigint")
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("ngram_jaccard_join", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scans", mask_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
