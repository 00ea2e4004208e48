"""Predefined corpus reports. Each takes a session and a folder of Parquet tables, and processes its full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmart.llm.bpe import encode_texts
from dealmart.llm.contamination import mark_contaminated
from dealmart.llm.html_text import extract_main_text
from dealmart.llm.licenses import license_labels, license_score, scan_licenses
from dealmart.llm.near_duplicates import jaccard_groups
from dealmart.llm.quality_rules import calibrate, evaluate_quality
from dealmart.llm.secret_scans import PATTERN_KINDS, find_secrets
from dealmart.llm.sharding import assign_shards, text_size
from dealmart.llm.vocabularies import vocabulary_path

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fixed license phrase positions, license labels and known-notice containment score."""
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("phrases.label")), ",").alias(
            "base_labels"
        ),
        F.array_join(license_labels(), ",").alias("labels"),
        license_score().alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and link count (Jaccard >= 0.85 on four-word shingles)."""
    return jaccard_groups(
        read_table(spark, folder, "documents"), width=4, threshold=0.85
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret count per fixed-pattern kind, a digest of those spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_secrets(
        read_table(spark, folder, "documents"), vocabulary_path(BYTE_RANKS)
    ).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_texts(
        read_table(spark, folder, "documents"),
        vocabulary_path(WORD_TOKENIZER),
        decoded=True,
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document contains a copy of a benchmark item, and its closest match."""
    return mark_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def shard_manifest(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Return each document's size, checksum, shard and slot. Shards are contiguous by id and balanced by bytes."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    sizes = read_table(spark, folder, "documents").select(
        "doc_id", text_size().alias("size"), checksum.alias("text_crc32")
    )
    return assign_shards(sizes, shards, F.col("size"), ["doc_id", "text_crc32"]).select(
        *sizes.columns,
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and rule results, with cutoffs calibrated per language on the labels."""
    documents = read_table(spark, folder, "documents")
    evaluated = evaluate_quality(
        documents, calibrate(documents, read_table(spark, folder, "labels"))
    )
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id",
        *signal_columns,
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )
