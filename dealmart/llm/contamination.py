"""Detect exact and fuzzy benchmark contamination in training documents, using rare n-gram seeds and local alignment.

1. A first pass counts the corpus frequency of each benchmark word.
2. An item's *seeds* are those of its n-grams that are unlikely to occur by chance. Rarity is estimated from word
   frequencies rather than the n-gram's own count, so even a heavily leaked item keeps its seeds.
3. A second pass extracts the passages around candidate seeds. Only these passages are shuffled.
4. Passages are joined to items on their seeds, and each pair is scored with Smith-Waterman.

The two broadcast filters have a fixed size. A larger benchmark only lets more passages through to the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealmart.functions.columns import null_to_zero
from dealmart.llm.alignment import MATCH, align
from dealmart.llm.batches import (
    lengths_to_bounds,
    from_list_array,
    limit_arrow_batch_size,
    concat_ranges,
    run_bounds,
    split_batches,
    split,
    to_list_array,
)
from dealmart.llm.hash_filter import HashFilter, broadcast_filter
from dealmart.llm.rows import pack_original_rows, unpack_original_rows, readable
from dealmart.llm.words import ALPHANUMERIC, Words, find_words, ngram_hashes
from dealmart.operators.joins import lookup_join
from dealmart.sources.scratch import materialize

# Minimum window size, in words. Seeds in the same window of a document are grouped into one passage.
_STRETCH_WORDS = 256
# Non-ASCII spaces, quotes, dashes and other punctuation.
_UNICODE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"


@dataclass(frozen=True)
class LeakPolicy:
    """Thresholds for selecting seeds and accepting matches.

    A seed is an n-gram of ``seed_words`` words whose probability of occurring by chance is below ``2 ** -seed_bits``,
    adjusted for the number of items that share it. The rarest 25% of an item's n-grams are always seeds.

    An alignment scores +2 per matching word and -1 per substitution, insertion or deletion. It is a match if it
    reaches both the fraction ``min_score`` of the item's maximum score and the score of ``min_words`` matching words
    (shorter items must match in full). Reaching the score of ``enough_words`` matching words is always sufficient.
    """

    seed_words: int = 3
    seed_bits: float = 24.0
    min_score: float = 0.4
    min_words: int = 8
    enough_words: int = 13


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, policy: LeakPolicy = LeakPolicy()
) -> DataFrame:
    """Return one row per document and matching benchmark item ``(item_id, text)``.

    The columns are ``doc_id``, ``item_id``, and the best match's ``score`` (0 to 1), ``first_word`` and ``last_word``.
    Ties go to the earliest match. Case, punctuation and whitespace are ignored, and texts are never truncated.
    Null texts and texts shorter than a seed never match. Duplicate rows are counted once.
    """
    leaks = _find_best_matches(documents, benchmark, policy)
    return leaks.select(
        "document.doc_id", "item_id", "score", "first_word", "last_word"
    )


def mark_contaminated(
    documents: DataFrame, benchmark: DataFrame, policy: LeakPolicy = LeakPolicy()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best ``find_leaks`` match for each row.

    Unmatched rows get a score of 0, and ties go to the smallest ``item_id``. Rows with a null or duplicate id are
    evaluated on their own text.
    """
    match = F.struct("item_id", "score", "first_word", "last_word")
    best_match = F.min_by(match, F.struct(-F.col("score"), match)).alias("best")
    leaks = (
        _find_best_matches(documents, benchmark, policy)
        .groupBy("document")
        .agg(F.count("*").alias("n_items"), best_match)
    )
    return lookup_join(
        documents.select(_document_key()), materialize(leaks), ["document"]
    ).select(
        "document.doc_id",
        F.isnotnull("best").alias("contaminated"),
        null_to_zero("n_items").alias("n_items"),
        "best.item_id",
        null_to_zero("best.score").alias("score"),
        "best.first_word",
        "best.last_word",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, policy: LeakPolicy = LeakPolicy()
) -> DataFrame:
    """Drop the rows that ``mark_contaminated`` would flag, preserving all input columns regardless of name."""
    contaminated_keys = materialize(
        _find_best_matches(documents, benchmark, policy).select("document").distinct()
    )
    return unpack_original_rows(
        lookup_join(
            pack_original_rows(documents, _document_key()),
            contaminated_keys,
            ["document"],
            "left_anti",
        )
    )


def _document_key() -> Column:
    """Build a composite key of ``doc_id`` and text hash to distinguish rows with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("hash")
    ).alias("document")


def _find_best_matches(
    documents: DataFrame, benchmark: DataFrame, policy: LeakPolicy
) -> DataFrame:
    limit_arrow_batch_size(documents.sparkSession)
    items = materialize(_hash_benchmark_items(benchmark, policy.seed_words))
    seeds = materialize(_select_rare_seeds(items, documents.select(readable()), policy))
    passages = materialize(
        _extract_candidate_passages(
            documents, broadcast_filter(seeds, "seed", "reach"), policy.seed_words
        )
    )

    candidate_seeds = passages.select("passage", F.explode("seeds").alias("seed"))
    seed_hits = lookup_join(candidate_seeds, seeds.drop("reach"), ["seed"], "inner")
    pairs = (
        seed_hits.select("passage", "item")
        .distinct()
        .join(passages.drop("seeds"), "passage")
    )
    aligned = _aligned(
        lookup_join(pairs, items.select("item", "item_words"), ["item"], "inner")
    )

    points = F.col("points")
    max_points = F.col("possible")
    is_similar = (points >= policy.min_score * max_points) & (
        points >= F.least(max_points, F.lit(MATCH * policy.min_words))
    )
    matches = aligned.where(is_similar | (points >= MATCH * policy.enough_words))
    matches = lookup_join(matches, items.select("item", "item_id"), ["item"], "inner")
    match = F.struct((points / max_points).alias("score"), "first_word", "last_word")
    best_match = F.min_by(
        match, F.struct(-points / max_points, "first_word", "last_word")
    ).alias("best")
    return (
        matches.groupBy("document", "item_id")
        .agg(best_match)
        .select("document", "item_id", "best.*")
    )


def _hash_benchmark_items(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each row's ``item_id``, hashed ``item_words`` and ``ngrams``, and a surrogate key ``item``."""

    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = _normalize_and_tokenize(batch["text"])
            counts = (np.diff(words.bounds) - width + 1).clip(0)
            ngrams = ngram_hashes(words.hashes, width)[
                concat_ranges(words.bounds[:-1], counts)
            ]
            columns = [
                batch["item_id"],
                to_list_array(words.hashes, words.bounds),
                to_list_array(ngrams, lengths_to_bounds(counts)),
            ]
            yield pa.record_batch(columns, ["item_id", "item_words", "ngrams"])

    texts = benchmark.select("item_id", readable())
    items = texts.mapInArrow(
        hash_items,
        f"item_id {texts.dtypes[0][1]}, item_words array<bigint>, ngrams array<bigint>",
    )
    return items.withColumn("item", F.monotonically_increasing_id())


def _select_rare_seeds(
    items: DataFrame, texts: DataFrame, policy: LeakPolicy
) -> DataFrame:
    """Return ``(seed, item)`` pairs with ``reach``, the maximum distance an alignment can extend from the seed."""
    # An alignment with a positive score spans less than three times the item's word count.
    reach = ((MATCH + 1) * F.size("item_words")).alias("reach")
    exploded = items.select(
        "item",
        reach,
        F.posexplode(F.arrays_zip("item_words", "ngrams")).alias("place", "at"),
    )
    exploded = exploded.withColumns(
        {"word": F.col("at.item_words"), "seed": F.col("at.ngrams")}
    ).drop("at")
    word_counts = materialize(_count_words(texts, broadcast_filter(exploded, "word")))
    total_words = (
        word_counts.where(F.isnull("word")).agg(null_to_zero(F.sum("count"))).first()[0]
    )

    item_window = Window.partitionBy("item")
    surprisal = F.log2((total_words + 1) / (null_to_zero("count") + 1))
    bits = F.sum(surprisal).over(
        item_window.orderBy("place").rowsBetween(0, policy.seed_words - 1)
    )
    ngrams = (
        lookup_join(exploded, word_counts, ["word"])
        .select("item", "reach", "seed", bits.alias("bits"))
        .dropna()
    )
    items_per_seed = (
        items.select(F.explode(F.array_distinct("ngrams")).alias("seed"))
        .groupBy("seed")
        .count()
    )
    ngrams = lookup_join(ngrams, items_per_seed, ["seed"]).withColumn(
        "bits", F.col("bits") - F.log2("count")
    )
    ranked = ngrams.withColumn(
        "rarer", F.percent_rank().over(item_window.orderBy(F.desc("bits")))
    )
    is_seed = (F.col("bits") >= policy.seed_bits) | (F.col("rarer") <= 0.25)
    return ranked.where(is_seed).select("seed", "item", "reach").distinct()


def _count_words(texts: DataFrame, filter_broadcast: Broadcast) -> DataFrame:
    """Count each ``word`` that passes the filter. The row with a null ``word`` holds the unfiltered total."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = pa.table(
            {"word": pa.array([], pa.int64()), "count_sum": pa.array([], pa.int64())}
        )
        word_filter = HashFilter(filter_broadcast)
        for batch in split_batches(batches):
            hashes = _normalize_and_tokenize(batch["text"]).hashes
            batch_counts = pc.value_counts(
                hashes[word_filter.passing(hashes)].view(np.int64)
            )
            rows = [batch_counts.flatten(), [[None], [len(hashes)]]]
            counts = pa.concat_tables(
                [counts, *(pa.table(columns, counts.schema) for columns in rows)]
            )
            by_word = counts.rename_columns(["word", "count"]).group_by(
                "word", use_threads=False
            )
            counts = by_word.aggregate([("count", "sum")])
        yield from counts.to_batches()

    partial_counts = texts.mapInArrow(count_words, "word bigint, count_sum bigint")
    return partial_counts.groupBy("word").agg(F.sum("count_sum").alias("count"))


def _extract_candidate_passages(
    documents: DataFrame, seeds: Broadcast, width: int
) -> DataFrame:
    """Extract the ``words`` around candidate ``seeds``, with each passage's word ``offset`` in its ``document``.

    The context size is the maximum ``reach`` of the document's own seeds, so a very long item only lengthens
    passages in documents that may contain it.
    """

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed_filter = HashFilter(seeds)
        for batch in split_batches(batches):
            words = _normalize_and_tokenize(batch["text"])
            ngrams = ngram_hashes(words.hashes, width)
            hits = seed_filter.passing(ngrams)
            rows = words.bounds.searchsorted(hits, "right") - 1
            within_document = hits + width <= words.bounds[rows + 1]
            hits = hits[within_document]
            rows = rows[within_document]
            reach = np.zeros(len(batch), np.int64)
            np.maximum.at(reach, rows, seed_filter.weights(ngrams[hits]))
            runs = run_bounds(
                rows, (hits - words.bounds[rows]) // reach[rows].clip(_STRETCH_WORDS)
            )
            rows = rows[runs[:-1]]
            starts = np.maximum(hits[runs[:-1]] - reach[rows], words.bounds[rows])
            lengths = (
                np.minimum(hits[runs[1:] - 1] + reach[rows], words.bounds[rows + 1])
                - starts
            )
            passages = {
                "document": batch["document"].take(rows),
                "offset": starts - words.bounds[rows],
                "words": to_list_array(
                    words.hashes[concat_ranges(starts, lengths)],
                    lengths_to_bounds(lengths),
                ),
                "seeds": to_list_array(ngrams[hits], runs),
            }
            yield pa.record_batch(passages)

    schema = "document struct<doc_id bigint, hash bigint>, offset bigint, words array<bigint>, seeds array<bigint>"
    passages = documents.select(_document_key(), readable()).mapInArrow(
        extract_passages, schema
    )
    return passages.withColumn("passage", F.monotonically_increasing_id())


def _aligned(pairs: DataFrame) -> DataFrame:
    def align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, passages = (
                split(*from_list_array(batch[name])) for name in ("item_words", "words")
            )
            points, starts, ends = (
                np.array(list(map(align, items, passages)), np.int64).reshape(-1, 3).T
            )
            offsets = batch["offset"].to_numpy()
            alignments = {
                "document": batch["document"],
                "item": batch["item"],
                "points": points,
                "possible": MATCH * np.array(list(map(len, items)), np.int64),
                "first_word": offsets + starts,
                "last_word": offsets + ends - 1,
            }
            yield pa.record_batch(alignments)

    schema = """document struct<doc_id bigint, hash bigint>, item bigint, points bigint, possible bigint,
        first_word bigint, last_word bigint"""
    return pairs.mapInArrow(align_pairs, schema)


def _normalize_and_tokenize(texts: pa.Array) -> Words:
    return find_words(
        pc.utf8_lower(pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION, " ")),
        ALPHANUMERIC,
    )
