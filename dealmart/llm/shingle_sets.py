"""Build a corpus's shingle sets for a similarity join, in one global order with the rarest shingles first.

A set can be similar to another only if few of its shingles are unique to it. Screening on one slice of the hash
space is enough to prove that most documents have too many, so only the remaining candidates are counted in full.

A *posting* is a (set, shingle) pair. Postings are packed into one row per batch and bucket before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealmart.functions.columns import null_to_zero
from dealmart.llm.batches import (
    lengths_to_bounds,
    find_sorted,
    from_list_array,
    limit_arrow_batch_size,
    sequence_indices,
    run_bounds,
    split_batches,
    split,
    to_list_array,
)
from dealmart.llm.words import NON_SPACE, find_words, ngram_hashes
from dealmart.operators.joins import lookup_join
from dealmart.sources.scratch import materialize

_POSTINGS_PER_BUCKET = 1_000_000
_MAX_COMMON_SHINGLES = 1 << 18
# Minimum number of sets in a batch that must contain a shingle for it to be reported as possibly common.
_COMMON_IN_BATCH = 3
# Size of the screened hash slice, as a multiple of the maximum fraction of unique shingles in a similar set.
_SCREEN_MARGIN = 1.75
_HASH_BITS_IN_TOKEN = 56


class ShingleSets(NamedTuple):
    """Inputs to the similarity join.

    ``documents``: ``doc_id``, ``n_shingles`` and the set's ``digest``, null if the row has no id or no shingles.
    ``distinct``: one row per ``digest``, with a ``set_id``, its smallest ``doc_id`` and its number of ``copies``.
    ``ordered``: the distinct candidate sets, with ascending ``tokens`` for their shared shingles.
    Sets in one ``family`` have the same size and tokens, so they differ only in shingles unique to each set.
    """

    documents: DataFrame
    distinct: DataFrame
    ordered: DataFrame


def build_shingle_sets(
    documents: DataFrame, width: int, threshold: Fraction
) -> ShingleSets:
    """Build shingle sets in three passes over the texts, materializing tokens only for candidate sets."""
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    max_hash = np.uint64(
        min(2**64 - 1, int(2**64 * max(0.05, _SCREEN_MARGIN * (1 - threshold))))
    )
    summaries, frequent = _summarize_sets(texts, width, max_hash)
    n_screened = summaries.agg(null_to_zero(F.sum("n_screened"))).first()[0]
    common = _broadcast_common_shingles(frequent, n_screened)

    by_digest = summaries.dropna(subset="digest").groupBy(
        "digest", "n_shingles", "n_screened"
    )
    distinct = by_digest.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    distinct = distinct.join(
        _count_shared_shingles(texts, width, max_hash, common, n_screened),
        "doc_id",
        "left",
    )
    is_candidate = F.col("n_shingles") - F.col("n_screened") + null_to_zero(
        "n_shared"
    ) >= min_overlap(threshold)
    distinct = materialize(
        distinct.withColumns(
            {"may_link": is_candidate, "set_id": F.monotonically_increasing_id()}
        )
    )

    candidates = distinct.where("may_link")
    ordered = _ordered_tokens(texts, candidates, width, common).join(
        candidates, "set_id"
    )
    ordered = ordered.where(F.size("tokens") >= min_overlap(threshold))
    family = F.struct(
        "n_shingles", F.size("tokens").alias("n_tokens"), "token_digest"
    ).alias("family")
    return ShingleSets(
        summaries.select("doc_id", "n_shingles", "digest"),
        distinct.select("digest", "set_id", "doc_id", "copies"),
        materialize(
            ordered.select("set_id", "doc_id", "copies", "n_shingles", "tokens", family)
        ),
    )


def min_overlap(threshold: Fraction) -> Column:
    """Return the minimum overlap a set needs with another to meet the threshold: ``ceil(n_shingles * threshold)``."""
    scaled = F.col("n_shingles") * threshold.numerator + (threshold.denominator - 1)
    return F.call_function("div", scaled, F.lit(threshold.denominator))


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and their bounds.

    A text with fewer than ``width`` words, but at least one, produces a single shorter shingle.
    """
    words = find_words(texts, NON_SPACE)
    ngrams = ngram_hashes(words.hashes, width)
    sets = [
        (
            np.sort(ngrams[start : end - width + 1])
            if end - start >= width
            else ngram_hashes(words.hashes[start:end], max(1, end - start))
        )
        for start, end in pairwise(words.bounds.tolist())
    ]
    shingles = np.concatenate(sets)
    bounds = lengths_to_bounds([len(hashes) for hashes in sets])
    runs = run_bounds(shingles, sequence_indices(bounds))
    return shingles[runs[:-1]], runs.searchsorted(bounds)


def _summarize_sets(
    texts: DataFrame, width: int, max_hash: np.uint64
) -> tuple[DataFrame, DataFrame]:
    """Compute each set's sizes and digest, and each batch's frequent shingles, in a single pass."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, bounds = hash_shingles(batch["text"], width)
            screened_bounds = np.flatnonzero(shingles <= max_hash).searchsorted(bounds)
            summaries = {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(bounds),
                "n_screened": np.diff(screened_bounds),
                "digest": _digests(shingles, bounds),
            }
            shingles.sort()
            runs = run_bounds(shingles)
            frequent = np.flatnonzero(np.diff(runs) >= _COMMON_IN_BATCH)
            counts = {
                "shingle": shingles[runs[frequent]].view(np.int64),
                "holders": np.diff(runs)[frequent],
            }
            yield pa.record_batch(
                {
                    "sets": _to_singleton_list(summaries),
                    "frequent": _to_singleton_list(counts),
                }
            )

    schema = """sets array<struct<doc_id bigint, n_shingles bigint, n_screened bigint, digest binary>>,
        frequent array<struct<shingle bigint, holders bigint>>"""
    by_batch = materialize(texts.mapInArrow(summarize_batches, schema))
    digest = F.when(F.isnotnull("doc_id") & (F.col("n_shingles") > 0), F.col("digest"))
    return by_batch.select(F.inline("sets")).withColumn(
        "digest", digest
    ), by_batch.select(F.inline("frequent"))


def _broadcast_common_shingles(frequent: DataFrame, n_postings: int) -> Broadcast:
    """Broadcast the shingles that would skew a bucket, with their counts. A frequency cutoff bounds their number."""
    n_reported = frequent.agg(null_to_zero(F.sum("holders"))).first()[0]
    totals = frequent.groupBy("shingle").agg(F.sum("holders").alias("holders"))
    common = totals.where(
        F.col("holders") > max(n_reported, n_postings) // _MAX_COMMON_SHINGLES
    ).toArrow()
    shingles = common["shingle"].to_numpy().view(np.uint64)
    order = shingles.argsort()
    return frequent.sparkSession.sparkContext.broadcast(
        (shingles[order], common["holders"].to_numpy()[order])
    )


def _count_shared_shingles(
    texts: DataFrame,
    width: int,
    max_hash: np.uint64,
    common: Broadcast,
    n_postings: int,
) -> DataFrame:
    """Count, per ``doc_id``, the screened shingles that also occur in other rows."""

    def emit_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in split_batches(batches):
            shingles, bounds = hash_shingles(batch["text"], width)
            screened = np.flatnonzero(shingles <= max_hash)
            yield np.repeat(
                batch["doc_id"].to_numpy(), np.diff(screened.searchsorted(bounds))
            ), shingles[screened]

    def count_shared(bucket: pa.Table) -> pa.Table:
        doc_ids, counts = np.unique(
            _shared_postings(bucket, common)[0], return_counts=True
        )
        return pa.table(_pack_postings(doc_ids % n_buckets, doc_ids, counts))

    def sum_partial_counts(bucket: pa.Table) -> pa.Table:
        doc_ids, counts = _unpack_postings(bucket)
        grouped = pa.table({"doc_id": doc_ids, "n": counts.view(np.int64)}).group_by(
            "doc_id", use_threads=False
        )
        return grouped.aggregate([("n", "sum")]).rename_columns({"n_sum": "n_shared"})

    n_buckets = _bucket_count(texts, n_postings)
    by_shingle = _bucket_by_shingle(
        texts.dropna(subset="doc_id"), emit_postings, common, n_buckets
    )
    by_document = by_shingle.groupBy("bucket").applyInArrow(
        count_shared, by_shingle.schema
    )
    return by_document.groupBy("bucket").applyInArrow(
        sum_partial_counts, "doc_id bigint, n_shared bigint"
    )


def _ordered_tokens(
    texts: DataFrame, candidates: DataFrame, width: int, common: Broadcast
) -> DataFrame:
    """Encode each set's shared shingles as sorted tokens: log frequency in the high bits, hash in the low bits."""
    n_buckets = _bucket_count(
        texts, candidates.agg(null_to_zero(F.sum("n_shingles"))).first()[0]
    )

    def emit_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in split_batches(batches):
            shingles, bounds = hash_shingles(batch["text"], width)
            set_ids, row_indices = batch["set_id"].to_numpy(), sequence_indices(bounds)
            # Several rows may share a candidate's doc_id. Use one whose digest matches as the set's representative.
            digests = zip(_digests(shingles, bounds), batch["digest"].to_pylist())
            row_by_set = {
                set_ids[row]: row
                for row, (actual, expected) in enumerate(digests)
                if actual == expected
            }
            is_selected = np.isin(row_indices, list(row_by_set.values()))
            yield set_ids[row_indices[is_selected]], shingles[is_selected]

    def encode_tokens(bucket: pa.Table) -> pa.Table:
        set_ids, shingles, doc_freqs = _shared_postings(bucket, common)
        log_freqs = (2 * np.log2(doc_freqs)).astype(np.uint64)
        tokens = log_freqs << _HASH_BITS_IN_TOKEN | shingles >> 64 - _HASH_BITS_IN_TOKEN
        return pa.table(_pack_postings(set_ids % n_buckets, set_ids, tokens))

    def collect_tokens(bucket: pa.Table) -> pa.Table:
        set_ids, tokens = _unpack_postings(bucket)
        order = np.lexsort((tokens, set_ids))
        order = order[run_bounds(set_ids[order], tokens[order])[:-1]]
        runs = run_bounds(set_ids[order])
        columns = [
            set_ids[order[runs[:-1]]],
            to_list_array(tokens[order], runs),
            _digests(tokens[order], runs),
        ]
        return pa.table(columns, ["set_id", "tokens", "token_digest"])

    candidate_texts = lookup_join(
        texts, candidates.select("doc_id", "set_id", "digest"), ["doc_id"], "inner"
    )
    by_shingle = _bucket_by_shingle(candidate_texts, emit_postings, common, n_buckets)
    by_set = by_shingle.groupBy("bucket").applyInArrow(encode_tokens, by_shingle.schema)
    return by_set.groupBy("bucket").applyInArrow(
        collect_tokens, "set_id bigint, tokens array<bigint>, token_digest binary"
    )


def _bucket_by_shingle(
    texts: DataFrame, emit_postings: Callable, common: Broadcast, n_buckets: int
) -> DataFrame:
    """Bucket postings by shingle hash, salting common shingles across all buckets to avoid skew."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, shingles in emit_postings(batches):
            salt = np.where(
                find_sorted(common.value[0], shingles) >= 0, ids.view(np.uint64), 0
            )
            yield _pack_postings(
                (shingles + salt) % np.uint64(n_buckets), ids, shingles
            )

    return texts.mapInArrow(
        assign_buckets, "bucket int, id_steps array<bigint>, values array<bigint>"
    )


def _shared_postings(
    bucket: pa.Table, common: Broadcast
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the id, shingle and document frequency of every posting whose shingle occurs in more than one set."""
    ids, shingles = _unpack_postings(bucket)
    order = shingles.argsort()
    runs = run_bounds(shingles[order])
    counts = np.diff(runs)
    common_idx = find_sorted(common.value[0], shingles[order[runs[:-1]]])
    counts[common_idx >= 0] = common.value[1][common_idx[common_idx >= 0]]
    doc_freqs = np.empty_like(ids)
    doc_freqs[order] = np.repeat(counts, np.diff(runs))
    is_shared = doc_freqs > 1
    return ids[is_shared], shingles[is_shared], doc_freqs[is_shared]


def _pack_postings(
    buckets: np.ndarray, ids: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack postings into one row per bucket. Ids are delta-encoded, which compresses far better."""
    order = buckets.astype(np.min_scalar_type(buckets.max(initial=0))).argsort(
        kind="stable"
    )
    buckets, ids = buckets[order], ids[order]
    runs = run_bounds(buckets)
    deltas = np.diff(ids, prepend=0)
    deltas[runs[:-1]] = ids[runs[:-1]]
    columns = [
        buckets[runs[:-1]].astype(np.int32),
        to_list_array(deltas, runs),
        to_list_array(values[order], runs),
    ]
    return pa.record_batch(columns, ["bucket", "id_steps", "values"])


def _unpack_postings(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    deltas, bounds = from_list_array(bucket["id_steps"])
    sums = lengths_to_bounds(deltas)
    return sums[1:] - np.repeat(sums[bounds[:-1]], np.diff(bounds)), from_list_array(
        bucket["values"]
    )[0].view(np.uint64)


def _bucket_count(df: DataFrame, n_postings: int) -> int:
    """Return a bucket count large enough to bound bucket size. It is prime so that strided ids use every bucket."""
    minimum = max(
        2,
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        n_postings // _POSTINGS_PER_BUCKET,
    )
    return next(
        n
        for n in count(minimum)
        if all(n % divisor for divisor in range(2, math.isqrt(n) + 1))
    )


def _digests(shingles: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    return [xxhash.xxh3_128_digest(hashes) for hashes in split(shingles, bounds)]


def _to_singleton_list(columns: dict) -> pa.ListArray:
    rows = pa.record_batch(columns).to_struct_array()
    return pa.ListArray.from_arrays([0, len(rows)], rows)
