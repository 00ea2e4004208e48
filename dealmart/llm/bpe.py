"""BPE encoding and decoding, with a cache for passages shared by many documents.

Texts are split into content-defined chunks, which are counted by shuffling only their fingerprints. Repeated chunks
are encoded once and broadcast, so neither full texts nor tokens are shuffled. Each task encodes its uncached
chunks and corrects the tokens at chunk boundaries (see ``bpe_chunks``).
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dealmart.llm.batches import (
    find_sorted,
    limit_arrow_batch_size,
    split_batches,
    split,
    text_bytes,
    to_list_array,
)
from dealmart.llm.bpe_chunks import ChunkEncoder, chunk_bounds
from dealmart.llm.rows import readable
from dealmart.llm.vocabularies import broadcast_file
from dealmart.sources.scratch import materialize, scratch_scope

CHUNK_CACHE_BYTES = 16 * 1024 * 1024
_CACHE_ENTRY_BYTES = 64

# A mix of words, numbers, punctuation and whitespace for checking tokenizer compatibility.
_PROBE_TEXT = (
    "It's  a\n\ntest: 1 234 don't \u00a0 STOP . e\u0301 \u0301x\t \n 漢 字 of the end "
)


def encode_texts(
    documents: DataFrame,
    tokenizer_path: str,
    decoded: bool = False,
    cache_bytes: int = CHUNK_CACHE_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` for each row, plus the decoded text if ``decoded`` is set.

    ``tokenizer_path`` points to a JSON file in the ``tokenizers`` format. The ids match that library's output without
    added special tokens, truncation or padding. The tokenizer must encode words independently and add no prefix
    space, as byte-level and end-of-word BPE do. A ``ValueError`` is raised if it fails this check on a probe text.

    Up to ``cache_bytes`` of the most frequent chunks are cached. The rest are encoded within each task, so the
    limit does not affect the result. Null and empty texts produce no ids, and long texts are encoded in full.
    Every row is encoded regardless of its id, and other columns are not read.
    """
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    tokenizer_file = broadcast_file(spark, tokenizer_path)
    if not _encodes_words_independently(_load_tokenizer(tokenizer_file)):
        raise ValueError(f"{tokenizer_path} does not encode words independently")
    texts = documents.select(F.col("doc_id").cast("bigint"), readable())
    chunk_cache = spark.sparkContext.broadcast(
        build_chunk_cache(texts, tokenizer_file, cache_bytes)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _load_tokenizer(tokenizer_file)
        encoder = ChunkEncoder(tokenizer, chunk_cache.value)
        decode = _make_decoder(tokenizer) if decoded else None
        for batch in split_batches(batches):
            encoded = pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": to_list_array(*encoder.encode(batch["text"])),
                }
            )
            yield (
                encoded.append_column("decoded", decode(encoded["ids"]))
                if decoded
                else encoded
            )

    return texts.mapInArrow(
        encode_batches,
        "doc_id bigint, ids array<int>" + (", decoded string" if decoded else ""),
    )


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and the ``decoded`` text.

    The output matches the ``tokenizers`` library's, including special tokens. Null and empty lists decode to an
    empty string. Null, negative and unknown ids are skipped.
    """
    limit_arrow_batch_size(encoded.sparkSession)
    tokenizer_file = broadcast_file(encoded.sparkSession, tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _make_decoder(_load_tokenizer(tokenizer_file))
        for batch in batches:
            for offset in range(0, len(batch), 256):
                rows = batch.slice(offset, 256)
                yield pa.record_batch(
                    {"doc_id": rows["doc_id"], "decoded": decode(rows["ids"])}
                )

    ids = F.filter(
        F.coalesce(F.col("ids").try_cast("array<int>"), F.array()),
        lambda token_id: token_id >= 0,
    )
    rows = encoded.select(F.col("doc_id").cast("bigint"), ids.alias("ids"))
    return rows.mapInArrow(decode_batches, "doc_id bigint, decoded string")


def build_chunk_cache(
    texts: DataFrame, tokenizer_file: Broadcast, cache_bytes: int
) -> dict[bytes, bytes]:
    """Map the most frequent repeated chunks in ``text``, up to ``cache_bytes`` in total, to their packed token ids."""
    texts = texts.select("text")
    frequent_fingerprints = _find_frequent_fingerprints(texts, cache_bytes)
    if not len(frequent_fingerprints):
        return {}
    fingerprints_broadcast = texts.sparkSession.sparkContext.broadcast(
        frequent_fingerprints
    )

    def select_frequent_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        is_unseen = np.ones(len(fingerprints_broadcast.value), bool)
        for chunks, fingerprints in _iter_chunks(batches):
            indices = find_sorted(fingerprints_broadcast.value, fingerprints)
            new_chunks = {
                indices[i]: chunks[i]
                for i in np.flatnonzero((indices >= 0) & is_unseen[indices])
            }
            is_unseen[list(new_chunks)] = False
            yield pa.record_batch({"chunk": pa.array(new_chunks.values(), pa.binary())})

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches, "chunk"):
            encoder = encoder or ChunkEncoder(_load_tokenizer(tokenizer_file), {})
            yield batch.append_column(
                "ids", pa.array(encoder.encode_apart(batch["chunk"].to_pylist()).pack())
            )

    chunks = texts.mapInArrow(select_frequent_chunks, "chunk binary").distinct()
    encoded = chunks.mapInArrow(encode_chunks, "chunk binary, ids binary").toArrow()
    return dict(zip(encoded["chunk"].to_pylist(), encoded["ids"].to_pylist()))


def _find_frequent_fingerprints(texts: DataFrame, cache_bytes: int) -> np.ndarray:
    """Return the sorted fingerprints of the most frequent repeated chunks that fit in ``cache_bytes``.

    Chunks are selected by frequency tier to avoid a global sort.
    """

    def fingerprint_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunks, fingerprints in _iter_chunks(batches):
            yield pa.record_batch(
                {
                    "fingerprint": fingerprints,
                    "size": pa.array(map(len, chunks), pa.int64()),
                }
            )

    counts = (
        texts.mapInArrow(fingerprint_chunks, "fingerprint bigint, size bigint")
        .groupBy("fingerprint", "size")
        .count()
    )
    tier = 16 * F.floor(2 * F.log2("count")) + F.pmod("fingerprint", F.lit(16))
    with scratch_scope():
        repeated = materialize(counts.where("count > 1").withColumn("tier", tier))
        tiers = sorted(
            repeated.groupBy("tier")
            .agg(F.sum(F.col("size") + _CACHE_ENTRY_BYTES))
            .collect(),
            reverse=True,
        )
        num_cached_tiers = np.cumsum([size for _, size in tiers]).searchsorted(
            cache_bytes, "right"
        )
        if not num_cached_tiers:
            return np.empty(0, np.int64)
        selected = repeated.where(F.col("tier") >= tiers[num_cached_tiers - 1].tier)
        return np.sort(
            selected.select("fingerprint").toArrow()["fingerprint"].to_numpy()
        )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[bytes], np.ndarray]]:
    for batch in split_batches(batches):
        data, text_bounds = text_bytes(batch["text"])
        chunks = split(data, chunk_bounds(data, text_bounds))
        yield chunks, np.fromiter(
            map(xxhash.xxh3_64_intdigest, chunks), np.uint64, len(chunks)
        ).view(np.int64)


def _load_tokenizer(tokenizer_file: Broadcast) -> Tokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(tokenizer_file.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    per_word_tokens = ChunkEncoder(tokenizer, {}).encode(pa.array([_PROBE_TEXT]))
    return (
        per_word_tokens.ids.tolist()
        == tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    )


def _make_decoder(tokenizer: Tokenizer) -> Callable[[pa.ListArray], pa.Array]:
    """Return a function that decodes lists of token ids.

    A tokenizer without a decoder joins its tokens with spaces, which is much faster to do in Arrow.
    """

    def decode_with_tokenizer(ids: pa.ListArray) -> pa.Array:
        return pa.array(
            tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False),
            pa.string(),
        )

    if tokenizer.decoder is not None:
        return decode_with_tokenizer
    vocab = pa.array(
        map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())), pa.string()
    )

    def decode_with_arrow(ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        if vocab.null_count or flat_ids.to_numpy().max(initial=0) >= len(vocab):
            return decode_with_tokenizer(ids)
        bounds = ids.offsets.to_numpy()
        return pc.binary_join(
            pa.ListArray.from_arrays(bounds - bounds[0], vocab.take(flat_ids)), " "
        )

    return decode_with_arrow
