"""Tokenize batches of text into words and compute 64-bit hashes of words and n-grams."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from dealmart.llm.batches import byte_windows, text_bytes


def _build_byte_lookup(pattern: bytes) -> bytes:
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


# Lookup tables of the bytes allowed in a word after ASCII lowercasing. Both include all non-ASCII bytes.
NON_SPACE = _build_byte_lookup(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _build_byte_lookup(rb"[0-9a-z\x80-\xFF]")

# An odd constant with well-distributed bits; multiplying by it propagates every input bit into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORIZED_WORD_BYTES = 48


class Words(NamedTuple):
    """A tokenized batch: word hashes in order, their byte offsets in ``data``, and each text's word index bounds."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: bytes


def find_words(texts: pa.Array, byte_lookup: bytes) -> Words:
    """Lowercase ASCII letters and extract maximal runs of bytes allowed by ``byte_lookup``. Nulls yield no words."""
    data, text_bounds = text_bytes(texts)
    data = data.lower()
    is_word_byte = np.frombuffer(b"\0" + data.translate(byte_lookup) + b"\0", bool)
    prev_in_word = is_word_byte[:-1]
    next_in_word = is_word_byte[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[text_bounds] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    return Words(
        _hash_words(data, starts, ends - starts),
        starts,
        ends,
        starts.searchsorted(text_bounds),
        data,
    )


def ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` consecutive word hashes."""
    n_ngrams = max(0, len(word_hashes) - ngram_size + 1)
    hashes = word_hashes[:n_ngrams].copy()
    for offset in range(1, ngram_size):
        hashes *= HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + n_ngrams]
    return hashes


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash words in vectorized 8-byte chunks, falling back to per-word xxHash for the few very long ones."""
    windows = byte_windows(data)
    hashes = _mix_bits(
        lengths.view(np.uint64) * HASH_MULTIPLIER
        ^ (windows[starts] & _LOW_BYTE_MASKS[lengths.clip(max=8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORIZED_WORD_BYTES, 8):
        bytes_left = lengths[pending] - offset
        hashes[pending] = _mix_bits(
            hashes[pending]
            ^ (
                windows[starts[pending] + offset]
                & _LOW_BYTE_MASKS[bytes_left.clip(max=8)]
            )
        )
        pending = pending[bytes_left > 8]
    for word_index, start, length in zip(
        pending, starts[pending].tolist(), lengths[pending].tolist()
    ):
        hashes[word_index] = xxhash.xxh3_64_intdigest(data[start : start + length])
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values ^= values >> 32
        values *= HASH_MULTIPLIER
    values ^= values >> 29
    return values
