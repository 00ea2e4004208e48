"""Split texts into content-defined chunks and merge the chunks' tokens into the encoding of the full text."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain, pairwise
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from dealmart.llm.batches import (
    lengths_to_bounds,
    byte_windows,
    concat_ranges,
    split,
    text_bytes,
)
from dealmart.llm.words import HASH_MULTIPLIER

# On average one in 2**_CUT_BITS positions is a boundary, giving chunks of about 512 bytes.
_CUT_BITS = 9
_MIN_CHUNK_BYTES = 32
_MEMO_BYTES = 2_500_000
_WORDS_PER_CALL = 128
_PUNCTUATION = ",.;:!?)"
_TOKEN_ID_DTYPE = np.dtype(np.int32)


class Tokens(NamedTuple):
    """The concatenated token ids of several text segments, with their bounds."""

    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def unpack(cls, packed: list[bytes]) -> Tokens:
        sizes = np.fromiter(map(len, packed), np.int64, len(packed))
        return cls(
            np.frombuffer(b"".join(packed), _TOKEN_ID_DTYPE),
            lengths_to_bounds(sizes // _TOKEN_ID_DTYPE.itemsize),
        )

    def pack(self) -> list[bytes]:
        return split(self.ids.tobytes(), self.bounds * _TOKEN_ID_DTYPE.itemsize)

    def part(self, start: int, end: int) -> Tokens:
        return Tokens(
            self.ids[self.bounds[start] : self.bounds[end]],
            self.bounds[start : end + 1] - self.bounds[start],
        )


def chunk_bounds(data: bytes, text_bounds: np.ndarray) -> np.ndarray:
    """Return chunk boundaries: between texts, and between characters where an 8-byte rolling hash is below a threshold.

    Boundaries depend only on nearby bytes, so a passage is chunked the same way regardless of its position.
    """
    candidates = np.flatnonzero(
        byte_windows(data) * HASH_MULTIPLIER < np.uint64(1 << 64 - _CUT_BITS)
    )
    candidates = candidates[np.frombuffer(data, np.uint8)[candidates] & 0xC0 != 0x80]
    bounds = np.union1d(candidates, text_bounds)
    return np.union1d(bounds[1:][np.diff(bounds) >= _MIN_CHUNK_BYTES], text_bounds)


class ChunkEncoder:
    """Encodes the batches of one task. ``known`` is a cache that maps chunks to their packed token ids."""

    def __init__(self, tokenizer: Tokenizer, known: Mapping[bytes, bytes]):
        self._tokenizer = tokenizer
        self._known = known
        self._seen_words = pa.array([], pa.large_string())
        self._seen_tokens = Tokens.unpack([])
        self._marks = _find_boundary_punctuation(tokenizer)
        self._separators = [
            (token.content, token_id)
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
            if not (
                token.lstrip or token.rstrip or token.single_word or token.normalized
            )
        ]

    def encode(self, texts: pa.Array) -> Tokens:
        """Encode texts chunk by chunk, producing exactly the same ids as tokenizing each text in full.

        A chunk boundary usually splits a word. Its two halves are re-encoded and compared with the end of the left
        chunk and the start of the right chunk. If they match, they are replaced with the tokens of the whole word.
        Otherwise, such as when a word extends beyond a chunk, the two chunks are merged and re-encoded. This
        repeats until every boundary is valid.
        """
        data, text_bounds = text_bytes(texts)
        word_bounds = _word_bounds(data, text_bounds)
        bounds = chunk_bounds(data, text_bounds)
        while True:
            splits = bounds[1:-1]
            starts = word_bounds[word_bounds.searchsorted(splits, "right") - 1]
            ends = word_bounds[word_bounds.searchsorted(splits)]
            word_fits = (starts >= bounds[:-2]) & (ends <= bounds[2:])
            starts = np.where(word_fits, starts, splits)
            ends = np.where(word_fits, ends, splits)
            chunks, left, right, whole_words = self._encode_chunks(
                data, bounds, (starts, splits), (splits, ends), (starts, ends)
            )
            token_splits = chunks.bounds[1:-1]
            is_valid = (
                word_fits
                & _ids_match_at(left, chunks, token_splits - np.diff(left.bounds))
                & _ids_match_at(right, chunks, token_splits)
            )
            if is_valid.all():
                break
            bounds = np.delete(bounds, 1 + np.flatnonzero(~is_valid))
        patched = _splice_patches(
            chunks, np.diff(left.bounds), np.diff(right.bounds), whole_words
        )
        return Tokens(patched.ids, patched.bounds[bounds.searchsorted(text_bounds)])

    def encode_apart(self, segments: list[bytes]) -> Tokens:
        """Encode each segment as an independent text, tokenizing each distinct word only once."""
        data = b"".join(segments)
        segment_bounds = lengths_to_bounds([len(segment) for segment in segments])
        bounds = _word_bounds(data, segment_bounds, self._marks)
        words = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        )
        indices = self._number_words(words)
        cached = self._seen_tokens
        counts = cached.bounds[indices + 1] - cached.bounds[indices]
        return Tokens(
            cached.ids[concat_ranges(cached.bounds[indices], counts)],
            lengths_to_bounds(counts)[bounds.searchsorted(segment_bounds)],
        )

    def _encode_chunks(
        self, data: bytes, bounds: np.ndarray, *spans: tuple[np.ndarray, np.ndarray]
    ) -> list[Tokens]:
        """Return the chunks' tokens, followed by the tokens for each ``(starts, ends)`` pair in ``spans``."""
        chunks = split(data, bounds)
        uncached = [
            chunk for chunk in dict.fromkeys(chunks) if chunk not in self._known
        ]
        groups = [
            uncached,
            *(
                [data[start:end] for start, end in np.column_stack(span).tolist()]
                for span in spans
            ),
        ]
        encoded = self.encode_apart(list(chain.from_iterable(groups)))
        uncached_tokens, *span_tokens = (
            encoded.part(*group)
            for group in pairwise(lengths_to_bounds(list(map(len, groups))))
        )
        packed = dict(zip(uncached, uncached_tokens.pack()))
        return [
            Tokens.unpack(
                [
                    packed[chunk] if chunk in packed else self._known[chunk]
                    for chunk in chunks
                ]
            ),
            *span_tokens,
        ]

    def _number_words(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any new words, and return each word's index in the word cache."""
        while self._seen_words.nbytes > _MEMO_BYTES:
            # Evict the newer half, since the earliest words tend to be the most frequent.
            self._seen_words = self._seen_words[: len(self._seen_words) // 2]
        num_cached = len(self._seen_words)
        dict_array = pa.concat_arrays([self._seen_words, words]).dictionary_encode()
        new_words = (
            dict_array.dictionary[num_cached:].to_numpy(zero_copy_only=False).tolist()
        )
        parts = [self._seen_tokens.part(0, num_cached)]
        parts += [
            self._encode_words(new_words[i : i + _WORDS_PER_CALL])
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        counts = np.concatenate([np.diff(part.bounds) for part in parts])
        self._seen_words = dict_array.dictionary
        self._seen_tokens = Tokens(
            np.concatenate([part.ids for part in parts]), lengths_to_bounds(counts)
        )
        return dict_array.indices.to_numpy()[num_cached:]

    def _encode_words(self, words: list[str]) -> Tokens:
        """Encode each word independently.

        Joining the words with a special token and encoding them as one text is faster, but only works if no word
        contains that token.
        """
        for separator, separator_id in self._separators:
            (encoding,) = self._tokenizer.encode_batch_fast(
                [separator.join([*words, ""])], add_special_tokens=False
            )
            ids = np.array(encoding.ids, _TOKEN_ID_DTYPE)
            ends = np.flatnonzero(ids == separator_id)
            if len(ends) == len(words):
                return Tokens(
                    ids[ids != separator_id], np.append(0, ends - np.arange(len(ends)))
                )
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                words, add_special_tokens=False
            )
        ]
        return Tokens(
            np.fromiter(chain.from_iterable(id_lists), _TOKEN_ID_DTYPE),
            lengths_to_bounds(list(map(len, id_lists))),
        )


def _find_boundary_punctuation(tokenizer: Tokenizer) -> bytes:
    """Return the punctuation that is always split from a preceding ASCII letter and appears in no added token."""
    if tokenizer.pre_tokenizer is None:
        return b""

    def pre_tokenize(text: str) -> list[str]:
        text = (
            text
            if tokenizer.normalizer is None
            else tokenizer.normalizer.normalize_str(text)
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def is_word_boundary(mark: str) -> bool:
        return all(
            pre_tokenize(letter + mark) == pre_tokenize(letter) + pre_tokenize(mark)
            for letter in ascii_letters
        )

    added_token_chars = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return "".join(
        mark
        for mark in _PUNCTUATION
        if mark not in added_token_chars and is_word_boundary(mark)
    ).encode()


def _word_bounds(
    data: bytes, text_bounds: np.ndarray, marks: bytes = b""
) -> np.ndarray:
    """Return safe tokenization boundaries: between texts, and at spaces or newlines not preceded by whitespace.

    In UTF-8, all non-ASCII whitespace has a lead byte of 0xC2 or 0xE1-0xE3. Punctuation in ``marks`` is also a
    boundary after an ASCII letter, which avoids re-encoding a word for each punctuation mark that can follow it.
    """
    padded = np.frombuffer(bytes(3) + data + bytes(1), np.uint8)
    offsets = np.flatnonzero(
        ((padded[3:] == 0x20) | (padded[3:] == 0x0A)) & (padded[2:-1] > 0x20)
    )
    is_bound = np.zeros(len(data) + 1, bool)
    is_bound[
        offsets[(padded[offsets + 1] != 0xC2) & (padded[offsets] - np.uint8(0xE1) > 2)]
    ] = True
    is_punctuation = np.frombuffer(
        data.translate(bytes(byte in marks for byte in range(256))), bool
    )
    offsets = np.flatnonzero(is_punctuation)
    is_bound[offsets[(padded[offsets + 2] | 0x20) - np.uint8(ord("a")) < 26]] = True
    is_bound[text_bounds] = True
    return np.flatnonzero(is_bound)


def _ids_match_at(segments: Tokens, chunks: Tokens, places: np.ndarray) -> np.ndarray:
    """Return whether each segment's ids match the chunk ids starting at its offset in ``places``."""
    is_mismatch = (
        chunks.ids.take(concat_ranges(places, np.diff(segments.bounds)), mode="clip")
        != segments.ids
    )
    return np.diff(lengths_to_bounds(is_mismatch)[segments.bounds]) == 0


def _splice_patches(
    chunks: Tokens, num_before: np.ndarray, num_after: np.ndarray, patches: Tokens
) -> Tokens:
    """Replace the ``num_before`` and ``num_after`` ids around each chunk boundary with its patch.

    Each patch is assigned to the left chunk.
    """
    starts = np.zeros((len(chunks.bounds) - 1, 2), np.int64)
    ends = starts.copy()
    starts[:, 0], ends[:, 0] = chunks.bounds[:-1], chunks.bounds[1:]
    starts[1:, 0] += num_after
    ends[:-1, 0] -= num_before
    starts[:-1, 1], ends[:-1, 1] = (
        len(chunks.ids) + patches.bounds[:-1],
        len(chunks.ids) + patches.bounds[1:],
    )
    ids = np.concatenate([chunks.ids, patches.ids])[
        concat_ranges(starts.ravel(), (ends - starts).ravel())
    ]
    return Tokens(ids, lengths_to_bounds((ends - starts).sum(axis=1)))
