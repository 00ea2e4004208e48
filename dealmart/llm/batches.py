"""Utilities for processing a task's Arrow batches as flat NumPy arrays.

Variable-length sequences are concatenated into one array. Their ``bounds`` are Arrow-style offsets: the start of
each sequence, followed by the end of the last.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Intermediate arrays are several times the size of the text, and are fastest when they fit in the CPU cache.
_BATCH_BYTES = 2 * 1024 * 1024
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of the Arrow batches sent to Python workers, unless the session already sets a limit.

    By default a batch can reach 64 MB, and both the JVM and Python keep several off-heap copies of it.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _BATCH_BYTES)


def split_batches(
    batches: Iterable[pa.RecordBatch], text_column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about 2 MB of text. A single text is never split."""
    # Share NumPy's allocator, so that memory freed by either library is returned to the OS after each slice.
    pa.set_memory_pool(pa.system_memory_pool())
    for batch in batches:
        sizes = pc.binary_length(batch[text_column]).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_bounds(lengths_to_bounds(sizes)[:-1] // _BATCH_BYTES)
        ):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their bounds. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        data[bounds[0] : bounds[-1]].to_pybytes() if data else b""
    ), bounds - bounds[0]


def byte_windows(data: bytes) -> np.ndarray:
    """Return the 8-byte sliding window at each offset as a uint64, zero-padded at the end of the data."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def lengths_to_bounds(lengths: Iterable[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sequence_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one index array."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in all columns."""
    is_bound = np.ones(len(columns[0]) + 1, bool)
    is_bound[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_bound)


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in an ascending array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = sorted_values.searchsorted(targets).clip(max=len(sorted_values) - 1)
    return np.where(sorted_values[indices] == targets, indices, -1)


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array, reinterpreting uint64 hashes as int64 because Spark has no unsigned integers."""
    return pa.ListArray.from_arrays(
        bounds, values.view(np.int64) if values.dtype == np.uint64 else values
    )


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and bounds of a list column. Null lists are treated as empty."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_bounds(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def split(values: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    return [values[start:end] for start, end in pairwise(bounds.tolist())]
