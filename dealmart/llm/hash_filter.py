"""A blocked Bloom filter of 64-bit hashes, built with a Spark aggregation and probed in tasks with NumPy.

The leading bits of a hash select a 64-bit cell and the following bits select a few bit positions in that cell, so a
probe costs one memory access. The size is fixed: 32 MB if every cell is populated. With a million hashes, the false
positive rate is about 1 in 30,000.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CELL_BITS = 21
_CELL_SHIFT = 64 - _CELL_BITS
_BIT_INDEX_SHIFTS = [_CELL_SHIFT - 6 * i for i in range(1, 5)]


def broadcast_filter(
    df: DataFrame, hash_col: str, weight_col: str | None = None
) -> Broadcast:
    """Build a filter over ``hash_col`` and broadcast its populated cells, each with its max integer ``weight_col``."""
    one = F.lit(1).cast("bigint")
    bit_indices = [
        F.shiftrightunsigned(hash_col, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_INDEX_SHIFTS
    ]
    bits = [F.call_function("shiftleft", one, bit_idx) for bit_idx in bit_indices]
    bitmask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    by_cell = df.groupBy(F.shiftrightunsigned(hash_col, _CELL_SHIFT).cast("int"))
    cells = by_cell.agg(
        F.bit_or(bitmask), F.max(weight_col or F.lit(0)).cast("int")
    ).toArrow()
    return df.sparkSession.sparkContext.broadcast(
        [values.to_numpy() for values in cells.columns]
    )


class HashFilter:
    """A task-local copy of a broadcast Bloom filter."""

    def __init__(self, broadcast: Broadcast):
        cells, bitmasks, weights = broadcast.value
        self._marks = np.zeros(1 << _CELL_BITS, np.uint64)
        self._weights = np.zeros(1 << _CELL_BITS, np.int32)
        self._marks[cells], self._weights[cells] = bitmasks.view(np.uint64), weights

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of all hashes that are in the filter, plus a few false positives."""
        cells = self._marks[(hashes >> _CELL_SHIFT).view(np.int64)]
        indices = np.flatnonzero(cells)
        for shift in _BIT_INDEX_SHIFTS:
            indices = indices[
                cells[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
            ]
        return indices

    def weights(self, hashes: np.ndarray) -> np.ndarray:
        """Return an upper bound on the weight each hash was inserted with. Only meaningful for hashes in the filter."""
        return self._weights[hashes >> _CELL_SHIFT]
