"""Smith-Waterman local alignment of word sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The best alignment score and the aligned word range ``[start, end)`` in the passage."""

    points: int
    start: int
    end: int


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment, using memory linear in the passage length.

    A forward pass finds the end of the alignment, and a reverse pass from there finds its start.
    """
    score, item_end, end = _find_best_cell(item, passage)
    _, _, length = _find_best_cell(item[:item_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)


def _find_best_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the value, row and column of the first maximum in the scoring matrix."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    scores = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for row, word in enumerate(item, 1):
        diagonal = scores[:-1] + np.where(passage == word, MATCH, MISMATCH)
        scores[1:] = np.maximum(np.maximum(diagonal, scores[1:] + GAP), 0)
        # The gap penalty is linear, so all horizontal gaps reduce to one cumulative maximum.
        scores = np.maximum.accumulate(scores - gap_penalties) + gap_penalties
        column = int(scores.argmax())
        if scores[column] > best[0]:
            best = (int(scores[column]), row, column)
    return best
