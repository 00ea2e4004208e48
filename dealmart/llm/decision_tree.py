"""A small yes-or-no classification tree, grown by Gini impurity, that tasks can apply to NumPy rows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """Rows whose ``feature`` is at most ``threshold`` go to ``low``, the others to ``high``. A leaf is its answer."""

    feature: int
    threshold: float
    low: Split | bool
    high: Split | bool


def fit_tree(
    features: np.ndarray, answers: np.ndarray, depth: int, min_leaf: int
) -> Split | bool:
    """Grow greedily. Of equally good splits the first feature wins, and a tied or empty leaf answers yes."""
    total, yes = len(answers), int(answers.sum())
    majority = 2 * yes >= total
    if depth == 0 or yes in (0, total):
        return majority
    order = features.argsort(axis=0, kind="stable").T
    values = np.sort(features, axis=0).T
    low_rows = np.arange(1, total)
    low_yes = answers[order].cumsum(axis=1)[:, :-1]
    high_rows = total - low_rows
    high_yes = yes - low_yes
    impurity = low_yes * (1 - low_yes / low_rows) + high_yes * (
        1 - high_yes / high_rows
    )
    impurity[
        (values[:, 1:] == values[:, :-1]) | (np.minimum(low_rows, high_rows) < min_leaf)
    ] = np.inf
    if np.isinf(impurity).all():
        return majority
    feature, place = np.unravel_index(impurity.argmin(), impurity.shape)
    threshold = float(values[feature, place : place + 2].mean())
    is_low = features[:, feature] <= threshold
    low, high = (
        fit_tree(features[side], answers[side], depth - 1, min_leaf)
        for side in (is_low, ~is_low)
    )
    return low if low == high else Split(int(feature), threshold, low, high)


def predict(tree: Split | bool, features: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    is_low = features[:, tree.feature] <= tree.threshold
    return np.where(is_low, predict(tree.low, features), predict(tree.high, features))
