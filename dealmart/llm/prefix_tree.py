"""A prefix tree (trie) for set similarity search, over sets whose tokens follow one global order.

Near-duplicates share a long prefix, so its overlap with a probe set is computed once for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from dealmart.llm.batches import sequence_indices, split

# Visiting a node allocates one byte per (token, probe) pair, so longer labels are split across several nodes.
MAX_LABEL_TOKENS = 4096


class Sets(NamedTuple):
    """Sets of ascending token ids. ``sizes`` also counts tokens omitted because they are unique to one set."""

    tokens: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray


class Node(NamedTuple):
    """A compressed trie node: its edge label, the sets that end at it, and pruning bounds for its subtree."""

    label: np.ndarray
    ending: list[int]
    children: list
    longest_rest: int
    smallest_size: int


def build_tree(sets: Sets) -> Node:
    """Build the trie by sorting the sets lexicographically and splitting each range at its shortest common prefix."""
    paths = split(sets.tokens, sets.bounds)
    order = sorted(
        range(len(paths)), key=lambda set_idx: paths[set_idx].astype(">u4").tobytes()
    )
    lengths = np.diff(sets.bounds)[order]
    sizes = sets.sizes[order]
    prefix_lengths = np.array(
        [_common_prefix_length(paths[i], paths[j]) for i, j in pairwise(order)],
        np.int64,
    )
    roots: list[Node] = []
    stack = [(roots, 0, len(order), 0)]
    while stack:
        siblings, low, high, start = stack.pop()
        depth = prefix_lengths[low : high - 1].min(
            initial=min(lengths[low], start + MAX_LABEL_TOKENS)
        )
        child_low = low + np.count_nonzero(lengths[low:high] == depth)
        label = paths[order[low]][start:depth]
        node = Node(
            label,
            order[low:child_low],
            [],
            lengths[low:high].max() - depth,
            sizes[low:high].min(),
        )
        siblings.append(node)
        if child_low < high:
            split_points = (
                child_low
                + 1
                + np.flatnonzero(prefix_lengths[child_low : high - 1] == depth)
            )
            stack.extend(
                (node.children, *branch, depth)
                for branch in pairwise([child_low, *split_points, high])
            )
    return roots[0]


def find_similar_sets(
    indexed: Sets, probes: Sets, threshold: Fraction, first_token_mask: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield indices of indexed sets, each with the probes whose Jaccard similarity to it meets the threshold.

    All probes traverse the trie together, each with a running overlap. A probe is pruned from a subtree when its
    overlap plus the shorter of the two remaining lengths misses the threshold even for the subtree's smallest set.
    A pair is emitted only if its first common token is set in ``first_token_mask``.
    """
    vocab_size = len(first_token_mask)
    probe_ids = sequence_indices(probes.bounds)
    probe_bitmaps = np.zeros((vocab_size, (len(probes.sizes) + 7) // 8), np.uint8)
    np.add.at(
        probe_bitmaps,
        (probes.tokens, probe_ids // 8),
        (128 >> probe_ids % 8).astype(np.uint8),
    )
    sorted_keys = probe_ids * vocab_size + probes.tokens

    def is_similar(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )

    stack = [
        (
            build_tree(indexed),
            np.arange(len(probes.sizes)),
            np.zeros(len(probes.sizes), np.int64),
        )
    ]
    while stack:
        node, active, overlap = stack.pop()
        if len(node.label):
            membership = np.unpackbits(probe_bitmaps[node.label], axis=1)
            label_overlap = membership.sum(axis=0, dtype=np.int32)[active]
            is_first_match = (overlap == 0) & (label_overlap > 0)
            overlap = overlap + label_overlap
            rest = probes.bounds[active + 1] - sorted_keys.searchsorted(
                active * vocab_size + node.label[-1], "right"
            )
            keep = is_similar(
                overlap + np.minimum(rest, node.longest_rest),
                probes.sizes[active] + node.smallest_size,
            )
            keep[is_first_match] &= first_token_mask[
                node.label[membership[:, active[is_first_match]].argmax(axis=0)]
            ]
            active, overlap = active[keep], overlap[keep]
        if len(active):
            for set_idx in node.ending:
                yield set_idx, active[
                    is_similar(overlap, probes.sizes[active] + indexed.sizes[set_idx])
                ]
            stack.extend((child, active, overlap) for child in node.children)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = left[:length] != right[:length]
    return mismatches.argmax() if mismatches.any() else length
