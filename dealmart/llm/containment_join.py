"""Exact containment similarity join between many token sets and a few templates.

Containment is the fraction of a template's tokens present in a set. Token ids are ordered by ascending frequency.
The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from dealmart.llm.batches import (
    lengths_to_bounds,
    find_sorted,
    sequence_indices,
    concat_ranges,
    run_bounds,
)


class TemplateIndex:
    """An inverted index of template prefixes: the rarest tokens, at least one of which is in any matching set."""

    def __init__(
        self, templates: Sequence[Sequence[int]], vocab_size: int, threshold: Fraction
    ):
        self._vocabulary = vocab_size
        self._tokens = np.array(
            [token for tokens in templates for token in sorted(tokens)], np.int64
        )
        self._sizes = np.array([len(tokens) for tokens in templates], np.int64)
        self._bounds = lengths_to_bounds(self._sizes)
        self._needed = np.array(
            [math.ceil(len(tokens) * threshold) for tokens in templates], np.int64
        )
        template_ids = sequence_indices(self._bounds)
        suffix_lengths = self._bounds[template_ids + 1] - np.arange(len(template_ids))
        prefix_indices = np.flatnonzero(suffix_lengths >= self._needed[template_ids])
        prefix_indices = prefix_indices[self._tokens[prefix_indices].argsort()]
        self._posted = template_ids[prefix_indices]
        self._postings = self._tokens[prefix_indices].searchsorted(
            np.arange(vocab_size + 1)
        )

    def join(
        self, set_ids: np.ndarray, tokens: np.ndarray
    ) -> list[tuple[int, int, frozenset[int]]]:
        """Match token sets, given as parallel arrays of set ids and tokens, against the templates.

        Return ``(set_id, template_id, common_tokens)`` for each match, ordered by set id.
        """
        member_keys = np.sort(set_ids * self._vocabulary + tokens)
        member_keys = member_keys[run_bounds(member_keys)[:-1]]
        set_ids, tokens = np.divmod(member_keys, self._vocabulary)
        bounds = run_bounds(set_ids)

        # Prefix filter: look up each token in the prefix index.
        hit_counts = self._postings[tokens + 1] - self._postings[tokens]
        positions = np.repeat(np.arange(len(tokens)), hit_counts)
        template_ids = self._posted[concat_ranges(self._postings[tokens], hit_counts)]
        run_indices = sequence_indices(bounds)[positions]
        # Length filter: the set must be at least as large as the template's required overlap.
        mask = np.diff(bounds)[run_indices] >= self._needed[template_ids]
        positions, template_ids, run_indices = (
            positions[mask],
            template_ids[mask],
            run_indices[mask],
        )
        # Positional filter: enough tokens must remain from the first common token onward.
        mask = bounds[run_indices + 1] - positions >= self._needed[template_ids]
        candidates = np.unique(
            np.column_stack([set_ids[positions[mask]], template_ids[mask]]), axis=0
        )

        set_ids, template_ids = candidates.T
        template_tokens = self._tokens[
            concat_ranges(self._bounds[template_ids], self._sizes[template_ids])
        ]
        pair_bounds = lengths_to_bounds(self._sizes[template_ids])
        in_set = (
            find_sorted(
                member_keys,
                set_ids[sequence_indices(pair_bounds)] * self._vocabulary
                + template_tokens,
            )
            >= 0
        )
        common_tokens, pair_bounds = (
            template_tokens[in_set].tolist(),
            lengths_to_bounds(in_set)[pair_bounds],
        )
        return [
            (
                int(set_ids[i]),
                int(template_ids[i]),
                frozenset(common_tokens[pair_bounds[i] : pair_bounds[i + 1]]),
            )
            for i in np.flatnonzero(np.diff(pair_bounds) >= self._needed[template_ids])
        ]
