"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dealmart.llm import near_duplicates
from dealmart.llm.batches import lengths_to_bounds
from dealmart.llm.near_duplicates import drop_near_duplicates, jaccard_groups
from dealmart.llm.prefix_tree import (
    MAX_LABEL_TOKENS,
    Sets,
    build_tree,
    find_similar_sets,
)
from tests.comparison import to_sorted_tuples
from tests.helpers import frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    apply_random_edits,
    generate_words,
    generate_text,
)


def brute_force_groups(texts, width, threshold):
    shingle_sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(bool(words), len(words) - width + 1))
            }
        )
    links = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j and left and len(left & right) >= threshold * len(left | right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    component_ids = list(range(len(shingle_sets)))
    while component_ids != (
        updated_ids := [
            min(component_ids[j] for j in [i, *neighbors])
            for i, neighbors in enumerate(links)
        ]
    ):
        component_ids = updated_ids
    return [
        (i, len(shingle_sets[i]), component_ids[i], len(links[i]))
        for i in range(len(shingle_sets))
    ]


def make_near_duplicate_corpus():
    """Build a corpus with near and exact duplicates, chained edits, shared boilerplate and small-vocabulary texts."""
    rng = random.Random(5)
    base = generate_words(rng, 90)
    footer = generate_text(1, 30)
    chain_words = generate_words(rng, 120)
    texts = [
        " ".join(apply_random_edits(rng, base, rng.randint(0, 3))) for _ in range(120)
    ]
    for _ in range(30):
        texts.append(" ".join(chain_words := apply_random_edits(rng, chain_words, 2)))
    texts += [f"{generate_text(seed, seed % 25)} {footer}" for seed in range(10, 70)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(80)]
    texts += [generate_text(2, 40)] * 150 + [
        generate_text(2, 40).upper().replace(" ", "\n\t"),
        generate_text(3, 60),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    # Templated texts with too many unique words to match each other, with and without the bare template.
    texts += [
        f"{generate_text(template_seed, 40)} {generate_text(100 * template_seed + seed, 5)}"
        for template_seed in (4, 5)
        for seed in range(30)
    ] + [generate_text(4, 40)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("session", "width", "threshold", "block_sets"),
    [
        ("spark", 4, "0.85", 512),
        ("strained", 5, "0.8", 16),
        ("spark", 2, "0.5", 40),
        ("spark", 3, "1", 512),
    ],
)
def test_groups_and_link_counts_match_brute_force(
    request, session, width, threshold, block_sets
):
    texts = make_near_duplicate_corpus()
    groups_df = jaccard_groups(
        documents(request.getfixturevalue(session), texts),
        width,
        float(threshold),
        block_sets,
    )
    assert to_sorted_tuples(groups_df) == brute_force_groups(
        texts, width, Fraction(threshold)
    )


@pytest.mark.parametrize(("width", "threshold"), [(5, "0.8"), (3, "0.9")])
def test_groups_match_brute_force_when_skipping_connected_pairs(
    spark, width, threshold
):
    texts = make_near_duplicate_corpus()
    groups_df = jaccard_groups(
        documents(spark, texts),
        width,
        float(threshold),
        block_sets=3,
        count_links=False,
    )
    assert to_sorted_tuples(groups_df) == [
        row[:3] for row in brute_force_groups(texts, width, Fraction(threshold))
    ]


def test_large_near_duplicate_cluster_is_grouped_with_linear_work(spark):
    words = generate_text(1, 200).split()
    texts = [
        " ".join("x" if i in pair else word for i, word in enumerate(words))
        for pair in combinations(range(0, 200, 5), 2)
    ]
    replication_factors = []
    original_tiles = near_duplicates._tiles

    def tiles_spy(*args):
        replication_factors.append(
            original_tiles(*args)
            .groupBy("leader", "set_id")
            .count()
            .agg(F.avg("count"))
            .first()[0]
            or 0
        )
        return original_tiles(*args)

    with mock.patch.object(near_duplicates, "_tiles", tiles_spy):
        groups_df = jaccard_groups(
            documents(spark, texts), block_sets=20, count_links=False
        )
    assert to_sorted_tuples(groups_df.groupBy("component_id").count()) == [
        (0, len(texts))
    ]
    assert sum(replication_factors) < 3


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = generate_text(7, 23).split()
    long_text = generate_text(8, 150_000)
    texts = [
        " ".join(words),
        " ".join(words[:20]),
        " ".join(words[4:]),
        long_text,
        f"{long_text} end",
        f"{long_text} {generate_text(9, 60_000)}",
    ]
    actual = to_sorted_tuples(
        jaccard_groups(documents(spark, texts), width=4, threshold=0.85)
    )
    assert [row[2:] for row in actual] == [
        (0, 1),
        (0, 1),
        (2, 0),
        (3, 1),
        (3, 1),
        (5, 0),
    ]


def test_texts_from_same_template_skip_pairwise_comparison(strained):
    templated_text = F.concat_ws(
        " ", F.lit(generate_text(1, 50)), "id", F.lit(generate_text(2, 50))
    )
    with mock.patch.object(near_duplicates, "_link_blocks", None):
        groups_df = jaccard_groups(
            strained.range(20_000).select(
                F.col("id").alias("doc_id"), templated_text.alias("text")
            )
        )
    assert to_sorted_tuples(groups_df.groupBy("component_id", "n_links").count()) == [
        (0, 19_999, 20_000)
    ]


def test_handles_null_and_duplicate_ids(spark):
    text_a = generate_text(1, 80)
    text_b = generate_text(2, 80)
    rows = [
        (None, text_a),
        (-(2**63), text_a),
        (-(2**63), text_a),
        (2**63 - 1, f"{text_a} more"),
        (2**63 - 1, text_b),
        (4, f"so {text_b}"),
    ]
    actual = to_sorted_tuples(
        jaccard_groups(frame(spark, rows, "doc_id bigint, text string")).drop(
            "n_shingles"
        )
    )
    min_id, max_id = -(2**63), 2**63 - 1
    assert actual == [
        (None, None, 0),
        (min_id, min_id, 2),
        (min_id, min_id, 2),
        (4, 4, 1),
        (max_id, min_id, 2),
        (max_id, 4, 1),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a = generate_text(1, 80)
    text_b = generate_text(2, 80)
    rows = [
        (3, text_a, "a"),
        (1, f"{text_a} more", "b"),
        (5, text_b, "c"),
        (5, text_b, "c"),
        (6, None, "d"),
        (None, text_a, "e"),
    ]
    deduplicated_df = drop_near_duplicates(
        frame(spark, rows, "doc_id bigint, text string, stays string")
    )
    assert to_sorted_tuples(deduplicated_df) == [rows[5], rows[1], rows[2], rows[4]]


def as_sets(token_sets, n_unshared_tokens):
    tokens = np.array(
        [token for token_set in token_sets for token in sorted(token_set)]
    )
    lengths = np.array(list(map(len, token_sets)))
    return Sets(tokens, lengths_to_bounds(lengths), lengths + n_unshared_tokens)


TOKEN_SETS = st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1, max_size=12)


@settings(deadline=None)
@given(
    TOKEN_SETS,
    TOKEN_SETS,
    st.integers(0, 1),
    st.integers(1, 10),
    st.lists(st.booleans(), min_size=8, max_size=8),
)
def test_prefix_tree_finds_pairs_with_first_shared_token_in_mask(
    indexed_sets, probe_sets, n_unshared_tokens, threshold_tenths, token_mask
):
    matches = find_similar_sets(
        as_sets(indexed_sets, n_unshared_tokens),
        as_sets(probe_sets, 0),
        Fraction(threshold_tenths, 10),
        np.array(token_mask),
    )
    assert sorted((i, j) for i, probe_ids in matches for j in probe_ids) == [
        (i, j)
        for i, left in enumerate(indexed_sets)
        for j, right in enumerate(probe_sets)
        if 10 * len(left & right)
        >= threshold_tenths * (len(left | right) + n_unshared_tokens)
        and token_mask[min(left & right)]
    ]


def test_common_prefix_is_stored_once():
    root = build_tree(as_sets([{1, 2, 3, 4}, {1, 2, 3, 5, 6}, {1, 2, 3}], 0))
    assert (
        root.label.tolist(),
        root.ending,
        root.longest_rest,
        root.smallest_size,
    ) == ([1, 2, 3], [2], 2, 3)
    assert sorted(child.label.tolist() for child in root.children) == [[4], [5, 6]]


def test_long_paths_are_split_at_max_label_length():
    size = 3 * MAX_LABEL_TOKENS
    paths = [
        np.arange(size),
        np.arange(size - 9),
        np.arange(2 * MAX_LABEL_TOKENS),
        np.arange(5, size),
    ]
    sizes = np.array(list(map(len, paths)))
    sets = Sets(np.concatenate(paths), lengths_to_bounds(sizes), sizes)
    nodes = [build_tree(sets)]
    for node in nodes:
        assert len(node.label) <= MAX_LABEL_TOKENS
        nodes.extend(node.children)
    matches = find_similar_sets(sets, sets, Fraction("0.8"), np.ones(size, bool))
    assert {set_id: probe_ids.tolist() for set_id, probe_ids in matches} == {
        0: [0, 1, 3],
        1: [0, 1, 3],
        2: [2],
        3: [0, 1, 3],
    }
