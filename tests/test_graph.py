"""Compare graph algorithms with dense linear algebra and union-find reference implementations."""

from __future__ import annotations

import random
from unittest import mock

import numpy as np
import pytest

from dealmart.definitions import get_definition_sql
from dealmart.operators import graph
from dealmart.reports.queries import (
    expected_value_by_owner,
    handoff_network_rank,
    stage_win_probability,
)
from tests.comparison import run_sql
from tests.helpers import frame, get_executed_plan


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    chain = rng.sample(range(1000, 2000), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, spoke) for spoke in range(400, 480)],
        (3, 3),
        (4, 5),
        (5, 4),
        (-1, 5),
    ]
    parents = {}

    def find_root(node):
        return (
            node if parents.setdefault(node, node) == node else find_root(parents[node])
        )

    for source, target in edges:
        min_root, max_root = sorted((find_root(source), find_root(target)))
        parents[max_root] = min_root
    actual = graph.connected_components(
        frame(spark, edges, "a bigint, b bigint")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, find_root(node)) for node in parents if find_root(node) != node
    )


def exact_page_rank(edges):
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / len(nodes)
    )
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return {
        node: row
        for node, *row in zip(nodes, weights.sum(axis=0), out_weights[:, 0], scores)
    }


def assert_ranks(ranks_df, edges):
    actual = {node: row for node, *row in ranks_df.collect()}
    expected = exact_page_rank(edges)
    assert actual == {
        node: pytest.approx(row, rel=1e-7) for node, row in expected.items()
    }


def test_handoff_rank_matches_exact_page_rank(spark, small_dir):
    pairs = run_sql(get_definition_sql("owner_handoffs"), small_dir).to_pylist()
    edges = [
        (pair["from_owner_id"], pair["to_owner_id"], pair["handoffs"]) for pair in pairs
    ]
    assert_ranks(handoff_network_rank(spark, small_dir), edges)


def test_page_rank_with_skewed_source_and_dangling_nodes(strained):
    edges = [(0, target, target) for target in range(1, 60)] + [
        (1, 2, 3),
        (2, 3, 1),
        (2, 0, 1),
        (70, 0, 5),
    ]
    assert_ranks(
        graph.page_rank(
            frame(strained, edges, "source bigint, target bigint, weight bigint")
        ),
        edges,
    )


def test_absorption_with_cycles_closed_classes_and_dangling_states(spark):
    # States 4 and 5 transition only to each other, and state 6 has no outgoing transitions.
    transitions = [
        (1, 2, 0.5),
        (1, 4, 0.25),
        (2, 1, 0.2),
        (2, None, 0.5),
        (2, 6, 0.1),
        (4, 5, 1.0),
        (5, 4, 1.0),
    ]
    actual = dict(
        graph.absorption_probabilities(
            frame(spark, transitions, "state int, next_state int, share double")
        ).collect()
    )
    assert actual == {
        1: pytest.approx(0.25 / 0.9, rel=1e-9),
        2: pytest.approx(0.5 / 0.9, rel=1e-9),
        4: 0.0,
        5: 0.0,
    }


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_win_probability_matches_fixed_point_iteration(request, spark, data):
    data_dir = request.getfixturevalue(data)
    stays = run_sql(get_definition_sql("deal_stage_stays"), data_dir).to_pylist()
    transitions = run_sql(
        get_definition_sql("stage_transition_matrix"), data_dir
    ).to_pylist()
    win_probs = {str(stay["stage_id"]): 0.0 for stay in stays}
    for _ in range(3000):
        previous_probs = {**win_probs, "won": 1.0, "lost": 0.0}
        win_probs = dict.fromkeys(win_probs, 0.0)
        for transition in transitions:
            win_probs[str(transition["stage_id"])] += (
                transition["share"] * previous_probs[transition["target"]]
            )
    expected = {}
    for stage, win_prob in win_probs.items():
        endings = [stay["ending"] for stay in stays if str(stay["stage_id"]) == stage]
        ongoing_count = endings.count("ongoing")
        expected[int(stage)] = pytest.approx(
            [
                len(endings) - ongoing_count,
                win_prob,
                ongoing_count,
                ongoing_count * win_prob,
            ],
            rel=1e-9,
        )
    assert {
        stage: row for stage, *row in stage_win_probability(spark, data_dir).collect()
    } == expected


def test_expected_value_weights_open_deals_by_stage_win_probability(spark, awkward_dir):
    win_probs = dict(
        stage_win_probability(spark, awkward_dir)
        .select("stage_id", "win_probability")
        .collect()
    )
    rows_by_owner = {}
    for deal in run_sql(get_definition_sql("valued_deals"), awkward_dir).to_pylist():
        if deal["status"] == "open":
            amount = deal["amount"] or 0
            row = [
                1,
                deal["amount"] is not None,
                amount,
                amount * win_probs.get(deal["stage_id"], 0),
            ]
            rows_by_owner.setdefault(deal["owner_id"], []).append(row)
    expected = {
        owner: pytest.approx([*map(sum, zip(*rows))])
        for owner, rows in rows_by_owner.items()
    }
    assert {
        owner: row
        for owner, *row in expected_value_by_owner(spark, awkward_dir).collect()
    } == expected


@pytest.mark.parametrize("query", [handoff_network_rank, stage_win_probability])
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_page_rank_iterations_do_not_broadcast(spark):
    edges_df = frame(
        spark, [(1, 2, 1), (2, 3, 2)], "source bigint, target bigint, weight bigint"
    )
    with mock.patch.object(
        graph, "materialize", wraps=graph.materialize
    ) as materialize_spy:
        ranks_df = graph.page_rank(edges_df)
    assert not any(
        "Broadcast" in get_executed_plan(df)
        for df in [ranks_df, *[call.args[0] for call in materialize_spy.call_args_list]]
    )
