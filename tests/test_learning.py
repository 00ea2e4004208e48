"""Tests for the ML models: holdout accuracy, data leakage and insufficient training data."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from dealmart.definitions import get_definition_sql
from dealmart.learning import queries
from dealmart.learning.checkpoints import deal_checkpoints
from dealmart.learning.deal_predictions import predict_close_times, predict_wins
from dealmart.models.catalog import Catalog
from tests.comparison import run_sql, to_sorted_tuples
from tests.helpers import at
from tests.made_up import HANDWRITTEN_TABLES, write_extracts


@pytest.fixture(scope="module")
def held_out(medium_dir):
    """Return the checkpoint and outcome of each deal that started in 2024 or later and was open at its checkpoint."""
    outcomes = {
        row["deal_id"]: row
        for row in run_sql(get_definition_sql("deal_outcomes"), medium_dir).to_pylist()
    }
    deals = {}
    for version in run_sql(
        get_definition_sql("deal_state_history"), medium_dir
    ).to_pylist():
        outcome = outcomes[version["deal_id"]]
        checkpoint = outcome["first_change_at"] + timedelta(days=21)
        valid_at_checkpoint = version["valid_from"] <= checkpoint and (
            not version["valid_to"] or checkpoint < version["valid_to"]
        )
        if (
            valid_at_checkpoint
            and version["status"] == "open"
            and outcome["first_change_at"] >= at("2024-01-01")
        ):
            deals[version["deal_id"]] = checkpoint, outcome
    return deals


def collect_predictions(spark, data_dir):
    catalog = Catalog.open(spark, data_dir)
    checkpoints = deal_checkpoints(
        catalog.custom_log, catalog["stg_activities"], at("2024-01-01")
    )
    return [
        [row[-1] for row in to_sorted_tuples(predict(checkpoints))]
        for predict in (predict_wins, predict_close_times)
    ]


def test_no_data_leakage_from_after_training_cutoff_or_checkpoint(
    spark, tmp_path_factory
):
    rng = random.Random(9)
    past_tables, future_tables = (
        {"raw_deal_changes": [], "raw_activity": []} for _ in range(2)
    )
    for deal_id in range(80):
        started_at = at("2023-06-01") if deal_id < 60 else at("2024-02-01")

        def add_events(tables, day_offset, field, value):
            event_time = (started_at + timedelta(days=day_offset)).isoformat()
            tables["raw_deal_changes"].append(
                (str(deal_id), event_time, field, str(value))
            )
            tables["raw_activity"] += [
                ("1", "call", "1", str(deal_id), "True", event_time)
            ] * rng.randrange(3)

        add_events(past_tables, 0, "channel", rng.randrange(3))
        add_events(past_tables, rng.randrange(22), "stage_id", rng.randrange(1, 9))
        if deal_id < 50:
            add_events(
                past_tables,
                rng.randrange(22, 90),
                *rng.choice([("stage_id", 10), ("lost_reason", 1)]),
            )
        for field in ("deal_value", "channel", rng.choice(["stage_id", "lost_reason"])):
            add_events(
                future_tables, 214 if deal_id < 60 else 21.5, field, rng.choice([3, 10])
            )
    combined_tables = {
        name: past_tables[name] + future_tables[name] for name in past_tables
    }
    without_future = collect_predictions(
        spark, write_extracts(tmp_path_factory.mktemp("past"), past_tables)
    )
    with_future = collect_predictions(
        spark, write_extracts(tmp_path_factory.mktemp("both"), combined_tables)
    )
    assert np.ptp(without_future, axis=1).all()
    np.testing.assert_allclose(with_future, without_future, rtol=1e-6)


def test_models_learn_high_cardinality_channel_feature(spark, tmp_path):
    changes = []
    for deal_id in range(120):
        closing_change = (
            ("2023-02-01", "stage_id", "10")
            if deal_id % 2
            else ("2023-06-01", "lost_reason", "1")
        )
        changes += [
            (str(deal_id), "2023-01-01", "channel", f"source {deal_id % 30}"),
            (str(deal_id), *closing_change),
        ]
    changes += [
        (str(1000 + i), "2024-02-01", "channel", f"source {i}") for i in range(30)
    ]
    win_probs, days_to_close = np.array(
        collect_predictions(
            spark, write_extracts(tmp_path, {"raw_deal_changes": changes})
        )
    )
    assert win_probs[1::2].min() > 0.8 > 0.2 > win_probs[::2].max()
    assert days_to_close[1::2].max() < 20 < 100 < days_to_close[::2].min()


def test_empty_training_set_returns_default_predictions(spark, handmade_dir):
    assert collect_predictions(spark, handmade_dir) == [[0.5], [0.0]]


def test_single_training_example_fits_duration_but_keeps_default_win_probability(
    spark, tmp_path
):
    training_changes = [
        ("1", "2023-01-01", "stage_id", "1"),
        ("1", "2023-01-31", "stage_id", "10"),
    ]
    data_dir = write_extracts(
        tmp_path,
        {"raw_deal_changes": HANDWRITTEN_TABLES["raw_deal_changes"] + training_changes},
    )
    assert collect_predictions(spark, data_dir) == [[0.5], [pytest.approx(9)]]


def known_activities(data_dir):
    type_keys = set(
        run_sql(get_definition_sql("dim_activity_types"), data_dir)[
            "activity_type_key"
        ].to_pylist()
    ) - {None}
    activities = run_sql(get_definition_sql("stg_activities"), data_dir).to_pylist()
    return [row for row in activities if row["activity_type_label"] in type_keys]


def test_segments_form_compact_converged_clusters(spark, medium_dir):
    counts = Counter(
        (row["user_id"], row["activity_type_label"])
        for row in known_activities(medium_dir)
    )
    labels = sorted({label for _, label in counts})
    count_vectors = {
        user: np.array([counts[user, label] for label in labels])
        for user, _ in counts
        if user is not None
    }
    users, totals, segments, distances = map(
        np.array,
        zip(*to_sorted_tuples(queries.rep_activity_segments(spark, medium_dir))),
    )
    assert dict(zip(users, totals)) == {
        user: vector.sum()
        for user, vector in count_vectors.items()
        if vector.sum() >= 20
    }
    assert set(segments) == {1, 2, 3, 4}
    features = np.array(
        [count_vectors[user] / count_vectors[user].sum() for user in users]
    )
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in (1, 2, 3, 4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        distances, squared_distances[np.arange(len(users)), segments - 1]
    )
    assert (squared_distances.argmin(axis=1) + 1 == segments).all()
    assert distances.sum() <= 0.45 * ((features - features.mean(axis=0)) ** 2).sum()


def test_identical_activity_distributions_form_a_single_segment(spark, tmp_path):
    activities = [
        ("1", activity_type, user, "1", "True", None)
        for user in "122"
        for activity_type in ("call", "fax") * 10
    ]
    data_dir = write_extracts(
        tmp_path, {**HANDWRITTEN_TABLES, "raw_activity": activities}
    )
    assert to_sorted_tuples(queries.rep_activity_segments(spark, data_dir)) == [
        (1, 20, 1, 0.0),
        (2, 40, 1, 0.0),
    ]


def test_forecast_outperforms_trailing_mean_baseline(spark, medium_dir):
    start = date(2024, 11, 4)
    activities = [
        row for row in known_activities(medium_dir) if row["activity_timestamp"]
    ]
    counts = Counter(
        (row["activity_type_label"], (row["activity_timestamp"].date() - start).days)
        for row in activities
    )
    expected = [
        (
            label,
            start + timedelta(days=day),
            counts[label, day],
            sum(counts[label, d] for d in range(-28, 0)) / 28,
        )
        for label in sorted({label for label, day in counts if day < 0})
        for day in range(28)
    ]
    forecast_rows = to_sorted_tuples(
        queries.activity_volume_forecast(spark, medium_dir)
    )
    assert [row[:4] for row in forecast_rows] == expected
    actual, baseline, forecast = np.array([row[2:] for row in forecast_rows]).T
    assert (forecast >= 0).all()
    assert np.abs(actual - forecast).sum() <= 0.8 * np.abs(actual - baseline).sum()


def test_forecast_captures_weekly_seasonality_and_ignores_future_data(spark, tmp_path):
    mondays = [
        (date(2024, 11, 4) - timedelta(weeks=week)).isoformat() for week in range(1, 9)
    ]
    activities = [
        ("1", "call", "1", "1", "True", day)
        for day in mondays * 3 + ["2024-11-04", "2024-11-05"] * 50
    ]
    data_dir = write_extracts(
        tmp_path, {**HANDWRITTEN_TABLES, "raw_activity": activities}
    )
    forecast_rows = to_sorted_tuples(queries.activity_volume_forecast(spark, data_dir))
    assert [row[4] for row in forecast_rows] == pytest.approx([3, 0, 0, 0, 0, 0, 0] * 4)


@pytest.mark.parametrize(
    "query",
    [
        queries.deal_win_model,
        queries.rep_activity_segments,
        queries.activity_volume_forecast,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
