"""Compare global sorts, exact quantiles, sessionization and time-window counts with brute-force results."""

from __future__ import annotations

import math
import random
from datetime import timedelta
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from dealmart.operators.intervals import count_following, merge_sessions
from dealmart.operators.ordering import (
    build_cumulative_distribution,
    number_stored_rows,
    quantile,
    top_n_per_group,
    sort_globally,
)
from tests.comparison import to_sorted_tuples
from tests.helpers import at, frame, largest_task_share, get_executed_plan, setting


def timestamp_at_second(offset):
    return at("2024-03-10 01:55") + timedelta(seconds=offset)


@pytest.mark.parametrize("max_files", [3, 100_000])
def test_files_read_in_name_order_are_globally_sorted(
    spark, tmp_path, monkeypatch, max_files
):
    monkeypatch.setattr("dealmart.operators.ordering._MAX_FILES", max_files)
    df = spark.range(3000, numPartitions=6).selectExpr(
        "nullif(id * 7919 % 500, 3) AS key"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        sort_globally(df, "key").write.parquet(str(tmp_path / "sorted"))
    files = sorted((tmp_path / "sorted").glob("*.parquet"))
    stored_keys = [
        key for file in files for key in pq.read_table(file)["key"].to_pylist()
    ]
    assert 1 < len(files) <= max_files
    assert [(key,) for key in stored_keys] == to_sorted_tuples(df)
    numbered_df = number_stored_rows(
        spark.read.parquet(str(tmp_path / "sorted")), "number"
    )
    assert to_sorted_tuples(numbered_df) == list(enumerate(stored_keys, 1))


def test_global_sort_spreads_duplicate_rows_across_tasks(spark):
    df = spark.range(24_000, numPartitions=24).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    assert largest_task_share(sort_globally(df, "key")) < 0.25


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], 2
    )
    assert "Partial" in get_executed_plan(top_df)
    assert to_sorted_tuples(top_df) == [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)]


def test_quantiles_are_exact(any_session):
    rng = random.Random(5)
    keys = rng.choices([1, 1, 1, 2, 3], k=300)
    histogram = [(key, rng.randrange(-50, 500), rng.randrange(1, 9)) for key in keys]
    histogram += [
        (1, None, 1000),
        (4, None, 3),
        *[(5, value, 1) for value in range(10)],
    ]
    probabilities = (Fraction(1, 2), Fraction(9, 10))
    expected = []
    for key in range(1, 6):
        values = sorted(
            v
            for k, v, weight in histogram
            for _ in range(weight)
            if k == key and v is not None
        )
        expected.append(
            (
                key,
                *[
                    values[math.ceil(p * len(values)) - 1] if values else None
                    for p in probabilities
                ],
            )
        )
    cumulative_df = build_cumulative_distribution(
        frame(any_session, histogram, "key int, value int, weight int"),
        ["key"],
        "value",
        "weight",
    )
    assert (
        to_sorted_tuples(
            cumulative_df.groupBy("key").agg(
                *[quantile("value", p) for p in probabilities]
            )
        )
        == expected
    )


def test_sessions_merge_at_exact_gap_and_include_nested_intervals(any_session):
    intervals = [(1, 0, 100), (1, 5, 6), (1, 110, 110), (1, 121, 121), (2, 0, 0)] + [
        (1, 50, 50)
    ] * 40
    intervals_df = frame(
        any_session,
        [
            (key, timestamp_at_second(start), timestamp_at_second(end), 1)
            for key, start, end in intervals
        ],
        "key int, started_at timestamp_ntz, ended_at timestamp_ntz, events int",
    )
    assert to_sorted_tuples(
        merge_sessions(intervals_df, "key", timedelta(seconds=10), ["events"])
    ) == [
        (1, timestamp_at_second(0), timestamp_at_second(110), 43),
        (1, timestamp_at_second(121), timestamp_at_second(121), 1),
        (2, timestamp_at_second(0), timestamp_at_second(0), 1),
    ]


def test_count_following_matches_brute_force(any_session):
    rng = random.Random(6)
    rows = [
        (key, timestamp_at_second(rng.randrange(600)))
        for key in rng.choices([1, 1, 1, 2, 3], k=500)
    ]
    anchors, events = rows[:250], rows[250:]
    window_duration = timedelta(seconds=7)
    expected = []
    for key, anchor_time in sorted(set(anchors)):
        event_times = [
            t
            for k, t in events
            if k == key and anchor_time <= t < anchor_time + window_duration
        ]
        expected.append(
            (key, anchor_time, len(event_times), min(event_times, default=None))
        )
    input_dfs = [
        frame(any_session, rows, "key int, at timestamp_ntz")
        for rows in (anchors, events)
    ]
    assert (
        to_sorted_tuples(count_following(*input_dfs, "key", "at", window_duration))
        == expected
    )
