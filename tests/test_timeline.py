"""Test that Timeline matches native window functions and splits hot keys across tasks."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dealmart.operators import timeline as T
from dealmart.operators.hot_keys import HotKeys
from dealmart.operators.intervals import count_following
from dealmart.operators.timeline import Timeline
from dealmart.session import HOT_KEY_MIN_ROWS, SORT_MAX_ROWS
from tests.comparison import assert_same_rows, to_sorted_tuples
from tests.helpers import frame, largest_task_share, get_executed_plan

SCHEMA = "key int, time int, value int"


def make_skewed_rows(seed):
    """Generate rows with 1 and null as hot keys. Values are mostly null so that some slices contain only nulls."""
    rng = random.Random(seed)
    keys = [1, 1, 1, None, None, *range(2, 5)]
    rows = [
        (
            rng.choice(keys + [rng.randrange(200)]),
            rng.randrange(60),
            rng.choice([None] * 30 + [-3, 5, 9]),
        )
        for _ in range(900)
    ]
    return rows + [(1, 30, None)] * 300 + [(1, None, 4), (None, 10, 7)] * 40


@pytest.mark.parametrize("seed", [1, 2])
def test_measures_match_native_window_functions(any_session, seed):
    df = frame(any_session, make_skewed_rows(seed), SCHEMA)
    window = Window.partitionBy("key").orderBy("time", "value")
    running_window, preceding_window = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    cases = {
        "position": (T.position(), F.row_number().over(window).cast("bigint")),
        "total": (
            T.running_sum("value"),
            F.coalesce(F.sum("value").over(running_window), F.lit(0)),
        ),
        "known": (T.running_count("value"), F.count("value").over(running_window)),
        "latest": (
            T.last_non_null("value"),
            F.last("value", True).over(running_window),
        ),
        "latest_before": (
            T.latest_before("value"),
            F.last("value", True).over(preceding_window),
        ),
        "greatest_before": (
            T.greatest_before("value"),
            F.max("value").over(preceding_window),
        ),
        "previous": (T.lag_value("value"), F.lag("value").over(window)),
        "following": (T.lead_value("time"), F.lead("time").over(window)),
        "least": (
            T.aggregate_over_key(F.min, "value"),
            F.min("value").over(Window.partitionBy("key")),
        ),
        "whole": (
            T.aggregate_over_key(F.sum, "value"),
            F.sum("value").over(Window.partitionBy("key")),
        ),
    }
    timeline = Timeline.of(df, ["key"], ["time", "value"]).measure(
        **{name: case[0] for name, case in cases.items()}
    )
    assert_same_rows(
        timeline.rows(), df.withColumns({name: case[1] for name, case in cases.items()})
    )


def test_measures_after_filter_use_only_remaining_rows(strained):
    df = frame(strained, make_skewed_rows(3), SCHEMA)
    order_by = [F.desc("time"), "value"]
    timeline = Timeline.of(df, ["key"], order_by)
    assert timeline.sliced
    actual = (
        timeline.measure(number=T.position())
        .where("value IS NOT NULL")
        .measure(next=T.lead_value("number"))
    )
    window = Window.partitionBy("key").orderBy(*order_by)
    numbered_df = df.withColumn(
        "number", F.row_number().over(window).cast("bigint")
    ).where("value IS NOT NULL")
    expected_df = numbered_df.withColumn(
        "next", F.lead("number").over(Window.partitionBy("key").orderBy("number"))
    )
    assert_same_rows(actual.rows(), expected_df)


@pytest.mark.parametrize(
    "hot_time", ["id", "0"], ids=["long history", "identical copies"]
)
def test_hot_key_is_split_across_tasks(strained, hot_time):
    df = strained.range(24_000, numPartitions=24).selectExpr(
        "if(id % 2 = 0, -1, id) AS key", f"if(id % 2 = 0, {hot_time}, id) AS time"
    )
    baseline_df = df.withColumn(
        "number", F.row_number().over(Window.partitionBy("key").orderBy("time"))
    )
    sliced_df = Timeline.of(df, ["key"], ["time"]).measure(number=T.position()).rows()
    assert largest_task_share(baseline_df) > 0.5
    assert largest_task_share(sliced_df) < 0.25


def test_non_hot_keys_need_one_shuffle_and_one_sort(spark):
    timeline = Timeline.of(frame(spark, make_skewed_rows(4), SCHEMA), ["key"], ["time"])
    plan = get_executed_plan(
        timeline.measure(a=T.last_non_null("value"))
        .where("a > 0")
        .measure(b=T.lead_value("a"))
        .rows()
    )
    assert plan.count("Exchange") == plan.count("Sort [") == 1


def test_key_is_hot_only_above_shuffle_partition_share(strained):
    df = strained.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id % 100 END AS key"
    )
    hot_keys = HotKeys(["key"], df)
    assert to_sorted_tuples(df.where(hot_keys.is_hot()).distinct()) == [(None,), (-1,)]
    assert not HotKeys(
        ["key"], strained.range(60_000).selectExpr("id % 1000 AS key")
    ).found


def test_sampling_detects_hot_keys_with_default_settings(spark):
    df = spark.range(600_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    assert to_sorted_tuples(df.where(HotKeys(["key"], df).is_hot()).distinct()) == [
        (-1,)
    ]


@pytest.mark.parametrize(
    "key", ["id % 1000", "if(id % 5 = 0, 0, id % 1000)"], ids=["even", "one hot key"]
)
def test_partition_count_scales_with_row_count(spark, key):
    session = spark.newSession()
    num_partitions = 4 * spark.sparkContext.defaultParallelism
    session.conf.set(HOT_KEY_MIN_ROWS, "20")
    session.conf.set(SORT_MAX_ROWS, "250")
    timestamp_expr = "timestampadd(SECOND, id, timestamp_ntz'2024-01-01') AS moment"
    df = session.range(250 * num_partitions).selectExpr(f"{key} AS key", timestamp_expr)
    window = Window.partitionBy("key").orderBy("moment")
    numbered_df = (
        Timeline.of(df, ["key"], ["moment"]).measure(number=T.position()).rows()
    )
    assert_same_rows(numbered_df, df.withColumn("number", F.count("*").over(window)))
    counts_df = count_following(df, df, "key", "moment", timedelta(seconds=1))
    assert_same_rows(
        counts_df, df.selectExpr("*", "1L AS events", "moment AS first_event_at")
    )
    assert (numbered_df.rdd.getNumPartitions(), counts_df.rdd.getNumPartitions()) == (
        num_partitions,
        3 * num_partitions,
    )
