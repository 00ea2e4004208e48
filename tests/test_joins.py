"""Compare lookup, salted and point-in-time joins with the plain joins they replace."""

from __future__ import annotations

import random
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from dealmart.operators.history import backdate_first_version
from dealmart.operators.joins import (
    lookup_join,
    prefilter_by_join_key,
    find_orphan_rows,
    salted_join,
)
from dealmart.operators.point_in_time import point_in_time_join
from dealmart.operators.sizing import can_broadcast
from tests.comparison import assert_same_rows, to_sorted_tuples
from tests.helpers import at, frame, largest_task_share, get_executed_plan

VERSIONS_SCHEMA = "key int, valid_from timestamp_ntz, valid_to timestamp_ntz, label int"
FACTS_SCHEMA = "key int, time timestamp_ntz"


def make_skewed_df(spark):
    key_expr = "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 7 > 0 THEN id END AS key"
    return spark.range(12_000, numPartitions=24).selectExpr(key_expr, "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(any_session, how):
    skewed_df = make_skewed_df(any_session)
    lookup_df = frame(
        any_session,
        [(1, "a"), (1, "b"), (3, "c"), (None, "d"), (-5, "e")],
        "key int, label string",
    )
    assert_same_rows(
        lookup_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_salting_spreads_a_hot_key(strained):
    skewed_df = make_skewed_df(strained)
    counts_df = skewed_df.groupBy("key").count()
    assert largest_task_share(skewed_df.join(counts_df, "key", "left")) > 0.5
    assert largest_task_share(salted_join(skewed_df, counts_df, ["key"])) < 0.3


def test_broadcasts_only_within_size_limit(spark, strained):
    assert can_broadcast(spark.range(400_000))
    assert not can_broadcast(
        spark.range(200_000).select("id", F.repeat(F.col("id").cast("string"), 50))
    )
    assert "Broadcast" not in get_executed_plan(
        lookup_join(make_skewed_df(strained), strained.range(3).toDF("key"), ["key"])
    )


def test_find_orphan_rows_keeps_duplicates_and_ignores_null_keys(any_session):
    child_df = frame(
        any_session,
        [("a", 1), ("b", 2), ("b", 2), ("c", None)],
        "name string, parent_id int",
    )
    parent_df = frame(any_session, [(1,), (1,), (None,)], "id int")
    assert to_sorted_tuples(
        find_orphan_rows(child_df, "parent_id", parent_df, "id")
    ) == [("b", 2), ("b", 2)]


def test_prefilter_keeps_all_matching_rows(any_session):
    skewed_df = make_skewed_df(any_session)
    keys_df = frame(any_session, [(3,), (3,), (5,)], "key bigint")
    assert to_sorted_tuples(
        prefilter_by_join_key(skewed_df, keys_df, "key").where("key IN (3, 5)")
    ) == [(3, 3), (5, 5)]


@pytest.mark.parametrize("costly", [False, True])
@pytest.mark.parametrize("longest_history", [6, 300])
def test_point_in_time_join_matches_brute_force(any_session, longest_history, costly):
    rng = random.Random(longest_history)

    def random_timestamp():
        return at("2024-01-01") + timedelta(seconds=rng.randrange(200))

    versions = []
    for key, length in ((1, longest_history), (2, 4), (3, 1), (None, 2)):
        boundaries = [*sorted(random_timestamp() for _ in range(length)), None]
        intervals = [
            interval for interval in pairwise(boundaries) if rng.random() < 0.8
        ]
        versions += [
            (key, start, end, rng.choice([None, *range(99)]))
            for start, end in intervals
        ]
    facts = [
        (rng.choice([1, 1, 2, 3, 4, None]), random_timestamp()) for _ in range(400)
    ] + [(1, None)]

    def get_label_as_of(key, time):
        if key is None or time is None:
            return None
        matching_labels = (
            v
            for k, start, end, v in versions
            if k == key and start <= time and (not end or time < end)
        )
        return next(matching_labels, None)

    joined_df = point_in_time_join(
        frame(any_session, facts, FACTS_SCHEMA),
        frame(any_session, versions, VERSIONS_SCHEMA),
        "key",
        "time",
        costly,
    )
    assert_same_rows(
        joined_df,
        frame(
            any_session,
            [(*fact, get_label_as_of(*fact)) for fact in facts],
            f"{FACTS_SCHEMA}, label int",
        ),
    )


def test_backdating_extends_first_version_with_nonempty_interval(any_session):
    first_ts = at("2024-02-01")
    second_ts = at("2024-03-01")
    versions_df = frame(
        any_session,
        [
            (1, first_ts, first_ts, 10),
            (1, first_ts, second_ts, 11),
            (1, second_ts, None, 12),
        ],
        VERSIONS_SCHEMA,
    )
    facts_df = frame(
        any_session,
        [(1, None), (1, at("1970-01-01")), (1, first_ts), (1, second_ts)],
        FACTS_SCHEMA,
    )
    joined_df = point_in_time_join(
        facts_df, backdate_first_version(versions_df, "key"), "key", "time"
    )
    assert [label for *_, label in to_sorted_tuples(joined_df)] == [None, 11, 11, 12]


@pytest.mark.parametrize("hot_key", ["1", "NULL"])
def test_point_in_time_join_with_costly_facts_spreads_hot_key_across_tasks(
    strained, hot_key
):
    key_expr = f"int(if(id % 2 = 0, {hot_key}, id)) AS key"
    facts_df = strained.range(12_000, numPartitions=4).selectExpr(
        key_expr, "id", "timestamp_ntz'2024-02-01' AS time"
    )
    versions_df = frame(strained, [(1, at("2024-01-01"), None, 5)], VERSIONS_SCHEMA)
    assert (
        largest_task_share(
            point_in_time_join(facts_df, versions_df, "key", "time", costly_facts=True)
        )
        < 0.3
    )
