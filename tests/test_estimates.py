"""Compare approximate aggregations with exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from dealmart.definitions import get_definition_sql
from dealmart.reports import queries
from tests.comparison import run_sql, to_sorted_tuples


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def get_reference_rows(name, data_dir):
    return run_sql(get_definition_sql(name), data_dir).to_pylist()


def test_active_deals_and_users_are_within_five_percent(spark, folder):
    events = [
        (row["change_time"], row["deal_id"], None)
        for row in get_reference_rows("stg_deal_changes", folder)
    ]
    events += [
        (row["activity_timestamp"], row["deal_id"], row["user_id"])
        for row in get_reference_rows("stg_activities", folder)
    ]
    ids_by_period = defaultdict(list)
    for event_time, *ids in events:
        for period in (
            (event_time.isoformat()[:7], event_time.isoformat()[:4], "all")
            if event_time
            else ()
        ):
            ids_by_period[period].append(ids)
    actual = {
        period: counts
        for period, *counts in queries.approx_active_deals(spark, folder).collect()
    }
    assert actual.keys() == ids_by_period.keys()
    for period, rows in ids_by_period.items():
        distinct_counts = [len(set(ids) - {None}) for ids in zip(*rows)]
        assert actual[period] == [
            len(rows),
            *[pytest.approx(count, rel=0.05) for count in distinct_counts],
        ]


def test_age_quantile_rank_error_is_within_half_a_percent(spark, folder):
    ages_by_stage = defaultdict(list)
    for row in get_reference_rows("deal_versions", folder):
        if row["stage_id_event"] is not None and row["created_at"]:
            ages_by_stage[row["stage_id_event"]].append(
                (row["valid_from"].date() - row["created_at"].date()).days
            )
    actual = queries.approx_deal_age_quantiles(spark, folder).collect()
    assert {row.stage_id for row in actual} == ages_by_stage.keys()
    for stage, count, min_age, *quantiles, max_age in actual:
        assert (count, min_age, max_age) == (
            len(ages_by_stage[stage]),
            min(ages_by_stage[stage]),
            max(ages_by_stage[stage]),
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in ages_by_stage[stage]
            assert sum(age < value for age in ages_by_stage[stage]) <= math.ceil(
                (probability + 0.005) * count
            )
            assert sum(age <= value for age in ages_by_stage[stage]) >= math.floor(
                (probability - 0.005) * count
            )


def test_finds_all_heavy_hitters_with_exact_counts(spark, folder):
    changes = get_reference_rows("stg_deal_changes", folder)
    activities = get_reference_rows("stg_activities", folder)
    sources = {
        "change_deal": (changes, "deal_id"),
        "activity_deal": (activities, "deal_id"),
        "activity_user": (activities, "user_id"),
    }
    expected = []
    for source, (rows, column) in sources.items():
        counts = Counter(row[column] for row in rows if row[column] is not None)
        total = counts.total()
        expected += [
            (source, key, total, count)
            for key, count in counts.items()
            if count * 500 >= total
        ]
    assert to_sorted_tuples(queries.approx_heavy_keys(spark, folder)) == sorted(
        expected
    )
