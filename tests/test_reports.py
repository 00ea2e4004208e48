"""Test models, quality checks and reports against hand-computed results for a synthetic December dataset.

Expected rows are pipe-delimited, with a dash for null and the year omitted from 2024 dates.
"""

from __future__ import annotations

from datetime import date

import pytest

from dealmart.queries import get_all_queries
from tests.made_up import HANDWRITTEN_TABLES, write_extracts

DECEMBER_TABLES = HANDWRITTEN_TABLES | {
    "raw_fields": [
        *HANDWRITTEN_TABLES["raw_fields"],
        ("30", "channel", "Channel", '[{"id": "1", "label": "Web"}]'),
    ],
    "raw_users": [
        # A no-op update, an update at the exact snapshot time, and a revert to an earlier profile.
        ("1", "Ada", None, "2023-06-01"),
        ("1", "Ada", None, "2023-09-01"),
        ("1", "Ada L", "a@x", "2024-01-01"),
        ("1", "Ada", None, "2024-12-11"),
        # The first profile version is dated after the user took over a deal.
        ("2", "Bo", "b@x", "2024-12-20"),
        # A user with no activity and three updates in the same second.
        ("3", "Cy", None, "2023-01-01"),
        ("3", "Cy", None, "2023-01-01"),
        ("3", "Al", None, "2023-01-01"),
    ],
    "raw_deal_changes": [
        # Reassigned after ten days and won after exactly thirty. One stage change is duplicated.
        ("1", "2024-12-01", "add_time", "2024-12-01"),
        ("1", "2024-12-01", "channel", "1"),
        ("1", "2024-12-01", "deal_value", "100"),
        ("1", "2024-12-01", "stage_id", "1"),
        ("1", "2024-12-01", "user_id", "1"),
        ("1", "2024-12-11", "user_id", "2"),
        ("1", "2024-12-11", "stage_id", "2"),
        ("1", "2024-12-11", "stage_id", "2"),
        ("1", "2024-12-21", "deal_value", "150"),
        ("1", "2024-12-31", "stage_id", "10"),
        # No creation event, two stage changes in the same second, and a move to the won stage after being lost.
        ("2", "2024-12-28", "stage_id", "2"),
        ("2", "2024-12-28", "stage_id", "1"),
        ("2", "2024-12-28", "deal_value", "40"),
        ("2", "2024-12-28", "user_id", "2"),
        ("2", "2024-12-30", "lost_reason", "2"),
        ("2", "2024-12-31", "stage_id", "10"),
        # Edited before its creation time, with no later changes, stage or owner.
        ("3", "2024-12-01", "add_time", "2024-12-02"),
        ("3", "2024-12-01", "title", "B"),
        ("3", "2024-12-01", "title", None),
        ("4", None, "stage_id", "1"),
    ],
    "raw_activity": [
        ("1", "call", "1", "1", "True", "2024-12-04"),
        ("2", "call", "1", "1", "True", "2024-12-11"),
        ("2", "call", "1", "1", "True", "2024-12-11"),
        ("3", "webinar", "1", "3", "False", "2024-12-25"),
        ("4", "meeting", "2", "2", "True", "2024-12-27"),
        ("005", "meeting", "9", None, "False", "2024-12-02"),
        ("5", None, None, "7", "True", None),
        ("7", "call", "1", "3", "False", "2025-01-01"),
    ],
}


def cell(value) -> str:
    if isinstance(value, date):
        return value.isoformat().removeprefix("2024-").removesuffix("T00:00:00")
    if isinstance(value, float):
        return str(round(value, 3)).removesuffix(".0")
    return "-" if value is None else str(value)


def assert_rows(result_df, expected: str) -> None:
    actual = ["|".join(map(cell, row)) for row in result_df.collect()]
    assert sorted(actual) == sorted(map(str.strip, expected.strip().splitlines()))


@pytest.fixture(scope="module")
def december_dir(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("december"), DECEMBER_TABLES)


def test_restates_only_reported_activities_affected_by_late_arriving_changes(
    spark, tmp_path
):
    on_time, late = date(2024, 7, 1), date(2024, 7, 2)
    changes = [
        ("1", "2024-06-01", "stage_id", "1", on_time),
        ("1", "2024-06-01", "stage_id", "1", late),
        ("1", "2024-06-10", "stage_id", "10", late),
        ("2", "2024-06-01", "user_id", "5", late),
    ]
    activities = [
        ("1", "call", "1", "1", "True", "2024-06-09", on_time),
        ("2", "call", "1", "1", "True", "2024-06-10", on_time),
        ("3", "call", "1", "1", "True", "2024-07-01", on_time),
        ("4", "call", "1", "1", "True", "2024-06-20", late),
        ("5", "call", "1", "2", "True", "2024-06-02", on_time),
    ]
    data_dir = write_extracts(
        tmp_path, {"raw_deal_changes": changes, "raw_activity": activities}
    )
    expected = """
        2|1|06-10|06-01|06-10|1|10|-|-|open|won
        5|2|06-02|-|06-01|-|-|-|5|-|open"""
    assert_rows(get_all_queries()["late_change_restatement"](spark, data_dir), expected)


def test_leaderboard_credits_owner_at_win_time_and_breaks_ties_by_id(spark, tmp_path):
    wins = [
        ("1", "2024-01-31", "8"),
        ("2", "2024-02-01", "8"),
        ("3", "2024-02-02", "7"),
        ("4", "2024-04-01", "8"),
    ]
    changes = [
        (deal_id, "2024-01-01", "user_id", owner_id) for deal_id, _, owner_id in wins
    ]
    changes += [
        (deal_id, won_date, "stage_id", "10")
        for deal_id, won_date, _ in [*wins, ("5", "2024-02-01", None)]
    ]
    data_dir = write_extracts(
        tmp_path, {"raw_deal_changes": [*changes, ("1", "2024-01-31", "user_id", "9")]}
    )
    expected = """
        01-01|1|8|-|1|0
        02-01|1|7|-|1|0
        02-01|2|8|-|1|1
        04-01|1|8|-|1|0"""
    assert_rows(get_all_queries()["rep_monthly_leaderboard"](spark, data_dir), expected)
