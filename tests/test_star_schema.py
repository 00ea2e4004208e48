"""Test the models and assertions on small tables with hand-computed expected values."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from dealmart.models import queries
from dealmart.models.catalog import Catalog
from dealmart.models.deal_state import deal_outcomes
from tests.comparison import to_sorted_tuples
from tests.helpers import at, get_executed_plan, setting


@pytest.fixture(scope="module")
def crm(spark, handmade_dir):
    return Catalog.open(spark, handmade_dir)


@pytest.fixture(scope="module")
def named(crm):
    """Return a function that collects rows as tuples, replacing surrogate keys with U1, U2, ... and D1, D2, ..."""
    key_labels = {0: 0}
    for prefix, table, natural_key in (
        ("U", "dim_users", "user_id"),
        ("D", "dim_deal_history", "deal_id"),
    ):
        versions = crm[table].orderBy(natural_key, "valid_from").collect()
        key_labels |= {
            row[0]: f"{prefix}{number}" for number, row in enumerate(versions, 1)
        }
    return lambda df: [
        tuple(
            key_labels[value] if column.endswith("_sk") else value
            for column, value in row.asDict().items()
        )
        for row in df.collect()
    ]


def test_lookup_dimensions(crm):
    assert to_sorted_tuples(crm["dim_stages"]) == [
        (1, "Lead"),
        (2, "Qualified"),
        (9, "Last Offer"),
    ]
    assert [row[2] for row in to_sorted_tuples(crm["dim_lost_reasons"])] == [
        "Product",
        "Market",
        "Process",
        "Other",
    ]
    assert [row[3] for row in to_sorted_tuples(crm["dim_activity_types"])] == [1, 1, 0]
    assert (crm["stg_fields"].count(), crm["dim_fields"].count()) == (9, 4)


def test_user_history(crm, named):
    assert sorted(named(crm["dim_users"])) == [
        ("U1", 1, "Ada", "ada@example.com", at("2024-01-01"), at("2024-02-01"), 0),
        ("U2", 1, "Ada L", "ada.l@example.com", at("2024-02-01"), None, 1),
        ("U3", 2, "Bo", "bo@example.com", at("2024-03-01"), None, 1),
    ]


def test_deal_history_is_sparse(crm, named):
    created_at = at("2024-01-10 23:00")
    assert sorted(named(crm["dim_deal_history"])) == [
        (
            "D1",
            100,
            "add_time",
            created_at,
            None,
            None,
            None,
            created_at,
            at("2024-01-11 01:00"),
            0,
        ),
        (
            "D2",
            100,
            "user_id",
            None,
            None,
            1,
            None,
            at("2024-01-11 01:00"),
            at("2024-01-12 09:00"),
            0,
        ),
        (
            "D3",
            100,
            "stage_id",
            None,
            1,
            None,
            None,
            at("2024-01-12 09:00"),
            at("2024-02-01"),
            0,
        ),
        (
            "D4",
            100,
            "user_id",
            None,
            None,
            2,
            None,
            at("2024-02-01"),
            at("2024-02-05 09:00"),
            0,
        ),
        (
            "D5",
            100,
            "lost_reason",
            None,
            None,
            None,
            2,
            at("2024-02-05 09:00"),
            None,
            1,
        ),
        (
            "D6",
            200,
            "stage_id",
            None,
            9,
            None,
            None,
            at("2024-01-15 08:00"),
            at("2024-01-20 08:00"),
            0,
        ),
        (
            "D7",
            200,
            "stage_id",
            None,
            10,
            None,
            None,
            at("2024-01-20 08:00"),
            at("2024-01-21 08:00"),
            0,
        ),
        ("D8", 200, "title", None, None, None, None, at("2024-01-21 08:00"), None, 1),
    ]


def test_deal_fact(crm, named):
    # D2 is two hours after creation but on the next calendar day. D4 precedes its owner's first profile version.
    assert sorted(named(crm["fact_deals"].drop("valid_from", "user_valid_from"))) == [
        ("D1", 100, "13", 0, None, 0, 0, 0, 0, 0, 0, 0, 0),
        ("D2", 100, "3", "U1", 1, 0, 0, 1, 0, 1, 0, 0, 0),
        ("D3", 100, "10", 0, None, 1, 0, 2, 1, 1, 1, 0, 0),
        ("D4", 100, "3", "U3", 2, 0, 0, 22, 1, 2, 0, 0, 0),
        ("D5", 100, "23", 0, None, 0, 2, 26, 1, 2, 0, 0, 1),
        ("D6", 200, "10", 0, None, 9, 0, None, 1, 0, 1, 0, 0),
        ("D7", 200, "10", 0, None, 0, 0, None, 2, 0, 0, 1, 0),
        ("D8", 200, "", 0, None, 0, 0, None, 2, 0, 0, 0, 0),
    ]


def test_activity_fact(crm, named):
    fact_df = crm["fact_activities"].orderBy("user_id", "user_total_activity_count")
    assert named(
        fact_df.drop("activity_timestamp", "deal_valid_from", "user_valid_from")
    ) == [
        (1, 0, 100, "U1", 1, 1, 1, 1, 1),
        (2, "D2", 100, "U1", 1, 2, 0, 2, 1),
        (2, "D8", 200, "U2", 1, 3, 1, 3, 2),
        (3, 0, 999, "U3", 2, 0, 0, 1, 0),
        (4, "D5", 100, 0, 3, 1, 1, 1, 1),
    ]


def test_current_always_matches_current_profile_at_any_time(crm, named):
    activities_df = crm.build("fact_activities", current_always=True).where(
        "user_id = 1"
    )
    actual_df = activities_df.select(
        "user_total_activity_count", "activity_id", "user_snapshot_sk"
    )
    assert sorted(named(actual_df)) == [
        (1, 1, "U1"),
        (2, 1, "U2"),
        (3, 2, "U1"),
        (4, 2, "U2"),
        (5, 2, "U2"),
    ]
    changes_df = crm.build("fact_deals", current_always=True).where(
        "user_id_event IS NOT NULL"
    )
    actual_df = changes_df.select(
        "deal_snapshot_sk", "user_snapshot_sk", "changed_users_count"
    )
    assert sorted(named(actual_df)) == [
        ("D2", "U1", 1),
        ("D2", "U2", 1),
        ("D4", "U3", 2),
    ]


def test_outcomes_use_configured_won_stage(spark, handmade_dir, crm):
    def collect_outcomes(catalog):
        return to_sorted_tuples(
            deal_outcomes(catalog.deal_log).select("deal_id", "status", "closed_at")
        )

    assert collect_outcomes(crm) == [
        (100, "lost", at("2024-02-05 09:00")),
        (200, "won", at("2024-01-20 08:00")),
    ]
    custom_catalog = Catalog.open(spark, handmade_dir, won_stage=9)
    assert collect_outcomes(custom_catalog)[1] == (200, "open", None)
    assert to_sorted_tuples(
        custom_catalog["fact_deals"].where("is_passed = 1").select("stage_id")
    ) == [(9,)]


def test_activity_fact_files_are_sorted_by_user_and_timestamp(spark, small_dir):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        files = queries.fact_activities(spark, small_dir).inputFiles()
    assert len(files) > 1
    for file in files:
        keys = pq.read_table(file, columns=["user_id", "activity_timestamp"])
        assert keys == keys.sort_by(
            [(name, "ascending") for name in keys.column_names],
            null_placement="at_start",
        )


def test_deal_outcomes_scans_and_shuffles_change_log_once(spark, small_dir):
    plan = get_executed_plan(queries.deal_outcomes(spark, small_dir))
    assert plan.count("FileScan") == plan.count("Exchange") == plan.count("Sort [") == 1
    assert "load_date" not in plan
