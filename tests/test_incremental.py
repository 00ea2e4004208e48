"""Tests for incremental batch merges. Equivalence to a full rebuild is tested alongside all other queries."""

from __future__ import annotations

import pytest
from dealmart.incremental import queries
from dealmart.models.catalog import Catalog
from dealmart.operators import joins
from dealmart.session import BROADCAST_MAX_BYTES
from dealmart.sources.tables import Table
from tests.comparison import to_sorted_tuples
from tests.helpers import at, get_executed_plan
from tests.made_up import HANDWRITTEN_TABLES, make_raw_arrow_table


def make_catalog(spark, tables):
    return Catalog.of(
        {
            name: spark.createDataFrame(make_raw_arrow_table(name, rows))
            for name, rows in tables.items()
        }
    )


def make_stage_change_log(spark, *stage_changes):
    return make_catalog(
        spark,
        {
            "raw_deal_changes": [
                (deal, day, "stage_id", stage) for deal, day, stage in stage_changes
            ]
        },
    ).deal_log


def collect_intervals(table):
    return to_sorted_tuples(
        table.read().selectExpr(
            "stage_id_event", "string(date(valid_from))", "string(date(valid_to))"
        )
    )


@pytest.fixture
def small_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_MAX_BYTES, "20000")
    return session


def test_prefilter_prunes_target_rows_when_batch_exceeds_broadcast_limit(
    small_broadcasts,
):
    batch_df = small_broadcasts.range(0, 20_000, 20).selectExpr("int(id) AS id")
    filtered_df = joins.prefilter_by_join_key(
        small_broadcasts.range(20_000), batch_df, "id"
    )
    candidate_ids = {row.id for row in filtered_df.collect()}
    assert set(range(0, 20_000, 20)) <= candidate_ids and len(candidate_ids) < 2_500
    assert "SortMergeJoin" not in get_executed_plan(filtered_df)
