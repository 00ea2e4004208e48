"""The build stores deal history bucketed so that downstream models avoid another shuffle."""

from __future__ import annotations

from dealmart.models.catalog import Catalog
from dealmart.models.deal_log import DealLog
from dealmart.models.deal_state import (
    deal_outcomes,
    deal_stage_stays,
    deal_state_history,
)
from dealmart.models.dimensions import bucketed_deal_history, dim_deal_history
from dealmart.sources.tables import Table
from dealmart.streaming.changes import maintain_current_state
from tests.comparison import assert_same_rows
from tests.helpers import largest_task_share
from tests.made_up import make_raw_arrow_table


def test_bucketing_spreads_skewed_deal_and_is_invalidated_by_append(strained, tmp_path):
    changes = [
        (str(max(1, i - 190)), f"2024-01-{i % 28 + 1:02}", "stage_id", str(i % 11))
        for i in range(200)
    ]
    log = Catalog.of(
        {
            "raw_deal_changes": strained.createDataFrame(
                make_raw_arrow_table("raw_deal_changes", changes)
            )
        }
    ).deal_log
    table = Table(strained, str(tmp_path / "the team's history"))
    table.replace_bucketed(bucketed_deal_history(log))
    assert_same_rows(table.read(), dim_deal_history(log))
    bucketed_log = DealLog.from_buckets(table.read_bucketed())
    for model in (deal_state_history, deal_stage_stays):
        assert_same_rows(model(bucketed_log), model(log))
    assert largest_task_share(deal_state_history(bucketed_log)) < 0.5
    table.append(table.read().limit(1))
    assert (table.read_bucketed(), table.read().count()) == (None, 201)
