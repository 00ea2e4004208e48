"""Maintain tables from the stream of raw deal changes, which may arrive out of order.

Each job starts and returns a streaming query; see ``start_stream`` for ``every``. All jobs apply the
warehouse's ``BusinessRules``.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealmart.functions.calendar import day_of, span
from dealmart.functions.columns import flag
from dealmart.incremental.histories import merge_deal_history
from dealmart.incremental.merging import (
    Batch,
    merge_tails,
    get_partition_months,
    upsert,
)
from dealmart.models.deal_log import STATE_EVENTS, DealLog, valid_changes
from dealmart.models.deal_state import latest_event
from dealmart.operators.intervals import merge_sessions
from dealmart.operators.joins import prefilter_by_join_key
from dealmart.sources.warehouse import Warehouse
from dealmart.streaming.runner import staged_for, start_stream

HISTORY = "dim_deal_history"
CURRENT_STATE = "deal_current_state"
DISTINCT_CHANGES = "distinct_deal_changes"
DAILY_METRICS = "daily_deal_metrics"
EDIT_SESSIONS = "deal_edit_sessions"

SESSION_GAP = timedelta(minutes=30)


def maintain_history(
    raw_changes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the SCD Type 2 deal history, splitting and closing existing intervals for late changes."""

    def merge_batch(events: DataFrame, batch: Batch) -> None:
        merge_deal_history(warehouse, DealLog.from_history(events), batch)

    deal_log = staged_for(warehouse, raw_deal_changes=raw_changes).deal_log
    return start_stream(deal_log.events, warehouse, HISTORY, merge_batch, every)


def maintain_current_state(
    raw_changes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert one row per deal. Each value is stored with its event time, so an older change never overwrites it."""
    deal_log = staged_for(warehouse, raw_deal_changes=raw_changes).deal_log
    table = warehouse.table(CURRENT_STATE, sorted_by="deal_id")

    def add_state_columns(deals: DataFrame) -> DataFrame:
        state_cols = {
            name: F.col(event)["value"] for name, event in STATE_EVENTS.items()
        }
        return deals.withColumns(state_cols).withColumn("status", deal_log.status())

    def merge_states(deals: DataFrame) -> DataFrame:
        latest_aggs = [
            F.max(name).alias(name)
            for name in (*STATE_EVENTS.values(), "last_change_at")
        ]
        return add_state_columns(
            deals.groupBy("deal_id").agg(
                *latest_aggs, F.sum("changes").alias("changes")
            )
        )

    def merge_batch(events: DataFrame, batch: Batch) -> None:
        deals = events.groupBy("deal_id").agg(
            *[latest_event(event).alias(event) for event in STATE_EVENTS.values()],
            F.max("valid_from").alias("last_change_at"),
            F.count("*").alias("changes"),
        )
        upsert(table, add_state_columns(deals), "deal_id", batch, merge_states)

    return start_stream(
        deal_log.events, warehouse, CURRENT_STATE, merge_batch, every, stage=False
    )


def read_current_state(warehouse: Warehouse) -> DataFrame:
    """Read the output of ``maintain_current_state`` without the event-time structs used for merging."""
    return warehouse.read(CURRENT_STATE).select(
        "deal_id", *STATE_EVENTS, "status", "last_change_at", "changes"
    )


def deduplicate(
    raw_changes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each cleaned change once. Duplicates share a timestamp, so only the batch's months are scanned."""
    table = warehouse.table(
        DISTINCT_CHANGES, filed_by="change_time", sorted_by="deal_id"
    )

    def merge_batch(changes: DataFrame, batch: Batch) -> None:
        if batch.is_in(table):
            return
        if table.exists():
            existing_changes = prefilter_by_join_key(
                table.read_near(changes, get_partition_months(table, changes)),
                changes,
                "deal_id",
            )
            table.append(changes.distinct().subtract(existing_changes), batch.marks)
        else:
            table.append(changes.distinct(), batch.marks)

    return start_stream(
        _prepare_deal_changes(raw_changes, warehouse),
        warehouse,
        DISTINCT_CHANGES,
        merge_batch,
        every,
    )


def maintain_daily_metrics(
    raw_changes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain daily counts by change type. One row per day is small enough for Spark's state store."""
    deal_log = staged_for(warehouse, raw_deal_changes=raw_changes).deal_log
    daily_metrics = deal_log.events.groupBy(day_of("valid_from").alias("day")).agg(
        F.count("*").alias("changes"),
        F.count("add_time_event").alias("creation_events"),
        F.count("stage_id_event").alias("stage_events"),
        F.count("user_id_event").alias("owner_events"),
        F.count_if(F.col("stage_id_event") == deal_log.won_stage).alias("won_events"),
        F.count("lost_reason_id_event").alias("lost_events"),
    )

    def overwrite_metrics(metrics: DataFrame, batch: Batch) -> None:
        warehouse.table(DAILY_METRICS).replace(metrics, batch.marks)

    return start_stream(
        daily_metrics,
        warehouse,
        DAILY_METRICS,
        overwrite_metrics,
        every,
        output_mode="complete",
        stage=False,
    )


def maintain_edit_sessions(
    raw_changes: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    max_gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Sessionize each deal's edits. A late change can extend an existing session or merge two sessions."""
    table = warehouse.table(EDIT_SESSIONS, filed_by="ended_at", sorted_by="deal_id")
    single_edit_sessions = _prepare_deal_changes(raw_changes, warehouse).select(
        "deal_id",
        F.col("change_time").alias("started_at"),
        F.col("change_time").alias("ended_at"),
        F.lit(1).alias("changes"),
        flag(F.col("field_key") == "stage_id").alias("stage_changes"),
    )
    sessionize = partial(
        merge_sessions,
        key="deal_id",
        max_gap=max_gap,
        summed=["changes", "stage_changes"],
    )

    def merge_batch(edits: DataFrame, batch: Batch) -> None:
        merge_tails(
            table,
            edits,
            "deal_id",
            F.col("started_at") - span(max_gap),
            sessionize,
            batch,
        )

    return start_stream(
        single_edit_sessions, warehouse, EDIT_SESSIONS, merge_batch, every
    )


def _prepare_deal_changes(raw_changes: DataFrame, warehouse: Warehouse) -> DataFrame:
    return valid_changes(
        staged_for(warehouse, raw_deal_changes=raw_changes)["stg_deal_changes"]
    )
