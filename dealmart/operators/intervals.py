"""Sessionization and time-window counts, implemented with sorts instead of range joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealmart.functions.calendar import span
from dealmart.operators.reshape import union_by_name
from dealmart.operators.timeline import (
    Timeline,
    greatest_before,
    last_non_null,
    running_count,
)


def merge_sessions(
    pieces: DataFrame, key: str, max_gap: timedelta, summed: Sequence[str]
) -> DataFrame:
    """Merge each key's ``started_at``/``ended_at`` intervals that overlap or are at most ``max_gap`` apart.

    An input row is a single event or an existing session, so sessions can be extended without rereading their events.
    """
    start = F.col("started_at")
    max_previous_end = F.col("reach")
    is_new_session = max_previous_end.isNull() | (
        start > max_previous_end + span(max_gap)
    )
    return (
        Timeline.of(
            pieces.select(key, start, "ended_at", *summed), [key], ["started_at"]
        )
        .measure(reach=greatest_before("ended_at"))
        .measure(session_start=last_non_null(F.when(is_new_session, start)))
        .rows()
        .groupBy(key, F.col("session_start").alias("started_at"))
        .agg(
            F.max("ended_at").alias("ended_at"),
            *[F.sum(name).alias(name) for name in summed],
        )
    )


def count_following(
    anchors_df: DataFrame,
    events_df: DataFrame,
    key: str,
    timestamp_col: str,
    duration: timedelta,
) -> DataFrame:
    """For each distinct anchor at time ``t``, count the events with the same key in ``[t, t + duration)``.

    Both DataFrames must have ``key`` and ``timestamp_col``. Adds the count as ``events`` and the earliest event
    time as ``first_event_at``. The count is the difference of two running counts in descending time order.
    """
    # A probe row reads the running count at one window boundary, and sorts after events in the same second.
    probes_df = anchors_df.select(
        "*",
        F.posexplode(
            F.array(timestamp_col, F.col(timestamp_col) + span(duration))
        ).alias("edge", "time"),
    )
    combined_df = union_by_name(
        [probes_df, events_df.select(key, F.col(timestamp_col).alias("time"))]
    )
    event_time = F.when(F.isnull("edge"), F.col("time"))
    is_window_start = F.col("edge") == 0
    timeline = Timeline.of(combined_df, [key], [F.desc("time"), "edge"])
    running_counts = timeline.measure(
        events_from_here=running_count(event_time),
        next_event_at=last_non_null(event_time),
    )
    event_count = F.max("events_from_here") - F.min("events_from_here")
    first_event_at = F.when(
        event_count > 0, F.max(F.when(is_window_start, F.col("next_event_at")))
    )
    probe_counts_df = running_counts.rows().where(F.isnotnull("edge"))
    if timeline.sliced and timeline.tasks:
        # An anchor's probes may be in different slices. Co-locate them with the same task count to keep tasks small.
        probe_counts_df = probe_counts_df.repartition(
            timeline.tasks, *anchors_df.columns
        )
    return probe_counts_df.groupBy(*anchors_df.columns).agg(
        event_count.alias("events"), first_event_at.alias("first_event_at")
    )
