"""The typed deal audit log, which is the source for every deal model and report."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealmart.functions.columns import ColumnOrName, any_of, column
from dealmart.functions.text import empty_to_null, read_integer
from dealmart.functions.timestamps import read_timestamp
from dealmart.operators.free_form_times import with_parsed_time
from dealmart.operators.hot_keys import HotKeys
from dealmart.operators.reshape import drop_null_rows, sparse_pivot
from dealmart.operators.timeline import Timeline

WON_STAGE = 10

# Maps each event column to its source field key and the parser for its string value.
EVENT_READERS = {
    "add_time_event": ("add_time", read_timestamp),
    "stage_id_event": ("stage_id", partial(read_integer, data_type="int")),
    "user_id_event": ("user_id", read_integer),
    "lost_reason_id_event": ("lost_reason", partial(read_integer, data_type="int")),
}
CUSTOM_READERS = {
    "amount_event": ("deal_value", read_integer),
    "channel_event": ("channel", empty_to_null),
}
EVENT_COLUMNS = tuple(EVENT_READERS)
LOG_COLUMNS = ("deal_id", "field_key", *EVENT_COLUMNS, "valid_from")

# Maps each deal state column to the event column whose latest value it holds.
STATE_EVENTS = {
    "created_at": "add_time_event",
    "stage_id": "stage_id_event",
    "owner_id": "user_id_event",
    "lost_reason_id": "lost_reason_id_event",
}
CUSTOM_STATE_EVENTS = {"amount": "amount_event", "channel": "channel_event"}


def valid_changes(stg_deal_changes: DataFrame) -> DataFrame:
    """Drop staged changes with a null ``deal_id`` or ``change_time``, since a history requires both."""
    return drop_null_rows(stg_deal_changes, "deal_id", "change_time")


@dataclass(frozen=True)
class DealLog:
    """A deal audit log. ``events`` has one row per change, with ``LOG_COLUMNS`` and at most one non-null event column.

    ``deal_ids`` has the ``deal_id`` of at least the same rows. It is used to detect hot keys
    without parsing other columns, once for all models built from this log. ``bucketed``, if available, has the
    same changes as a stored, bucketed timeline.
    """

    events: DataFrame
    deal_ids: DataFrame
    won_stage: int = WON_STAGE
    bucketed: DataFrame | None = None

    @classmethod
    def from_changes(
        cls,
        stg_deal_changes: DataFrame,
        won_stage: int = WON_STAGE,
        custom: bool = False,
        free_form: bool = False,
    ) -> DealLog:
        """Parse staged changes into typed events. If ``custom`` is set, include the ``CUSTOM_READERS`` columns."""
        custom_readers = CUSTOM_READERS if custom else {}
        raw_add_time = F.when(F.col("field_key") == "add_time", F.col("change_value"))
        changes = valid_changes(stg_deal_changes).withColumn("created", raw_add_time)
        events = sparse_pivot(
            changes, "field_key", "change_value", EVENT_READERS | custom_readers
        )
        if free_form:
            events = with_parsed_time(events, "created", "add_time_event", free_form)
        events = events.withColumnRenamed("change_time", "valid_from").select(
            *LOG_COLUMNS, *custom_readers
        )
        return cls(events, stg_deal_changes, won_stage)

    @classmethod
    def from_history(
        cls, dim_deal_history: DataFrame, won_stage: int = WON_STAGE
    ) -> DealLog:
        """Create a log from a stored history table, or from any other table with ``LOG_COLUMNS``."""
        return cls(dim_deal_history.select(*LOG_COLUMNS), dim_deal_history, won_stage)

    @classmethod
    def from_buckets(
        cls, dim_deal_history: DataFrame, won_stage: int = WON_STAGE
    ) -> DealLog:
        """Like ``from_history``, but for a bucketed history table, so its timelines need no shuffle."""
        changes = dim_deal_history.drop("deal_snapshot_sk", "valid_to", "is_current")
        return replace(cls.from_history(dim_deal_history, won_stage), bucketed=changes)

    @cached_property
    def hot_deals(self) -> HotKeys:
        return HotKeys(["deal_id"], self.deal_ids)

    @property
    def state_events(self) -> dict[str, str]:
        """``STATE_EVENTS``, plus any ``CUSTOM_STATE_EVENTS`` present in this log."""
        all_state_events = STATE_EVENTS | CUSTOM_STATE_EVENTS
        return {
            name: event
            for name, event in all_state_events.items()
            if event in self.events.columns
        }

    def tracking(self, *state_columns: str) -> DealLog:
        """Filter the log to changes that affect the status or the given state columns.

        The result omits deals with no such change and cannot be used to find a deal's first or last change time.
        """
        readers = EVENT_READERS | CUSTOM_READERS
        tracked = [
            self.state_events[name]
            for name in ("stage_id", "lost_reason_id", *state_columns)
        ]
        null_columns = {
            name: F.lit(None).cast(dtype)
            for name, dtype in self.events.dtypes
            if name in readers.keys() - tracked
        }
        is_tracked = F.col("field_key").isin([readers[name][0] for name in tracked])
        return self._transformed(
            lambda changes: changes.where(is_tracked).withColumns(null_columns)
        )

    def where(self, condition: Column) -> DealLog:
        """Return a log containing only the changes that match ``condition``."""
        return self._transformed(lambda changes: changes.where(condition))

    def readable(self, *event_columns: str) -> DataFrame:
        """Return the changes where any of ``event_columns`` is non-null, dropping the other event columns."""
        return _select_setting_changes(self.events, event_columns)

    def timeline(self, *event_columns: str) -> Timeline:
        """Return each deal's changes in version order, filtered as in ``readable`` if ``event_columns`` are given.

        Ties within the same second are broken by field key and then by value, so input order never matters.
        """
        if self.bucketed is None:
            return version_timeline(
                self.readable(*event_columns) if event_columns else self.events,
                self.hot_deals,
            )
        layout_columns = self.bucketed.drop(*LOG_COLUMNS).columns
        df = (
            _select_setting_changes(self.bucketed, event_columns, *layout_columns)
            if event_columns
            else self.bucketed
        )
        return Timeline.of_buckets(df, ["deal_id"], _version_order(df))

    def status(
        self,
        stage_id: ColumnOrName = "stage_id",
        lost_reason_id: ColumnOrName = "lost_reason_id",
    ) -> Column:
        """Return the deal status: ``lost``, ``won`` or ``open``.

        A lost reason is never cleared, so ``lost`` is terminal, whereas ``won`` can be reverted.
        """
        is_won = column(stage_id) == self.won_stage
        return (
            F.when(F.isnotnull(lost_reason_id), "lost")
            .when(is_won, "won")
            .otherwise("open")
        )

    def _transformed(self, func: Callable[[DataFrame], DataFrame]) -> DealLog:
        return replace(
            self,
            events=func(self.events),
            bucketed=None if self.bucketed is None else func(self.bucketed),
        )


def version_timeline(
    events: DataFrame, hot_keys: HotKeys | None = None, tiebreakers: Sequence[str] = ()
) -> Timeline:
    """Build a per-deal timeline in version order. ``events`` may have only a subset of the log's event columns."""
    return Timeline.of(
        events, ["deal_id"], [*_version_order(events), *tiebreakers], hot_keys
    )


def _version_order(events: DataFrame) -> list[str]:
    return [
        "valid_from",
        "field_key",
        *[name for name in (*EVENT_COLUMNS, *CUSTOM_READERS) if name in events.columns],
    ]


def _select_setting_changes(
    changes: DataFrame, event_columns: Sequence[str], *extra_columns: str
) -> DataFrame:
    has_event = any_of(F.isnotnull(name) for name in event_columns)
    return changes.where(has_event).select(
        "deal_id", "valid_from", "field_key", *event_columns, *extra_columns
    )
