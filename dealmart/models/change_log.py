"""Field-level views of the audit log, including custom fields, with values kept as strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealmart.functions.text import read_integer
from dealmart.models.deal_log import valid_changes
from dealmart.operators.history import collapse_runs
from dealmart.operators.hot_keys import HotKeys
from dealmart.operators.joins import lookup_join
from dealmart.operators.timeline import Timeline, position, lag_value

_DEAL_FIELD_KEY = ("deal_id", "field_key")
_ATTRIBUTES = ("channel", "deal_value", "title", "note")


def audit_trail(stg_deal_changes: DataFrame, stg_fields: DataFrame) -> DataFrame:
    """Return every change with its old and new values, their labels and the field's display name."""
    trail = (
        _field_timeline(stg_deal_changes)
        .measure(change_no=position(), old_value=lag_value("change_value"))
        .rows()
    )
    field_names = stg_fields.groupBy("field_key").agg(
        F.min("field_display_name").alias("field_name")
    )
    trail = lookup_join(
        trail.withColumnRenamed("change_value", "new_value"), field_names, ["field_key"]
    )
    labels = _option_labels(stg_fields)
    for value_column, label_column in (
        ("old_value", "old_label"),
        ("new_value", "new_label"),
    ):
        trail = lookup_join(
            trail,
            labels.toDF("field_key", value_column, label_column),
            ["field_key", value_column],
        )
    return trail.select(
        *_DEAL_FIELD_KEY,
        "change_no",
        F.col("valid_from").alias("change_time"),
        "field_name",
        "old_value",
        "new_value",
        "old_label",
        "new_label",
    )


def compact_changes(stg_deal_changes: DataFrame) -> DataFrame:
    """Collapse duplicate rows and no-op updates into one row per run of consecutive equal values."""
    runs = collapse_runs(_field_timeline(stg_deal_changes), ["change_value"]).rows()
    return runs.select(
        *_DEAL_FIELD_KEY,
        "run_no",
        "change_value",
        "valid_from",
        "valid_to",
        F.col("run_rows").alias("folded_rows"),
    )


def current_attributes(stg_deal_changes: DataFrame, stg_fields: DataFrame) -> DataFrame:
    """Return one row per deal with the latest non-empty value of each custom field and the number of fields edited."""
    key = F.col("field_key")
    value = F.col("change_value")
    latest_change = F.max(
        F.when(key.isin(*_ATTRIBUTES) & (value != ""), F.struct("change_time", value))
    )
    deals = (
        valid_changes(stg_deal_changes)
        .groupBy(*_DEAL_FIELD_KEY)
        .agg(latest_change["change_value"].alias("change_value"))
        .groupBy("deal_id")
        .agg(
            *[F.max(F.when(key == name, value)).alias(name) for name in _ATTRIBUTES],
            F.count(key).alias("fields_edited"),
        )
    )
    return lookup_join(deals, channel_labels(stg_fields), ["channel"]).select(
        "deal_id",
        "channel",
        "channel_label",
        read_integer("deal_value").alias("deal_value"),
        "title",
        "note",
        "fields_edited",
    )


def channel_labels(stg_fields: DataFrame) -> DataFrame:
    """Return the ``channel_label`` for each ``channel`` option."""
    channels = _option_labels(stg_fields).where(F.col("field_key") == "channel")
    return channels.select("option_id", "option_label").toDF("channel", "channel_label")


def _field_timeline(stg_deal_changes: DataFrame) -> Timeline:
    """Build a timeline of changes partitioned by deal and field, ordered by timestamp and then by string value."""
    changes = valid_changes(stg_deal_changes).where(F.isnotnull("field_key"))
    changes = changes.withColumnRenamed("change_time", "valid_from")
    return Timeline.of(
        changes,
        _DEAL_FIELD_KEY,
        ["valid_from", "change_value"],
        HotKeys(_DEAL_FIELD_KEY, stg_deal_changes),
    )


def _option_labels(stg_fields: DataFrame) -> DataFrame:
    """Deduplicate to one label per field and option id to prevent join fan-out."""
    return stg_fields.groupBy("field_key", "option_id").agg(
        F.min("option_label").alias("option_label")
    )
