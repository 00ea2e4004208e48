"""SCD Type 2 histories: one row per version of a key, valid over the interval ``[valid_from, valid_to)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealmart.functions.calendar import min_timestamp
from dealmart.functions.columns import (
    ColumnOrName,
    any_of,
    column,
    is_distinct_from,
    flag,
)
from dealmart.functions.keys import surrogate_key
from dealmart.operators.timeline import (
    Timeline,
    lead_value,
    aggregate_over_key,
    position,
    lag_value,
)


def build_scd2(versions: Timeline, surrogate_key_col: str) -> DataFrame:
    """Build an SCD Type 2 history by adding a surrogate key, ``valid_to`` and ``is_current`` to each row.

    ``versions`` must have a single integer key and be ordered by ``valid_from`` first. Versions with
    the same timestamp share a surrogate key, and all but the last have zero duration.
    """
    (natural_key,) = versions.keys
    end_dated_df = versions.measure(valid_to=lead_value("valid_from")).rows()
    return end_dated_df.select(
        surrogate_key(natural_key, "valid_from").alias(surrogate_key_col),
        "*",
        flag(F.isnull("valid_to")).alias("is_current"),
    )


def with_recency_rank(versions: Timeline) -> DataFrame:
    """Add a per-key ``recency`` rank, where 1 is the current version, without a second sort."""
    numbered_df = versions.measure(
        recency=position(), key_versions=aggregate_over_key(F.sum, F.lit(1))
    ).rows()
    return numbered_df.withColumn(
        "recency", F.col("key_versions") - F.col("recency") + 1
    ).drop("key_versions")


def is_valid_at(
    timestamp: ColumnOrName, valid_from: str = "valid_from", valid_to: str = "valid_to"
) -> Column:
    """Return whether a version is valid at ``timestamp``. A null ``valid_to`` is open-ended."""
    timestamp = column(timestamp)
    return (F.col(valid_from) <= timestamp) & (
        F.isnull(valid_to) | (timestamp < F.col(valid_to))
    )


def has_nonzero_duration() -> Column:
    """Return whether a version's validity interval is non-empty."""
    return is_distinct_from("valid_from", "valid_to")


def backdate_first_version(versions_df: DataFrame, key: str) -> DataFrame:
    """Add a backdated copy of each key's earliest version, covering all time before that version.

    Zero-duration versions are dropped, since they are never valid.
    """
    versions_df = versions_df.where(has_nonzero_duration())
    attribute_cols = [
        name
        for name in versions_df.columns
        if name not in (key, "valid_from", "valid_to")
    ]
    earliest_df = versions_df.groupBy(key).agg(
        F.min("valid_from").alias("valid_to"),
        *[F.min_by(name, "valid_from").alias(name) for name in attribute_cols],
    )
    return versions_df.unionByName(
        earliest_df.withColumn("valid_from", min_timestamp())
    )


def collapse_runs(versions: Timeline, value_cols: Sequence[str]) -> Timeline:
    """Deduplicate consecutive rows with equal ``value_cols``, keeping the first row of each run.

    Adds ``run_no``, the run's row count as ``run_rows``, and the next run's ``valid_from``
    as ``valid_to``.
    """
    lag_measures = {f"run_before_{name}": lag_value(name) for name in value_cols}
    numbered = versions.measure(
        run_start=position(),
        run_limit=aggregate_over_key(F.sum, F.lit(1)),
        **lag_measures,
    )
    has_changed = any_of(
        is_distinct_from(name, lag_col)
        for name, lag_col in zip(value_cols, lag_measures)
    )
    runs = numbered.where((F.col("run_start") == 1) | has_changed).measure(
        run_no=position(),
        run_end=lead_value("run_start"),
        valid_to=lead_value("valid_from"),
    )
    return runs.with_columns(
        run_rows=F.coalesce("run_end", F.col("run_limit") + 1) - F.col("run_start")
    )
