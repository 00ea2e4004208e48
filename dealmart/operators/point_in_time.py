"""Point-in-time (as-of) joins that enrich each fact with the values valid at its timestamp.

A join on the key with a range condition compares every fact with every version of its key,
which is quadratic for a key with a long history. Instead, facts and updates are sorted into one
timeline and the updates are forward-filled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealmart.functions.columns import null_to_zero
from dealmart.operators.history import has_nonzero_duration, is_valid_at
from dealmart.operators.hot_keys import HotKeys
from dealmart.operators.joins import salted_join
from dealmart.operators.reshape import union_by_name
from dealmart.operators.sizing import estimate_row_bytes
from dealmart.operators.timeline import Timeline, last_non_null
from dealmart.session import get_broadcast_max_bytes
from dealmart.sources.scratch import materialize

# If any key has more versions than this, checking each one against every fact is slower than sorting.
_MAX_VERSIONS_TO_PROBE = 64

_IS_FACT_COLUMN = "is_fact"
_VERSION_COLUMN = "version_in_force"


def forward_fill(
    facts_df: DataFrame,
    updates_df: DataFrame,
    key: str,
    timestamp_col: str,
    tiebreak_cols: Sequence[str] = (),
    hot: HotKeys | None = None,
    updated_at: str | None = None,
) -> Timeline:
    """Fill each fact with its key's latest non-null value of every update column as of ``timestamp_col``.

    ``updates_df`` has ``key``, ``valid_from`` and the value columns. Updates in the same second as the fact
    are included, and timestamp ties resolve to the greatest update. Facts with a null timestamp get nulls.
    Returns the fact timeline ordered by ``timestamp_col`` and ``tiebreak_cols``, so further measures need no shuffle.
    ``updated_at`` optionally names an extra column for the timestamp of the latest update.
    """
    update_aliases = {
        name: f"sent_{name}"
        for name in updates_df.columns
        if name not in (key, "valid_from")
    }
    combined_df = union_by_name(
        [
            facts_df.withColumn(_IS_FACT_COLUMN, F.lit(True)),
            updates_df.withColumnsRenamed(
                {"valid_from": timestamp_col, **update_aliases}
            ),
        ]
    )
    timeline = Timeline.of(
        combined_df,
        [key],
        [timestamp_col, _IS_FACT_COLUMN, *update_aliases.values(), *tiebreak_cols],
        hot,
    )
    fill_sources = update_aliases | (
        {updated_at: F.when(F.isnull(_IS_FACT_COLUMN), F.col(timestamp_col))}
        if updated_at
        else {}
    )
    filled = timeline.measure(
        **{name: last_non_null(source) for name, source in fill_sources.items()}
    )
    return filled.where(_IS_FACT_COLUMN).drop(_IS_FACT_COLUMN, *update_aliases.values())


def point_in_time_join(
    facts_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    timestamp_col: str,
    costly_facts: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left-join each fact to the version of its ``key`` that is valid at ``timestamp_col``.

    ``versions_df`` has ``key``, ``valid_from``, ``valid_to`` and the columns to add. Its intervals may
    have gaps but must not overlap. Small, short histories are broadcast. Otherwise the facts are scanned
    several times, unless ``costly_facts`` is set. In that case they are materialized first, and short histories
    use a join that salts hot keys, including null. Passing ``hot`` skips the materialization for that join.
    """
    versions_df = versions_df.where(
        F.isnotnull(key) & F.isnotnull("valid_from") & has_nonzero_duration()
    )
    attribute_cols = [
        name
        for name in versions_df.columns
        if name not in (key, "valid_from", "valid_to")
    ]
    version_structs_df = versions_df.select(
        key,
        "valid_from",
        F.struct("valid_from", "valid_to", *attribute_cols).alias(_VERSION_COLUMN),
    )
    is_valid = is_valid_at(
        timestamp_col, f"{_VERSION_COLUMN}.valid_from", f"{_VERSION_COLUMN}.valid_to"
    )
    within_probe_limit, within_broadcast_limit = _check_version_size_limits(
        versions_df, key
    )
    if within_probe_limit and within_broadcast_limit:
        broadcast_df = F.broadcast(
            version_structs_df.select(F.col(key).alias("version_key"), _VERSION_COLUMN)
        )
        joined_df = facts_df.join(
            broadcast_df, (F.col(key) == F.col("version_key")) & is_valid, "left"
        )
    elif within_probe_limit and costly_facts:
        histories_df = version_structs_df.groupBy(key).agg(
            F.collect_list(_VERSION_COLUMN).alias(_VERSION_COLUMN)
        )
        joined_df = salted_join(
            facts_df if hot else materialize(facts_df), histories_df, [key], hot=hot
        )
        joined_df = joined_df.withColumn(
            _VERSION_COLUMN,
            F.get(
                F.filter(
                    _VERSION_COLUMN,
                    lambda version: _is_version_valid_at(version, timestamp_col),
                ),
                0,
            ),
        )
    else:
        facts_df = materialize(facts_df) if costly_facts else facts_df
        filled_df = forward_fill(
            facts_df.where(F.isnotnull(key)), version_structs_df, key, timestamp_col
        ).rows()
        joined_df = union_by_name([filled_df, facts_df.where(F.isnull(key))])
    return joined_df.select(
        *facts_df.columns,
        *[
            F.when(is_valid, F.col(_VERSION_COLUMN)[name]).alias(name)
            for name in attribute_cols
        ],
    )


def _is_version_valid_at(version: Column, timestamp_col: str) -> Column:
    return (version["valid_from"] <= F.col(timestamp_col)) & (
        version["valid_to"].isNull() | (F.col(timestamp_col) < version["valid_to"])
    )


def _check_version_size_limits(versions_df: DataFrame, key: str) -> tuple[bool, bool]:
    """Return whether every history is within the probe limit, and whether their total size fits in a broadcast."""
    key_stats_df = versions_df.groupBy(key).agg(
        F.count("*").alias("versions"),
        F.sum(estimate_row_bytes(versions_df)).alias("size"),
    )
    max_versions, total_bytes = key_stats_df.agg(
        null_to_zero(F.max("versions")), null_to_zero(F.sum("size"))
    ).first()
    return (
        max_versions <= _MAX_VERSIONS_TO_PROBE,
        total_bytes < get_broadcast_max_bytes(versions_df.sparkSession),
    )
