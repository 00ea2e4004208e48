"""Equi-joins between a large, possibly skewed table and a table with few rows per join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealmart.operators.hot_keys import HotKeys
from dealmart.operators.sizing import can_broadcast
from dealmart.session import get_broadcast_max_bytes

_SALT_COLUMN = "join_salt"
# Size of a row with two numeric columns in a broadcast table.
_BYTES_PER_HASH_BUCKET = 48


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast ``lookup_df`` to avoid shuffling ``df``, or fall back to a salted join if it is too large.

    The size check evaluates ``lookup_df`` an extra time. If that is expensive, call ``salted_join`` directly.
    """
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``left_df`` to spread them across tasks.

    Only the ``right_df`` rows with hot keys are replicated. AQE skew join handling is no
    substitute, as it does not apply when one side comes directly from an aggregation on the join key.
    """
    hot = hot or HotKeys(keys, left_df)
    if not hot.found:
        return left_df.join(right_df, list(keys), how)
    # Unlike a random salt, this is deterministic across task retries. The partition ID spreads duplicate rows.
    salt = F.pmod(F.xxhash64(*left_df.columns, F.spark_partition_id()), hot.slices)
    max_salt = F.when(hot.is_hot(), hot.slices - 1).otherwise(0)
    salted_df = left_df.withColumn(
        _SALT_COLUMN, F.when(hot.is_hot(), salt).otherwise(0)
    )
    replicated_df = right_df.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt))
    )
    return salted_df.join(replicated_df, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def sparse_join(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Left-join when few rows match, avoiding a shuffle of the rest regardless of the size of ``right_df``."""
    if can_broadcast(right_df):
        return left_df.join(F.broadcast(right_df), key, "left")
    matched_df = salted_join(
        _apply_bitmap_filter(left_df, right_df, key, "left_semi"), right_df, [key]
    )
    return matched_df.unionByName(
        _apply_bitmap_filter(left_df, right_df, key, "left_anti"),
        allowMissingColumns=True,
    )


def prefilter_by_join_key(
    left_df: DataFrame, right_df: DataFrame, key: str
) -> DataFrame:
    """Drop rows whose key is not in ``right_df``, map-side. Some may remain if it has too many keys to broadcast."""
    keys_df = right_df.select(key).distinct()
    if can_broadcast(keys_df):
        return left_df.join(F.broadcast(keys_df), key, "left_semi").select(
            *left_df.columns
        )
    return _apply_bitmap_filter(left_df, right_df, key, "left_semi")


def with_lower_bound(
    left_df: DataFrame, right_df: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Add a lower bound on each key's ``value_col`` in ``right_df``. It is null only if the key has no value.

    Keys are hashed into as many buckets as fit in a broadcast, so ``left_df`` is never shuffled.
    """
    bucket = F.pmod(_hash_join_key(left_df, key), _get_hash_bucket_count(left_df))
    bounds_df = right_df.groupBy(bucket.alias("key_slot")).agg(
        F.min(value_col).alias(value_col)
    )
    return left_df.join(
        F.broadcast(bounds_df), bucket == F.col("key_slot"), "left"
    ).drop("key_slot")


def find_orphan_rows(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return the rows of ``child_df`` whose non-null ``foreign_key`` has no match in ``parent_df``."""
    parent_keys_df = parent_df.select(F.col(parent_key).alias(foreign_key)).distinct()
    return salted_join(
        child_df.where(F.isnotnull(foreign_key)),
        parent_keys_df,
        [foreign_key],
        "left_anti",
    ).select(*child_df.columns)


def _apply_bitmap_filter(
    left_df: DataFrame, right_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Semi- or anti-join against a bitmap of the key hashes in ``right_df``. Collisions cause a few false positives."""
    key_hash = _hash_join_key(left_df, key)
    bucket = F.pmod(F.shiftright(key_hash, 6), _get_hash_bucket_count(left_df))
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = right_df.groupBy(bucket.alias("key_slot")).agg(
        F.bit_or(bitmask).alias("key_bits")
    )
    return left_df.join(
        F.broadcast(bitmap_df),
        (bucket == F.col("key_slot")) & (F.col("key_bits").bitwiseAND(bitmask) != 0),
        how,
    )


def _hash_join_key(df: DataFrame, key: str) -> Column:
    """Hash the join key after casting it to its type in ``df``, so both sides hash consistently."""
    return F.xxhash64(F.col(key).try_cast(df.schema[key].dataType))


def _get_hash_bucket_count(df: DataFrame) -> int:
    return max(1, get_broadcast_max_bytes(df.sparkSession) // _BYTES_PER_HASH_BUCKET)
