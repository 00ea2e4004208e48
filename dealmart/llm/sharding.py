"""Assign rows to contiguous, size-balanced shards with global prefix sums. Uses only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealmart.functions.columns import null_to_zero
from dealmart.llm.rows import ORIGINAL, pack_original_rows
from dealmart.operators.joins import lookup_join
from dealmart.sources.scratch import materialize

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def text_size(column_name: str = "text") -> Column:
    """Return the text's UTF-8 byte length (0 if null), plus one byte for the trailing separator."""
    return null_to_zero(F.octet_length(column_name)).cast("bigint") + 1


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the row's consecutive position within its shard. Both are zero-based.

    Rows are sorted by ``order_by`` and their cumulative size is split into equal intervals. Each row is assigned by
    its midpoint, so a shard deviates from its target size by less than the largest row. A shard whose interval
    falls inside one very large row can be empty.

    Full rows are shuffled once, into sorted range partitions. Partition totals give each partition's offset, and
    only sizes and positions go through the window functions that find the shard boundaries.

    Nulls sort first. Tied and duplicate rows all get slots, by ascending size and then in arbitrary order, and are
    spread across tasks. A null or negative size counts as 0. Empty input gives empty output.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    row_id, row_size = F.col("place"), F.col("size")
    sort_keys = [
        F.struct(*order_by).alias("key"),
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
    ]
    # Materialize so that the sampled range boundaries stay the same across downstream reads and retries.
    sorted_df = materialize(
        pack_original_rows(df, *sort_keys, F.spark_partition_id().alias("origin"))
        .orderBy("key", "size", "origin")
        .select(
            ORIGINAL,
            "size",
            F.spark_partition_id().alias("range"),
            F.monotonically_increasing_id().alias("place"),
        )
    )

    # These unpartitioned windows process only one row per range partition.
    totals = sorted_df.groupBy("range").agg(F.sum("size").alias("size"))
    offsets = totals.select(
        "range",
        null_to_zero(
            F.sum("size").over(Window.orderBy("range").rowsBetween(*_PRECEDING_ROWS))
        ).alias("offset"),
        F.greatest(F.sum("size").over(Window.partitionBy()), F.lit(1)).alias("total"),
    )
    by_range = (
        Window.partitionBy("range").orderBy("place").rowsBetween(*_PRECEDING_ROWS)
    )
    twice_midpoint = (
        2 * (F.col("offset") + null_to_zero(F.sum("size").over(by_range))) + row_size
    )
    shard = F.call_function(
        "div", twice_midpoint.cast("decimal(20)") * n_shards, 2 * F.col("total")
    )
    sharded = lookup_join(sorted_df, offsets, ["range"]).withColumn(
        "shard", F.least(shard, F.lit(n_shards - 1)).cast("int")
    )

    # A run is the part of one range partition that falls in one shard, so there are fewer than partitions + shards.
    runs = sharded.groupBy("range", "shard").agg(
        F.min(row_id).alias("first"), F.count("*").alias("length")
    )
    by_shard = (
        Window.partitionBy("shard").orderBy("range").rowsBetween(*_PRECEDING_ROWS)
    )
    runs = runs.withColumn("first_slot", null_to_zero(F.sum("length").over(by_shard)))
    run_offset = row_id - F.col("first")
    assigned = sorted_df.join(F.broadcast(runs), "range").where(
        (run_offset >= 0) & (run_offset < F.col("length"))
    )
    input_columns = [
        F.col(ORIGINAL)[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    return assigned.select(
        *input_columns, "shard", (F.col("first_slot") + run_offset).alias("slot")
    )


def write_shards(
    documents: DataFrame,
    path: str,
    n_shards: int,
    order_by: Sequence[str] = ("doc_id",),
) -> None:
    """Write documents as Parquet partitions ``path/shard=<n>``, balanced by ``text_size``. The path must not exist.

    Each shard can be written by multiple tasks. Every file is sorted by slot.
    """
    sharded = assign_shards(documents, n_shards, text_size(), order_by)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
