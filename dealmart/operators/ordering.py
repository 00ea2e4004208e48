"""Global sorting, ranking and exact quantiles that never move a whole group into a single task."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealmart.functions.columns import ColumnOrName
from dealmart.operators.joins import lookup_join
from dealmart.operators.timeline import Timeline, aggregate_over_key, running_sum
from dealmart.sources.scratch import materialize

_INPUT_PARTITION_COLUMN = "input_partition"
# Spark pads part numbers to five digits, so the names of any further files would sort out of order.
_MAX_FILES = 100_000


def sort_globally(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Sort across all partitions, ascending with nulls first. Output files preserve the order when sorted by name.

    The input partition ID breaks ties, so a large group of equal rows spans several partitions.
    """
    df = df.withColumn(_INPUT_PARTITION_COLUMN, F.spark_partition_id())
    if int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) > _MAX_FILES:
        return (
            df.repartitionByRange(_MAX_FILES, *sort_cols, _INPUT_PARTITION_COLUMN)
            .sortWithinPartitions(*sort_cols)
            .drop(_INPUT_PARTITION_COLUMN)
        )
    return df.orderBy(*sort_cols, _INPUT_PARTITION_COLUMN).drop(_INPUT_PARTITION_COLUMN)


def with_file_position(scan_df: DataFrame) -> DataFrame:
    """Add each row's source ``file`` and zero-based ``row_in_file`` index to a Parquet scan."""
    return scan_df.withColumns(
        {
            "file": F.col("_metadata.file_name"),
            "row_in_file": F.col("_metadata.row_index"),
        }
    )


def number_stored_rows(scan_df: DataFrame, output_col: str) -> DataFrame:
    """Number the rows of a single Parquet directory from 1, in storage order, without shuffling them."""
    indexed_df = with_file_position(scan_df)
    # The unpartitioned window only processes one row per file.
    cumulative_window = Window.orderBy("file").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counts_df = indexed_df.groupBy("file").count()
    offsets_df = counts_df.select(
        "file",
        (F.sum("count").over(cumulative_window) - F.col("count") + 1).alias(
            "file_start"
        ),
    )
    row_number = F.col("file_start") + F.col("row_in_file")
    return lookup_join(indexed_df, offsets_df, ["file"]).select(
        row_number.alias(output_col), *scan_df.columns
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], sort_cols: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a one-based ``rank``.

    Spark applies such a limit, up to 1,000 by default, in every input partition before the shuffle, so
    a group's task receives only the top rows from each partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
    return df.withColumn("rank", rank).where(F.col("rank") <= limit)


def build_cumulative_distribution(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add each group's cumulative and total weights to a histogram, for use with ``quantile``.

    ``weight_col`` is the frequency of each value in its group. Rows with a null value are kept but carry no weight.
    """
    effective_weight = F.when(F.isnotnull(value_col), F.col(weight_col))
    timeline = Timeline.of(materialize(histogram_df), keys, [value_col])
    return timeline.measure(
        weight_so_far=running_sum(effective_weight),
        total_weight=aggregate_over_key(F.sum, effective_weight),
    ).rows()


def quantile(value_col: str, probability: Fraction) -> Column:
    """Aggregate ``build_cumulative_distribution`` output to the value at ascending rank ``ceil(probability * n)``."""
    meets_threshold = (
        F.col("weight_so_far") * probability.denominator
        >= F.col("total_weight") * probability.numerator
    )
    return F.min(F.when(meets_threshold, F.col(value_col)))
