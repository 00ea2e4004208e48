"""Ordered window functions that stay parallel when keys are heavily skewed.

A Spark window sends all rows of a key to one task. A ``Timeline`` does the same for non-hot keys.
The rows of hot keys are first range-partitioned into consecutive slices, and the window runs per
slice. Each slice is also aggregated to one summary row; a window over those few rows computes each
slice's carry-over from the other slices, which is added back with a broadcast join. The results are
identical to those of a plain window::

    Timeline.of(df, ["deal_id"], ["valid_from"]).measure(valid_to=lead_value("valid_from")).rows()
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dealmart.functions.columns import ColumnOrName, null_to_zero
from dealmart.operators.hot_keys import HotKeys
from dealmart.sources.buckets import BucketedFrame
from dealmart.sources.scratch import materialize

# Slice and position are null for non-hot keys. ``_POSITION_COLUMN`` increases in sort order within a slice.
_SLICE_COLUMN = "timeline_slice"
_POSITION_COLUMN = "timeline_place"
_FIRST_POSITION_COLUMN = "timeline_first_place"
_LAST_POSITION_COLUMN = "timeline_last_place"

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowMeasure:
    """A window function and the logic to merge its results across slices.

    ``over_rows`` is the window function. ``summary`` is the per-slice aggregate, ``over_summaries`` computes
    each slice's carry-over from the summaries, and ``with_inherited`` merges it into the slice-local result.
    """

    over_rows: Callable[[WindowSpec], Column]
    summary: Callable[[], Column]
    over_summaries: Callable[[Column, WindowSpec], Column]
    with_inherited: Callable[[Column, Column], Column]


def position() -> WindowMeasure:
    """The 1-based row number within the key."""
    return replace(
        running_sum(F.lit(1)),
        over_rows=lambda window: F.count("*").over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
    )


def running_sum(value: ColumnOrName) -> WindowMeasure:
    """The sum up to and including the current row, treating nulls as 0."""
    value = null_to_zero(value)
    return WindowMeasure(
        over_rows=lambda window: F.sum(value).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        summary=lambda: F.sum(value),
        over_summaries=lambda slice_sum, window: F.sum(slice_sum).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        with_inherited=lambda local, carry_over: local + null_to_zero(carry_over),
    )


def running_count(value: ColumnOrName) -> WindowMeasure:
    """The number of non-null values up to and including the current row."""
    return running_sum(F.isnotnull(value).cast("int"))


def last_non_null(value: ColumnOrName) -> WindowMeasure:
    """The last non-null value up to and including the current row (forward fill)."""
    return _build_last_non_null_measure(value, _CUMULATIVE_FRAME)


def latest_before(value: ColumnOrName) -> WindowMeasure:
    """The last non-null value before the current row."""
    return _build_last_non_null_measure(value, _PRECEDING_FRAME)


def greatest_before(value: ColumnOrName) -> WindowMeasure:
    """The maximum value before the current row."""
    return WindowMeasure(
        over_rows=lambda window: F.max(value).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        summary=lambda: F.max(value),
        over_summaries=lambda slice_max, window: F.max(slice_max).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        with_inherited=F.greatest,
    )


def lag_value(value: ColumnOrName) -> WindowMeasure:
    """The previous row's value, or null on the key's first row."""
    return _build_offset_measure(value, F.lag, F.max_by, _FIRST_POSITION_COLUMN)


def lead_value(value: ColumnOrName) -> WindowMeasure:
    """The next row's value, or null on the key's last row."""
    return _build_offset_measure(value, F.lead, F.min_by, _LAST_POSITION_COLUMN)


def aggregate_over_key(
    aggregate: Callable[[ColumnOrName], Column], value: ColumnOrName
) -> WindowMeasure:
    """``F.sum``, ``F.min`` or ``F.max`` of the value over all rows of the key."""
    return WindowMeasure(
        over_rows=lambda window: aggregate(value).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        summary=lambda: aggregate(value),
        over_summaries=lambda slice_agg, window: aggregate(slice_agg).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        with_inherited=lambda local, carry_over: F.coalesce(carry_over, local),
    )


def _build_last_non_null_measure(
    value: ColumnOrName, frame: tuple[int, int]
) -> WindowMeasure:
    return WindowMeasure(
        over_rows=lambda window: F.last(value, ignorenulls=True).over(
            window.rowsBetween(*frame)
        ),
        summary=lambda: F.max_by(
            value, F.when(F.isnotnull(value), F.col(_POSITION_COLUMN))
        ),
        over_summaries=lambda slice_last, window: F.last(
            slice_last, ignorenulls=True
        ).over(window.rowsBetween(*_PRECEDING_FRAME)),
        with_inherited=F.coalesce,
    )


def _build_offset_measure(
    value: ColumnOrName, offset_fn: Callable, summary_fn: Callable, boundary: str
) -> WindowMeasure:
    """Build a lag or lead measure. Only the row at a slice's ``boundary`` needs a value from another slice."""
    return WindowMeasure(
        over_rows=lambda window: offset_fn(value).over(window),
        summary=lambda: summary_fn(value, _POSITION_COLUMN),
        over_summaries=lambda boundary_value, window: offset_fn(boundary_value).over(
            window
        ),
        with_inherited=lambda local, carry_over: F.when(
            F.col(_POSITION_COLUMN) == F.col(boundary), carry_over
        ).otherwise(local),
    )


@dataclass(frozen=True)
class Timeline:
    """A DataFrame ordered within each key. Chained operations share one shuffle and one sort."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[ColumnOrName, ...]
    sliced: bool
    hidden: tuple[str, ...] = ()
    # Partition count for the repartition in the first ``measure`` call. None leaves partitioning to Spark.
    tasks: int | None = None
    keeps_slices: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[ColumnOrName],
        hot: HotKeys | None = None,
    ) -> Timeline:
        """Order ``df`` within each key, nulls first; null keys form one group, and ties are broken arbitrarily.

        Pass ``hot`` if hot keys can be detected from a cheaper DataFrame than ``df``. With hot keys ``df``
        is scanned twice, so materialize it or split off the hot keys first if it is expensive to compute.
        """
        hot = hot or HotKeys(keys, df)
        if not hot.found:
            return cls(
                df, tuple(keys), tuple(order), sliced=False, tasks=hot.sort_tasks
            )
        is_hot = F.col(hot.flag) if hot.flag in df.columns else hot.is_hot()
        # The input partition ID is the last range key, so even identical rows are distributed across slices.
        hot_df = materialize(
            df.where(is_hot)
            .drop(hot.flag)
            .withColumn(_SLICE_COLUMN, F.spark_partition_id())
        )
        # Materialize the slices so their sampled range boundaries are stable across later reads and retries.
        sliced_df = materialize(
            hot_df.repartitionByRange(hot.slices, *keys, *order, _SLICE_COLUMN)
            .sortWithinPartitions(*keys, *order)
            .withColumns(
                {
                    _SLICE_COLUMN: F.spark_partition_id(),
                    _POSITION_COLUMN: F.monotonically_increasing_id(),
                }
            )
        )
        combined_df = (
            df.where(~is_hot)
            .drop(hot.flag)
            .unionByName(sliced_df, allowMissingColumns=True)
        )
        return cls(
            combined_df, tuple(keys), tuple(order), sliced=True, tasks=hot.sort_tasks
        )

    @classmethod
    def of_buckets(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
    ) -> Timeline:
        """Restore a timeline stored via ``bucketed``, or a subset of its rows, without slicing or shuffling again."""
        return cls(df, tuple(keys), tuple(order), sliced=_SLICE_COLUMN in df.columns)

    def bucketed(self, transform: Callable[[Timeline], DataFrame]) -> BucketedFrame:
        """Apply ``transform`` to this timeline and wrap the result for a bucketed write that keeps its partitioning."""
        num_buckets = (
            self.tasks or self.frame.sparkSession.sparkContext.defaultParallelism
        )
        bucket_keys = (*self.keys, _SLICE_COLUMN) if self.sliced else self.keys
        return BucketedFrame(
            transform(replace(self, tasks=num_buckets, keeps_slices=True)),
            bucket_keys,
            num_buckets,
            (_SLICE_COLUMN, _POSITION_COLUMN),
        )

    def measure(self, **measures: WindowMeasure) -> Timeline:
        """Add or replace one column per measure. All measures are evaluated against the input columns."""
        partition_keys = (*self.keys, _SLICE_COLUMN) if self.sliced else self.keys
        partitioned_df = (
            self.frame.repartition(self.tasks, *partition_keys)
            if self.tasks
            else self.frame
        )
        if not self.sliced:
            window = Window.partitionBy(*partition_keys).orderBy(*self.order)
            columns = {
                name: measure.over_rows(window) for name, measure in measures.items()
            }
            return replace(self, frame=partitioned_df.withColumns(columns), tasks=None)
        window = Window.partitionBy(*partition_keys).orderBy(
            *self.order, _POSITION_COLUMN
        )
        local_columns = {
            f"own_{name}": measure.over_rows(window)
            for name, measure in measures.items()
        }
        carry_over_df = self._inheritance(measures)
        same_key = [F.col(key).eqNullSafe(F.col(f"heir_{key}")) for key in self.keys]
        same_slice = F.col(_SLICE_COLUMN) == F.col(f"heir_{_SLICE_COLUMN}")
        # Safe to broadcast: one row per slice and hot key, at most five per shuffle partition for any input.
        joined_df = partitioned_df.withColumns(local_columns).join(
            F.broadcast(carry_over_df), [same_slice, *same_key], "left"
        )
        columns = {
            name: measure.with_inherited(
                F.col(f"own_{name}"), F.col(f"inherited_{name}")
            )
            for name, measure in measures.items()
        }
        return replace(
            self,
            frame=joined_df.withColumns(columns).drop(
                *local_columns, *carry_over_df.columns
            ),
            tasks=None,
        )

    def with_columns(self, **columns: Column) -> Timeline:
        """Add or replace columns using row-level expressions."""
        return replace(self, frame=self.frame.withColumns(columns))

    def where(self, condition: ColumnOrName) -> Timeline:
        """Filter rows. Subsequent measures see only the matching rows."""
        return replace(self, frame=self.frame.where(condition))

    def drop(self, *names: str) -> Timeline:
        """Exclude columns from the output. Any that are sort keys still determine row order."""
        return replace(self, hidden=(*self.hidden, *names))

    def rows(self) -> DataFrame:
        return self.frame.drop(
            *(() if self.keeps_slices else (_SLICE_COLUMN, _POSITION_COLUMN)),
            *self.hidden,
        )

    def _inheritance(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Compute, per slice, each measure's carry-over from the other slices of the same key."""
        summaries = (
            self.frame.where(F.isnotnull(_SLICE_COLUMN))
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(
                F.min(_POSITION_COLUMN).alias(_FIRST_POSITION_COLUMN),
                F.max(_POSITION_COLUMN).alias(_LAST_POSITION_COLUMN),
                *[
                    measure.summary().alias(f"summary_{name}")
                    for name, measure in measures.items()
                ],
            )
        )
        window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        return summaries.select(
            _FIRST_POSITION_COLUMN,
            _LAST_POSITION_COLUMN,
            *[
                F.col(name).alias(f"heir_{name}")
                for name in (*self.keys, _SLICE_COLUMN)
            ],
            *[
                measure.over_summaries(F.col(f"summary_{name}"), window).alias(
                    f"inherited_{name}"
                )
                for name, measure in measures.items()
            ],
        )
