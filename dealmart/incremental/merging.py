"""Idempotent batch merges that write only changed rows.

An incoming row can only affect rows with the same key at or after its timestamp: the key's *tail*. Tables are
partitioned by month and sorted by key, so reads skip earlier partitions and the data pages of other keys. Only the
tails are recomputed, regardless of the length of a key's history. Within them, only changed rows are written, along
with the positions of the rows they replace.
"""

from __future__ import annotations

from collections.abc import Callable, Container, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealmart.functions.calendar import min_timestamp
from dealmart.functions.columns import ColumnOrName, any_of, is_distinct_from
from dealmart.operators.joins import lookup_join, prefilter_by_join_key
from dealmart.operators.reshape import union_by_name
from dealmart.operators.timeline import Timeline, aggregate_over_key
from dealmart.sources.places import ROW_POSITION
from dealmart.sources.scratch import materialize
from dealmart.sources.tables import UNDATED_MONTH_KEY, CommitMetadata, Table, month_key

# Commit metadata key that a full build sets on the tables it writes.
RUN = "run"

# Struct column with a row's values and position before ``update_changed_rows``; null for incoming rows.
PREVIOUS_VALUES = "_former"


@dataclass(frozen=True)
class Batch:
    """A sequentially numbered batch of a feed. Each table records the last batch it committed."""

    number: int
    feed: str = "batches"

    @property
    def marks(self) -> CommitMetadata:
        return {self.feed: self.number}

    def is_in(self, table: Table) -> bool:
        """Check whether the table has committed this batch. Raise ``ValueError`` if an earlier batch is missing."""
        last_batch = table.version().marks.get(self.feed, self.number - 1)
        if last_batch < self.number - 1:
            raise ValueError(
                f"{table.path} has {self.feed} up to {last_batch} and cannot take {self.number} yet"
            )
        return last_batch >= self.number


def earliest_by_key(
    df: DataFrame, key: ColumnOrName, time_col: ColumnOrName, output_col: str = "since"
) -> DataFrame:
    """Return the earliest timestamp per key in ``df``, which is the start of that key's tail."""
    return df.groupBy(key).agg(F.min(time_col).alias(output_col))


def get_months_since(df: DataFrame, time_col: ColumnOrName) -> Container[int]:
    """Return all month keys from the earliest ``time_col`` value onward, or no months if ``df`` is empty."""
    first_month = df.agg(F.min(month_key(time_col))).first()[0]
    return () if first_month is None else range(first_month, UNDATED_MONTH_KEY + 1)


def get_partition_months(table: Table, df: DataFrame) -> set[int]:
    """Return the table's partition months for the rows in ``df``. Safe to collect, with one value per month."""
    return {
        month for (month,) in df.select(month_key(table.filed_by)).distinct().collect()
    }


def in_tail(table: Table) -> Column:
    """Check whether a stored row joined to ``earliest_by_key`` is in its key's tail. Null timestamps sort last."""
    return F.isnotnull("since") & (
        F.isnull(table.filed_by) | (F.col(table.filed_by) >= F.col("since"))
    )


def sync_derived_table(
    table: Table,
    source: Table,
    transform: Callable[[DataFrame], DataFrame],
    months: Container[int] | None = None,
) -> None:
    """Rebuild a derived table if it is missing or a full build has since replaced its source.

    Pass ``months`` if ``transform`` needs only those partitions.
    """
    target_version = table.version()
    source_version = source.version()
    if source_version.number and (
        not target_version.number
        or target_version.marks.get(RUN) != source_version.marks.get(RUN)
    ):
        table.replace(transform(source.read(months)), source_version.marks)


def replace_stale_rows(
    table: Table,
    existing_df: DataFrame,
    flag_stale: Callable[[DataFrame], DataFrame],
    rebuild: Callable[[DataFrame], DataFrame],
    commit_metadata: CommitMetadata,
    incoming_df: DataFrame | None = None,
) -> None:
    """Replace a table's stale rows with the result of applying ``rebuild`` to them.

    ``existing_df`` is a subset of the table that contains all stale rows, read with row positions. ``flag_stale``
    adds the ``stale`` column. It also receives the rows of ``incoming_df`` and must flag all of them as stale.
    """
    columns = existing_df.drop(ROW_POSITION).columns
    stale_df = materialize(
        flag_stale(
            existing_df
            if incoming_df is None
            else union_by_name([existing_df, incoming_df])
        ).where("stale")
    )
    old_df = stale_df.where(F.isnotnull(ROW_POSITION)).select(*existing_df.columns)
    new_df = rebuild(stale_df.drop(ROW_POSITION)).select(*columns)
    # Skip rewriting rows that occur the same number of times before and after the rebuild.
    count_diff = aggregate_over_key(
        F.sum, F.when(F.isnull(ROW_POSITION), 1).otherwise(-1)
    )
    comparison = Timeline.of(
        materialize(union_by_name([old_df, new_df])), columns, [ROW_POSITION]
    ).measure(surplus=count_diff)
    table.append(
        comparison.rows().where("surplus != 0").select(*existing_df.columns),
        commit_metadata,
    )


def update_changed_rows(
    table: Table,
    existing_df: DataFrame,
    flag_stale: Callable[[DataFrame], DataFrame],
    rebuild: Callable[[DataFrame], DataFrame],
    commit_metadata: CommitMetadata,
    incoming_df: DataFrame,
    derived_cols: Sequence[str],
) -> None:
    """Insert incoming rows and update stale rows whose ``derived_cols`` have changed.

    Like ``replace_stale_rows``, but ``rebuild`` must return each row exactly once and may change a row only if one
    of its ``derived_cols`` changes. Each row carries its ``PREVIOUS_VALUES``, which avoids materializing and
    shuffling old and new rows to compare them. ``rebuild`` must preserve that column and use it as a tiebreaker,
    so that equal rows keep their order even when a task is retried.
    """
    time_col = table.filed_by
    is_delete = F.col("removes")
    stale_df = materialize(
        flag_stale(union_by_name([existing_df, incoming_df])).where("stale")
    )
    previous_values = F.struct(
        F.isnull(time_col).alias("is_undated"),
        *dict.fromkeys([time_col, *derived_cols]),
        ROW_POSITION,
    )
    rebuilt_df = rebuild(
        stale_df.withColumn(
            PREVIOUS_VALUES, F.when(F.isnotnull(ROW_POSITION), previous_values)
        ).drop(ROW_POSITION)
    )
    changed_df = rebuilt_df.where(
        F.isnull(PREVIOUS_VALUES)
        | any_of(
            is_distinct_from(name, f"{PREVIOUS_VALUES}.{name}") for name in derived_cols
        )
    )
    writes_df = changed_df.withColumn(
        "removes",
        F.explode(
            F.when(F.isnull(PREVIOUS_VALUES), F.lit([False])).otherwise(
                F.lit([False, True])
            )
        ),
    )
    position_cols = {
        ROW_POSITION: F.when(is_delete, F.col(PREVIOUS_VALUES)[ROW_POSITION]),
        time_col: F.when(is_delete, F.col(PREVIOUS_VALUES)[time_col]).otherwise(
            F.col(time_col)
        ),
    }
    table.append(
        writes_df.withColumns(position_cols).select(*existing_df.columns),
        commit_metadata,
    )


def previous_value_columns(df: DataFrame) -> list[str]:
    """Return ``[PREVIOUS_VALUES]`` if ``df`` has that column, otherwise an empty list."""
    return [PREVIOUS_VALUES] if PREVIOUS_VALUES in df.columns else []


def merge_tails(
    table: Table,
    incoming_df: DataFrame,
    key: str,
    effective_from: ColumnOrName,
    rebuild: Callable[[DataFrame], DataFrame],
    batch: Batch,
    derived_cols: Sequence[str] = (),
) -> None:
    """Recompute the tail of each key in ``incoming_df``, starting at its earliest ``effective_from`` timestamp.

    ``rebuild`` receives the existing tails and incoming rows, with each key's ``since`` column, and returns the new
    tails. ``incoming_df`` is read several times, so it should be a plain scan. The table must be sorted by ``key``.
    If ``derived_cols`` is given, existing tails are updated with ``update_changed_rows``. The first batch has no
    ``PREVIOUS_VALUES`` column.
    """
    if batch.is_in(table):
        return
    if not table.exists():
        table.replace(
            rebuild(incoming_df.withColumn("since", min_timestamp())), batch.marks
        )
        return
    tail_starts = earliest_by_key(incoming_df, key, effective_from)

    def flag_stale(df: DataFrame) -> DataFrame:
        return lookup_join(df, tail_starts, [key]).withColumn("stale", in_tail(table))

    existing_df = prefilter_by_join_key(
        table.read_near(
            incoming_df, get_months_since(incoming_df, effective_from), with_places=True
        ),
        incoming_df,
        key,
    )
    if derived_cols:
        update_changed_rows(
            table,
            existing_df,
            flag_stale,
            rebuild,
            batch.marks,
            incoming_df,
            derived_cols,
        )
    else:
        replace_stale_rows(
            table, existing_df, flag_stale, rebuild, batch.marks, incoming_df
        )


def upsert(
    table: Table,
    incoming_df: DataFrame,
    key: str,
    batch: Batch,
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Upsert rows into a table that is unique on ``key`` and sorted by it.

    If ``combine`` is given, it aggregates the union of incoming and matching existing rows into the rows to write.
    """
    if batch.is_in(table):
        return
    if not table.exists():
        table.replace(incoming_df, batch.marks)
        return
    incoming_df = materialize(incoming_df, table.spark)
    matched_df = materialize(
        lookup_join(
            table.read_near(incoming_df, with_places=True),
            incoming_df.select(key),
            [key],
            "left_semi",
        )
    )
    table.append(
        union_by_name(
            [
                (
                    combine(incoming_df.unionByName(matched_df.drop(ROW_POSITION)))
                    if combine
                    else incoming_df
                ),
                matched_df,
            ]
        ),
        batch.marks,
    )
