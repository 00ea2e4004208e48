"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder in place leaves a partial table if the job fails, and prevents reading the old rows while
writing the new ones. Each write therefore goes to a new folder under ``data/`` and is then committed by adding a
manifest under ``versions/`` that lists the table's folders. Readers use the latest manifest.

Data files are immutable. Updates are merge-on-read: a write stores position deletes alongside the new rows, and
readers filter out the deleted rows until the table is compacted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Container, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from dealmart.functions.calendar import day_of
from dealmart.functions.columns import ColumnOrName
from dealmart.operators.key_ranges import build_key_range_filter
from dealmart.sources.buckets import BucketedFrame, read_buckets
from dealmart.sources.files import Location
from dealmart.sources.places import (
    ROW_POSITION,
    ROW_POSITION_SCHEMA,
    get_row_position,
    exclude_row_positions,
)
from dealmart.sources.scratch import COMPRESSED_PARQUET_OPTIONS

# Partition key for null timestamps. It sorts after all other months, like the end of an open interval.
UNDATED_MONTH_KEY = 99999999

# Metadata column holding the date a row was loaded. Like ``ROW_POSITION``, it is not part of the table schema.
LOAD_DATE = "_load_date"

_MONTH_COLUMN = "month_key"
_SUPERSEDES = "supersedes"
# A page is the smallest unit a Parquet reader can skip, so small pages improve data skipping.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1024"}

CommitMetadata = Mapping[str, Any]

logger = logging.getLogger(__name__)


def month_key(timestamp: ColumnOrName) -> Column:
    """Return the month partition key of a timestamp as an integer, e.g. 202403."""
    day = day_of(timestamp)
    return F.coalesce(F.year(day) * 100 + F.month(day), F.lit(UNDATED_MONTH_KEY))


@dataclass(frozen=True)
class TableVersion:
    """A committed table snapshot: the rows in ``folders`` minus the position deletes in ``superseded``."""

    number: int = 0
    schema: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    superseded: list[str] = field(default_factory=list)
    marks: dict = field(default_factory=dict)
    filed_by: str | None = None
    has_load_dates: bool = False
    sorted_by: str | None = None
    has_scattered_months: bool = False
    buckets: dict | None = None


class Table:
    """A versioned table. With ``filed_by``, writes are partitioned by the month of that time column.
    With ``sorted_by``, each file is sorted by that integer column, which makes ``read_near`` cheap.

    Writers may attach commit metadata (``marks``), such as the ID of the batch they applied. It is committed
    atomically with the rows and carried forward to later versions, so a retry can detect completed work.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        filed_by: str | None = None,
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.filed_by = filed_by
        self.sorted_by = sorted_by

    def version(self) -> TableVersion:
        """Return the latest version, or version 0 if the table has no commits."""
        latest_manifest = Location(
            self.spark, f"{self.path}/versions/*.json"
        ).last_match()
        return (
            TableVersion(**json.loads(latest_manifest.read_text()))
            if latest_manifest
            else TableVersion()
        )

    def exists(self) -> bool:
        return self.version().number > 0

    def read(
        self, months: Container[int] | None = None, with_places: bool = False
    ) -> DataFrame:
        """Read the current snapshot; later writes do not affect the result.

        With ``months``, other month partitions are pruned. Unpartitioned data is always included.
        """
        return self._scan(
            lambda folder: months is None
            or not _parse_partition_month(folder)
            or _parse_partition_month(folder) in months,
            with_places,
        )

    def read_near(
        self,
        keys_df: DataFrame,
        months: Container[int] | None = None,
        with_places: bool = False,
    ) -> DataFrame:
        """Like ``read``, but filter to ``sorted_by`` ranges covering ``keys_df``. May also return nearby keys."""
        return self.read(months, with_places).where(
            build_key_range_filter(keys_df, self.sorted_by)
        )

    def read_bucketed(self) -> DataFrame | None:
        """Read the bucketed data with its hidden columns. Return None unless ``replace_bucketed`` was the last write."""
        version = self.version()
        if not version.buckets:
            return None
        return read_buckets(
            self.spark, f"{self.path}/data/{version.folders[0]}", **version.buckets
        )

    def read_dated(self) -> DataFrame:
        """Read the table with a ``load_date`` column, if any load recorded one."""
        return self._scan(lambda _: True, with_dates=True).withColumnRenamed(
            LOAD_DATE, "load_date"
        )

    def read_appended(self, version_numbers: Container[int]) -> DataFrame:
        """Read the rows added by the given versions. Only valid for append-only tables."""
        return self._scan(
            lambda folder: int(folder.partition("-")[0]) in version_numbers
        )

    def replace(self, df: DataFrame, marks: CommitMetadata | None = None) -> None:
        """Overwrite the table with ``df`` without a shuffle: each task writes the rows it already holds."""
        current = self.version()
        self._store(
            df, TableVersion(current.number, marks=current.marks), marks, gather=False
        )

    def replace_bucketed(
        self, bucketed: BucketedFrame, marks: CommitMetadata | None = None
    ) -> None:
        """Like ``replace``, but keep the data bucketed, without month partitions, until the next write."""
        current = self.version()
        name = f"{current.number + 1}-{uuid4().hex}"
        Location(self.spark, f"{self.path}/data/{name}").claim()
        bucketed.write(f"{self.path}/data/{name}")
        schema = bucketed.rows.drop(*bucketed.hidden).schema.jsonValue()
        marks = {**current.marks, **(marks or {})}
        self.publish(
            TableVersion(
                current.number + 1, schema, [name], marks=marks, buckets=bucketed.layout
            )
        )

    def append(self, df: DataFrame, marks: CommitMetadata | None = None) -> None:
        """Append ``df``. A row with a non-null ``ROW_POSITION`` instead deletes the stored row at that position."""
        self._store(df, self.version(), marks)

    def compact(self) -> None:
        """If the table is fragmented, rewrite it into fewer, larger files and drop superseded rows."""
        current = self.version()
        if (
            current.superseded
            or current.has_scattered_months
            or len(_get_write_folders(current)) > 1
        ):
            df = self._scan(lambda _: True, with_dates=True)
            target_table = Table(
                self.spark, self.path, current.filed_by, current.sorted_by
            )
            empty_version = TableVersion(current.number, marks=current.marks)
            target_table._store(
                df if current.filed_by else df.hint("rebalance"), empty_version, None
            )

    def folder_paths(self) -> list[str]:
        return [f"{self.path}/data/{folder}" for folder in self.version().folders]

    def unused_folders(self) -> list[str]:
        """List folders from superseded or uncommitted writes. Delete them only once no job reads or writes them."""
        referenced = _get_write_folders(self.version())
        written = Location(self.spark, f"{self.path}/data").names()
        return [
            f"{self.path}/data/{name}" for name in written if name not in referenced
        ]

    def old_version_files(self) -> list[str]:
        latest_manifest = self._version_file(self.version().number)
        folder = f"{self.path}/versions"
        return [
            path
            for name in Location(self.spark, folder).names()
            if (path := f"{folder}/{name}") != latest_manifest
        ]

    def publish(self, version: TableVersion) -> None:
        """Commit a version, making it visible to readers. Its folders must already be fully written."""
        Location(self.spark, self._version_file(version.number)).publish_text(
            json.dumps(asdict(version))
        )
        logger.info("published version %d of %s", version.number, self.path)

    def _version_file(self, version_number: int) -> str:
        return f"{self.path}/versions/{version_number:012d}.json"

    def _scan(
        self,
        folder_filter: Callable[[str], bool],
        with_places: bool = False,
        with_dates: bool = False,
    ) -> DataFrame:
        version = self.version()
        if not version.number:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        schema = StructType.fromJson(version.schema)
        folders = list(filter(folder_filter, version.folders))
        df = self._parquet(
            (
                schema.add(LOAD_DATE, DateType())
                if with_dates and version.has_load_dates
                else schema
            ),
            folders,
        )
        positioned_df = df.withColumn(ROW_POSITION, get_row_position())
        if delete_folders := (
            list(filter(folder_filter, version.superseded))
            if all(map(_parse_partition_month, folders))
            else version.superseded
        ):
            positioned_df = exclude_row_positions(
                positioned_df, self._parquet(ROW_POSITION_SCHEMA, delete_folders)
            )
        return (
            positioned_df.select(*df.columns, ROW_POSITION)
            if with_places
            else positioned_df.drop(ROW_POSITION) if delete_folders else df
        )

    def _parquet(self, schema: StructType | str, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/data/{folder}" for folder in folders]
        )

    def _store(
        self,
        df: DataFrame,
        base: TableVersion,
        marks: CommitMetadata | None,
        gather: bool = True,
    ) -> None:
        schema = df.drop(ROW_POSITION, LOAD_DATE).schema
        if base.folders and _get_column_types(schema) != _get_column_types(
            StructType.fromJson(base.schema)
        ):
            raise ValueError(
                f"rows of {schema.simpleString()} do not fit the table at {self.path}"
            )
        if base.folders and base.filed_by not in (None, self.filed_by):
            raise ValueError(
                f"the table at {self.path} is filed by {base.filed_by}, not by {self.filed_by}"
            )
        written_folders = self._write(df, f"{base.number + 1}-{uuid4().hex}", gather)
        delete_folders = [
            folder for folder in written_folders if f"{_SUPERSEDES}=true" in folder
        ]
        new_version = replace(
            base,
            number=base.number + 1,
            schema=base.schema if base.folders else schema.jsonValue(),
            folders=base.folders
            + [folder for folder in written_folders if folder not in delete_folders],
            superseded=base.superseded + delete_folders,
            marks={**base.marks, **(marks or {})},
            filed_by=self.filed_by,
            sorted_by=self.sorted_by,
            has_load_dates=base.has_load_dates or LOAD_DATE in df.columns,
            has_scattered_months=base.has_scattered_months
            or bool(self.filed_by and written_folders and not gather),
            buckets=None,
        )
        self.publish(new_version)

    def _write(self, df: DataFrame, folder_name: str, gather: bool) -> list[str]:
        """Write to ``data/<folder_name>`` and return the leaf folders. ``gather`` rebalances to reduce the file count."""
        partition_cols = {}
        if ROW_POSITION in df.columns:
            partition_cols[_SUPERSEDES] = F.isnotnull(ROW_POSITION)
        if self.filed_by:
            partition_cols[_MONTH_COLUMN] = month_key(self.filed_by)
        masked_cols = {
            name: F.when(F.isnull(ROW_POSITION), F.col(name))
            for name in df.drop(ROW_POSITION).columns
        }
        if partition_cols:
            df = df.withColumns(
                partition_cols | masked_cols
                if _SUPERSEDES in partition_cols
                else partition_cols
            )
        if partition_cols and gather:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            df = df.hint("rebalance", *partition_cols)
        writer = df.write
        if self.sorted_by:
            writer = df.sortWithinPartitions(
                *partition_cols, self.sorted_by
            ).write.options(**_SMALL_PAGE_OPTIONS)
        Location(self.spark, f"{self.path}/data/{folder_name}").claim()
        writer.options(**COMPRESSED_PARQUET_OPTIONS).partitionBy(
            list(partition_cols)
        ).parquet(f"{self.path}/data/{folder_name}")
        folders = [folder_name]
        for partition_col in partition_cols:
            entries = {
                folder: Location(self.spark, f"{self.path}/data/{folder}").names()
                for folder in folders
            }
            folders = [
                f"{folder}/{entry}"
                for folder in folders
                for entry in entries[folder]
                if entry.startswith(partition_col)
            ]
        return folders


def _parse_partition_month(folder: str) -> int:
    """Return the month key from a folder path, or 0 if it is not partitioned by month."""
    return int(folder.partition(f"{_MONTH_COLUMN}=")[2] or 0)


def _get_write_folders(version: TableVersion) -> set[str]:
    return {folder.partition("/")[0] for folder in version.folders + version.superseded}


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}
