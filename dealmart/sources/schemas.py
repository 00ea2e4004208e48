"""Raw layer table definitions. All exported columns are read as strings, without schema inference."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from dealmart.sources.files import Location


@dataclass(frozen=True)
class RawTable:
    """A table in the CRM export.

    ``dated`` tables are appended to daily, and their Parquet extracts record each row's arrival in ``load_date``.
    """

    export_name: str
    columns: tuple[str, ...]
    sort_column: str
    dated: bool = False

    @property
    def name(self) -> str:
        return f"raw_{self.export_name}"

    @property
    def schema(self) -> StructType:
        return StructType([StructField(name, StringType()) for name in self.columns])


RAW_TABLES = {
    table.name: table
    for table in (
        RawTable(
            "activity",
            ("activity_id", "type", "assigned_to_user", "deal_id", "done", "due_to"),
            sort_column="activity_id",
            dated=True,
        ),
        RawTable("activity_types", ("id", "name", "active", "type"), sort_column="id"),
        RawTable(
            "deal_changes",
            ("deal_id", "change_time", "changed_field_key", "new_value"),
            sort_column="change_time",
            dated=True,
        ),
        RawTable(
            "fields",
            ("id", "field_key", "name", "field_value_options"),
            sort_column="id",
        ),
        RawTable("stages", ("stage_id", "stage_name"), sort_column="stage_id"),
        RawTable(
            "users", ("id", "name", "email", "modified"), sort_column="id", dated=True
        ),
    )
}

LINES_SCHEMA = "file_name string, line_no bigint, line string"


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table's Parquet extract from ``<folder>/<name>.parquet``."""
    table = RAW_TABLES[name]
    path = f"{folder}/{name}.parquet"
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"the extract of {name} is missing: {path}")
    schema = table.schema.add("load_date", DateType()) if table.dated else table.schema
    return spark.read.schema(schema).parquet(path)


def build_load_date_filters(cutoffs: Sequence[date]) -> list[Column]:
    """Build filters that split ``load_date`` into [start, end) ranges at ascending cutoffs, with nulls in the first."""
    load_date = F.col("load_date")
    before_cutoffs = [
        F.lit(False),
        *[load_date.isNull() | (load_date < cutoff) for cutoff in cutoffs],
        F.lit(True),
    ]
    return [
        ~before_start & before_end
        for before_start, before_end in pairwise(before_cutoffs)
    ]


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Scan ``<folder>/export_lines.parquet``: delivered CSV files, one row per line."""
    return spark.read.schema(LINES_SCHEMA).parquet(f"{folder}/export_lines.parquet")
