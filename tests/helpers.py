"""Helpers for building small DataFrames and inspecting Spark execution."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from unittest import mock

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealmart.sources.tables import Table, TableVersion

at = datetime.fromisoformat


def frame(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def parquet_writes() -> Iterator[list[tuple[str, DataFrame]]]:
    """Capture the path and DataFrame of every Parquet write inside the block."""
    writes = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        writes.append((path, writer._df))
        original_write(writer, path, **options)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        yield writes


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows read by the DataFrame's file scans, before any filter."""
    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        df = df.select("*")
        df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def largest_task_share(df: DataFrame) -> float:
    """Measure skew as the fraction of rows produced by the largest task in the final stage."""
    with setting(
        df.sparkSession, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def killed_before_publishing(*names: str) -> Iterator[None]:
    """Make writes to the named tables fail after writing their data files but before committing."""
    original_publish = Table.publish

    def crash_or_publish(table: Table, version: TableVersion) -> None:
        if table.path.rpartition("/")[2] in names:
            raise SimulatedCrash(table.path)
        original_publish(table, version)

    with mock.patch.object(Table, "publish", crash_or_publish):
        yield
