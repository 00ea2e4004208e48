"""Read and write bucketed Parquet folders, so that window functions over the bucket keys avoid a shuffle.

Spark supports bucketing only through its catalog, so each read or write temporarily registers the folder as an
external table. Dropping the table does not delete the files, which other readers can treat as plain Parquet.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from dealmart.sources.files import Location
from dealmart.sources.scratch import COMPRESSED_PARQUET_OPTIONS


@dataclass(frozen=True)
class BucketedFrame:
    """A DataFrame split by ``keys`` into ``count`` partitions. Only ``read_buckets`` exposes ``hidden`` columns."""

    rows: DataFrame
    keys: Sequence[str]
    count: int
    hidden: Sequence[str] = ()

    @property
    def layout(self) -> dict:
        """The schema and bucket spec that ``read_buckets`` needs to read the written folder."""
        return {
            "columns": self.rows.schema.toNullable().toDDL(),
            "keys": list(self.keys),
            "count": self.count,
        }

    def write(self, path: str) -> None:
        """Write the rows to a new folder, with one bucket per DataFrame partition."""
        spark = self.rows.sparkSession
        writer = self.rows.write.options(
            path=Location(spark, path).full_path(), **COMPRESSED_PARQUET_OPTIONS
        )
        with _temporary_catalog_table(spark) as table_name:
            writer.bucketBy(self.count, *self.keys).saveAsTable(
                table_name, format="parquet"
            )


def read_buckets(
    spark: SparkSession, path: str, columns: str, keys: Sequence[str], count: int
) -> DataFrame:
    """Read a bucketed folder using the ``BucketedFrame.layout`` it was written with."""
    with _temporary_catalog_table(spark) as table_name:
        bucket_clause = f"CLUSTERED BY ({', '.join(keys)}) INTO {count} BUCKETS"
        escaped_path = (
            Location(spark, path).full_path().replace("\\", "\\\\").replace("'", "\\'")
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({columns}) USING parquet {bucket_clause} LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.dealmart_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
