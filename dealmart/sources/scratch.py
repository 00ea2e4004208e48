"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from dealmart.sources.files import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# The Parquet v2 writer uses delta encoding, which suits increasing ids, timestamps and counts.
COMPRESSED_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
}

_scoped_temp_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under ``spark.checkpoint.dir``, deleted when the scratch scope or application ends."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark))
    if (scoped_folders := _scoped_temp_folders.get()) is not None:
        scoped_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit. Use for steps that write all their outputs elsewhere."""
    scoped_folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, apart: Sequence[str] = ()
) -> DataFrame:
    """Compute ``rows`` once, write them to scratch storage and read them back, using ``spark`` if given.

    Unlike caching, this truncates the lineage and survives executor loss, while still allowing column
    pruning. The output is partitioned by the ``apart`` columns, which must be the DataFrame's last columns.
    """
    spark = spark or rows.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    rows.write.options(**COMPRESSED_PARQUET_OPTIONS).partitionBy(list(apart)).parquet(
        path
    )
    return spark.read.schema(rows.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()
