"""Spark session setup for the CLI, and library-specific Spark configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

HOT_KEY_MIN_ROWS = "spark.dealmart.hotKey.minRows"
BROADCAST_MAX_BYTES = "spark.dealmart.broadcast.maxBytes"
SORT_MAX_ROWS = "spark.dealmart.sort.maxRows"


def get_hot_key_min_rows(spark: SparkSession) -> int:
    """Return the minimum row count for splitting a hot key. Keys with fewer rows run faster in a single task."""
    return int(spark.conf.get(HOT_KEY_MIN_ROWS, "65536"))


def get_broadcast_max_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes. A join side is broadcast only if its measured size is below it."""
    return int(spark.conf.get(BROADCAST_MAX_BYTES, str(32 * 1024 * 1024)))


def get_sort_max_rows(spark: SparkSession) -> int:
    """Return the approximate maximum rows to sort per task, which determines a timeline's partition count."""
    return int(spark.conf.get(SORT_MAX_ROWS, "1000000"))


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. These settings do not affect results, so the library works with any session."""
    builder = SparkSession.builder.appName("dealmart").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            # Recording the Python call site of every column expression slows down plan building.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # The library ships no session artifacts, and artifact isolation causes generated code to be recompiled.
            "spark.sql.artifact.isolation.enabled": "false",
            # A build or streaming micro-batch generates more classes than the default 100-entry codegen cache holds.
            "spark.sql.codegen.cache.maxEntries": "5000",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()
