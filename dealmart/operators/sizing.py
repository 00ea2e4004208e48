"""DataFrame size estimation for choosing join and sort strategies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from dealmart.functions.columns import null_to_zero
from dealmart.session import get_broadcast_max_bytes

_ROW_OVERHEAD_BYTES = 32
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
# Spark's estimates are based on compressed file sizes, so they are trusted only when below a limit by this factor.
_ESTIMATE_MARGIN = 64


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on the source files. Does not trigger a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame, extra_row_bytes: int = 0) -> bool:
    """Return whether ``df`` fits the broadcast limit. Runs a job to measure it unless its estimate is well below."""
    max_bytes = get_broadcast_max_bytes(df.sparkSession)
    if estimate_size_bytes(df) * _ESTIMATE_MARGIN < max_bytes:
        return True
    return (
        df.agg(null_to_zero(F.sum(estimate_row_bytes(df) + extra_row_bytes))).first()[0]
        < max_bytes
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in a broadcast table."""
    variable_width_sizes = [
        null_to_zero(F.octet_length(F.col(field.name).cast("string")))
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    return sum(
        variable_width_sizes,
        F.lit(_ROW_OVERHEAD_BYTES + 8 * len(df.schema)).cast("bigint"),
    )
