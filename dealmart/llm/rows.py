"""Helpers for passing input rows through a transformation unchanged, without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORIGINAL = "original"


def pack_original_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the given working columns, with each input row packed into a struct to avoid name collisions."""
    return df.select(F.struct("*").alias(ORIGINAL), *columns)


def unpack_original_rows(df: DataFrame) -> DataFrame:
    return df.select(f"{ORIGINAL}.*")


def readable(column_name: str = "text") -> Column:
    """Sanitize a text column so Python can decode it: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column_name), F.lit("")).alias(column_name)
