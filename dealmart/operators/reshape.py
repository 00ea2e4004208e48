"""Operators that reshape DataFrames without a shuffle."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from dealmart.functions.columns import any_of, with_pushdown_barrier
from dealmart.functions.text import empty_to_null

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of strings, numbers and booleans, avoiding the Python workers of ``createDataFrame``."""
    struct_type = StructType.fromDDL(schema)
    records_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(records_json), ArrayType(struct_type)))
    )


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, without evaluating those columns twice.

    Downstream filters on the last column are not pushed below this step. Filters on the others still reach the scan.
    """
    *other_cols, last_col = columns
    value = (
        F.when(~any_of(map(F.isnull, other_cols)), F.col(last_col))
        if other_cols
        else last_col
    )
    return df.withColumn(last_col, with_pushdown_barrier(value)).where(
        F.isnotnull(last_col)
    )


def sparse_pivot(
    log_df: DataFrame,
    key: str,
    value_col: str,
    parsers: Mapping[str, tuple[str, Callable[[str], Column]]],
) -> DataFrame:
    """Pivot a key-value log into typed columns without aggregating rows.

    ``parsers`` maps each output column to its source key and the function that parses its value.
    Rows with other keys are kept, with null in all the new columns.
    """
    pivot_cols = {
        name: F.when(F.col(key) == source_key, parse(value_col))
        for name, (source_key, parse) in parsers.items()
    }
    return log_df.withColumns(pivot_cols).drop(value_col)


def flatten_json_objects(
    df: DataFrame, json_col: str, field_mapping: Mapping[str, str]
) -> DataFrame:
    """Explode the JSON array in ``json_col`` into rows; ``field_mapping`` maps output columns to JSON fields.

    Fields are returned as strings, with numbers preserved verbatim, and are null if missing, null or empty.
    Non-object elements, empty arrays and values that are not valid JSON arrays each produce a row of nulls.
    """
    json_text = F.col(json_col)
    is_array = (
        _is_single_json_value(json_text)
        & F.from_json(json_text, "array<string>", _STRICT_JSON).isNotNull()
    )
    elements = F.when(is_array, F.from_json(_tag_scalars(json_text), "array<string>"))
    exploded_df = df.withColumn("element", F.explode_outer(elements))
    values = F.json_tuple(
        "element", *[f"s{field}" for field in field_mapping.values()]
    ).alias(*field_mapping)
    other_cols = [name for name in df.columns if name != json_col]
    return exploded_df.select(*other_cols, values).withColumns(
        {name: empty_to_null(_untag_scalar(F.col(name))) for name in field_mapping}
    )


def _tag_scalars(json_text: Column) -> Column:
    """Prefix every JSON string with ``s``, and convert every number to a string prefixed with ``n``.

    Spark's JSON parsers would round numbers, and cannot distinguish an object from a string containing one.
    """
    tagged_json = F.regexp_replace(json_text, f'"({_STRING_BODY})"', '"s$1"')
    return F.regexp_replace(
        tagged_json, rf'\G((?:[^"\d-]++|"{_STRING_BODY}")*+)([\d.eE+-]++)', '$1"n$2"'
    )


def _untag_scalar(value: Column) -> Column:
    untagged_json = F.regexp_replace(
        value, f'"n([^"]*+)"|(")s({_STRING_BODY}")', "$1$2$3"
    )
    return F.when(value.rlike(r"\A[sn]"), F.substr(value, F.lit(2))).otherwise(
        untagged_json
    )


def _is_single_json_value(json_text: Column) -> Column:
    """Check for exactly one JSON value. Brackets force Spark to parse trailing content it would otherwise ignore."""
    wrapped_length = F.json_array_length(F.concat(F.lit("["), json_text, F.lit("]")))
    length_with_sentinel = F.json_array_length(
        F.concat(F.lit("["), json_text, F.lit(",0]"))
    )
    return (wrapped_length == 1) & (length_with_sentinel == 2)
