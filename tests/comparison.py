"""Helpers for comparing Spark results with each other and with DuckDB query results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from dealmart.sources.schemas import RAW_TABLES


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet extracts in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in (*RAW_TABLES, "export_lines"):
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    assert_same_table(result.toArrow(), run_sql(query, data_dir))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and comparing floats to eight significant digits.

    Surrogate key values may differ, but must map one-to-one, with 0 mapping to 0.
    """
    assert _get_column_types(actual) == _get_column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    if surrogate_keys := [name for name in actual.column_names if name.endswith("_sk")]:
        sort_order = [
            (name, "ascending")
            for name in actual.column_names
            if name not in surrogate_keys
        ]
        actual, expected = actual.sort_by(sort_order), expected.sort_by(sort_order)
        for name in surrogate_keys:
            key_pairs = {
                (0, 0),
                *zip(actual[name].to_pylist(), expected[name].to_pylist()),
            }
            assert all(
                len(set(keys)) == len(key_pairs) for keys in zip(*key_pairs)
            ), f"{name} does not tell versions apart"
        actual, expected = actual.drop_columns(surrogate_keys), expected.drop_columns(
            surrogate_keys
        )
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(map(tuple, df.collect()), key=_nulls_first_key)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    floats_last = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    return sorted(
        zip(*[column.to_pylist() for column in floats_last]), key=_nulls_first_key
    )


def _nulls_first_key(row: tuple) -> list[tuple]:
    return [_sort_key(value) for value in row]


def _sort_key(value) -> tuple:
    if value is None:
        return ()
    return (_nulls_first_key(value),) if isinstance(value, list) else (value,)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-12)
    return got == wanted
