"""Compare every query with its SQL definition on sample data, edge-case data in a stress-test session, and empty data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from dealmart.definitions import list_definitions, get_definition_sql
from dealmart.queries import get_all_queries
from tests.comparison import assert_same_table, run_sql
from tests.helpers import get_executed_plan

QUERIES = get_all_queries()
SESSION_BY_DATASET = {
    "small_dir": "spark",
    "awkward_dir": "strained",
    "empty_dir": "spark",
}


@pytest.fixture(scope="module")
def results(request):
    """Run the selected cases concurrently, since per-job overhead dominates query time on tiny datasets.

    Each case maps to a future holding the executed plans of the query's writes and result, and the result rows.
    """
    write_plans = ContextVar("written")
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        write_plans.get().append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def run_query(name, session, data_dir):
        write_plans.set([])
        result_df = QUERIES[name](session, data_dir)
        return (
            "".join([*write_plans.get(), get_executed_plan(result_df)]),
            result_df.toArrow(),
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with mock.patch.object(
        DataFrameWriter, "parquet", capture_plan_and_write
    ), ThreadPoolExecutor(8) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(
                run_query,
                case["name"],
                *map(
                    request.getfixturevalue,
                    (SESSION_BY_DATASET[case["data"]], case["data"]),
                ),
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", SESSION_BY_DATASET)
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name in list_definitions()]
)
def test_query_matches_sql_definition(request, results, name, data):
    expected = run_sql(get_definition_sql(name), request.getfixturevalue(data))
    plan, actual = results[name, data].result()
    assert_same_table(actual, expected)
    for slow_operator in ("CartesianProduct", "NestedLoop", "EvalPython"):
        assert slow_operator not in plan
