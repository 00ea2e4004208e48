"""Operators that split hot keys must return the same rows when shuffle output is lost and recomputed."""

from __future__ import annotations

from collections import Counter

import pytest

from dealmart.operators.joins import salted_join
from dealmart.operators.ordering import sort_globally
from dealmart.operators.timeline import Timeline, lead_value, position
from tests.helpers import setting


def lose_all_shuffle_output(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


OPERATORS = {
    "timeline": lambda df: Timeline.of(df, ["key"], ["time"])
    .measure(n=position(), next=lead_value("time"))
    .rows(),
    "salted join": lambda df: salted_join(df, df.groupBy("key").count(), ["key"]),
    "total order": lambda df: sort_globally(df, "key"),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_results_are_unchanged_after_shuffle_output_loss(strained, operator):
    df = (
        strained.range(3000)
        .repartition(6, "id")
        .selectExpr("if(id % 2 = 0, -1, id) AS key", "id % 5 AS time")
    )
    with setting(strained, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        expected = Counter(operator(df).collect())
        actual = Counter()
        # The iterator computes one partition at a time, so later partitions read recomputed shuffle output.
        for i, row in enumerate(operator(df).toLocalIterator()):
            actual[row] += 1
            if i in (500, 1500):
                lose_all_shuffle_output(strained)
    assert actual == expected
