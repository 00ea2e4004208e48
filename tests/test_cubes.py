"""Compare distinct-count cubes with Spark's built-in cube."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from dealmart.operators.cubes import build_distinct_count_cube
from dealmart.reports.queries import activity_mix_cube
from tests.comparison import assert_same_rows
from tests.helpers import frame, get_executed_plan


def test_distinct_count_cube_matches_builtin_cube_on_boundary_values(spark):
    rng = random.Random(3)
    column_values = (
        [-(2**25), -1, 0, 2**25 - 1],
        [-(2**31), -1, 0, 2**31 - 1],
        [0, 1],
        [None, *range(-40, 40)],
        [None, 7],
    )
    rows = [tuple(map(rng.choice, column_values)) for _ in range(300)]
    df = frame(spark, rows, "day int, kind int, done int, user bigint, deal bigint")
    count_exprs = [
        F.count("*").alias("rows"),
        *[F.count_distinct(name).alias(f"{name}s") for name in ("user", "deal")],
    ]
    cube_df = build_distinct_count_cube(
        df, {"day": 26, "kind": 32, "done": 2}, users="user", deals="deal"
    )
    assert_same_rows(cube_df, df.cube("day", "kind", "done").agg(*count_exprs))


def test_activity_mix_cube_plan_has_no_expand(spark, handmade_dir):
    assert "Expand" not in get_executed_plan(activity_mix_cube(spark, handmade_dir))
