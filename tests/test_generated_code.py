"""Check that Spark's generated code for loading and staging stays below the JVM's JIT method size limit."""

from __future__ import annotations

import re

import pytest

from dealmart.models.catalog import Catalog
from tests.helpers import setting
from tests.made_up import HANDWRITTEN_TABLES


@pytest.mark.parametrize(
    "model", ["stg_deal_changes", "stg_activities", "stg_users", "dim_deal_history"]
)
def test_free_form_timestamp_codegen_stays_below_jit_method_size_limit(
    spark, handmade_dir, capsys, model
):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        Catalog.open(spark, handmade_dir, free_form_times=True)[model].explain(
            "codegen"
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
