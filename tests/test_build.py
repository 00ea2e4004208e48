"""Tests for the daily CSV build, its restart behavior, its quality gate and the CLI."""

from __future__ import annotations

import pytest

from dealmart.cli import main
from dealmart.models.catalog import MODELS
from tests.comparison import to_sorted_tuples
from tests.made_up import HANDWRITTEN_TABLES, write_exports

# Drop user 1's duplicate profile and the activity of user 3 (blank name) so that all quality assertions pass.
VALID_TABLES = {
    **HANDWRITTEN_TABLES,
    "raw_users": HANDWRITTEN_TABLES["raw_users"][1:],
    "raw_activity": HANDWRITTEN_TABLES["raw_activity"][:-1],
}


def get_table_versions(warehouse):
    return {name: warehouse.table(name).version().number for name in warehouse.names()}


def test_strict_build_fails_on_unparseable_value(spark, warehouse, tmp_path, capsys):
    csv_dir = write_exports(
        tmp_path / "csv", {**HANDWRITTEN_TABLES, "raw_stages": [("1.0", "Lead")]}
    )
    assert main(["build", warehouse.root, "--csv", csv_dir, "--strict"], spark) == 1
    assert "raw_stages.stage_id = '1.0'" in capsys.readouterr().err
    assert not MODELS.keys() & set(warehouse.names())


def test_quality_gate_failure_keeps_last_valid_tables_and_exits_nonzero(
    spark, warehouse, tmp_path, capsys
):
    def run_cli(*args):
        return main(args, spark), capsys.readouterr().out

    csv_dir = write_exports(tmp_path / "csv", VALID_TABLES)
    assert run_cli("build", warehouse.root, "--csv", csv_dir, "--gate")[0] == 0

    write_exports(tmp_path / "csv", {"raw_stages": [("1", "Lead"), ("1", "Twin")]})
    exit_code, stdout = run_cli("build", warehouse.root, "--csv", csv_dir, "--gate")
    assert exit_code == 1 and "failed, assertion failures: 1" in stdout
    assert {
        name for name, version in get_table_versions(warehouse).items() if version == 1
    } == {"dim_stages", "fact_deals"}
    assert (
        "Last Offer"
        in run_cli(
            "sql",
            warehouse.root,
            "SELECT * FROM fact_deals JOIN dim_stages USING (stage_id)",
        )[1]
    )
    assert "dim_users" in run_cli("unused", warehouse.root)[1]

    output_path = str(tmp_path / "snapshot")
    run_cli(
        "query",
        "deal_snapshot_as_of",
        warehouse.root,
        "--set",
        "at=2024-01-16",
        "--output",
        output_path,
    )
    assert to_sorted_tuples(
        spark.read.parquet(output_path).select("deal_id", "stage_name")
    ) == [(100, "Lead"), (200, "Last Offer")]
