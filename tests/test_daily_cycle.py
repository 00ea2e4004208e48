"""Tests for the warehouse lifecycle: build, incremental loads, maintenance and their shared business rules."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dealmart.cli import main
from dealmart.concurrency import map_concurrently
from dealmart.definitions import get_definition_sql
from dealmart.models.catalog import MODELS, Catalog
from dealmart.models.queries import deal_outcomes
from dealmart.streaming import changes
from tests.comparison import assert_matches_sql, to_sorted_tuples
from tests.helpers import SimulatedCrash, at, killed_before_publishing
from tests.made_up import (
    HANDWRITTEN_TABLES,
    make_raw_arrow_table,
    write_exports,
    write_extracts,
)

CHANGES_TABLE = "raw_deal_changes"


def deliver_exports(base_dir, load_date, tables):
    for export in Path(write_exports(base_dir / load_date, tables)).iterdir():
        (base_dir / "in" / export.stem).mkdir(parents=True, exist_ok=True)
        (base_dir / "in" / export.stem / f"{load_date}.csv").write_bytes(
            export.read_bytes()
        )


def get_table_versions(warehouse):
    return {name: warehouse.table(name).version().number for name in warehouse.names()}


def test_build_with_incremental_merges_matches_full_build(
    spark, warehouse, handmade_dir, tmp_path
):
    def run_cli(*args):
        assert main([args[0], warehouse.root, *args[1:]], spark) == 0

    incremental_tables = (CHANGES_TABLE, "raw_activity", "raw_users")
    initial_load = {
        name: rows[1::3] if name in incremental_tables else rows[::2]
        for name, rows in HANDWRITTEN_TABLES.items()
    }
    run_cli(
        "build",
        "--csv",
        write_exports(tmp_path / "csv", initial_load),
        "--load-date",
        "2025-01-01",
    )
    deliver_exports(
        tmp_path,
        "2025-01-02",
        {
            name: rows[2::3] if name in incremental_tables else rows[1::2]
            for name, rows in HANDWRITTEN_TABLES.items()
        },
    )
    with killed_before_publishing("fact_activities"), pytest.raises(SimulatedCrash):
        run_cli("merge", str(tmp_path / "in"))
    run_cli("merge", str(tmp_path / "in"))
    run_cli("maintain")
    deliver_exports(
        tmp_path,
        "2025-01-04",
        {name: HANDWRITTEN_TABLES[name][::3] for name in incremental_tables},
    )
    run_cli("merge", str(tmp_path / "in"))
    versions_before_rerun = get_table_versions(warehouse)
    run_cli("merge", str(tmp_path / "in"))

    assert get_table_versions(warehouse) == versions_before_rerun
    map_concurrently(
        spark,
        lambda name: assert_matches_sql(
            warehouse.read(name), get_definition_sql(name), handmade_dir
        ),
        MODELS,
    )
    assert warehouse.read("raw_users").columns == ["id", "name", "email", "modified"]
    loads_df = (
        Catalog.open(spark, warehouse.root)
        .dated("raw_users")
        .select("name", "load_date")
    )
    assert [
        (name, load_date.day) for name, load_date in to_sorted_tuples(loads_df)
    ] == [("  ", 4), (" Ada ", 4), ("Ada L", 1), ("Bo", 2)]


def test_export_with_unterminated_quote_writes_no_tables(spark, warehouse, tmp_path):
    csv_dir = write_exports(tmp_path / "csv", HANDWRITTEN_TABLES)
    # The export is intentionally truncated.
    Path(csv_dir, "stages.csv").write_text('stage_id,stage_name\n1,"Lea')
    assert main(["build", warehouse.root, "--csv", csv_dir], spark) == 1
    assert warehouse.names() == []


def test_reports_merges_and_streams_inherit_build_options(spark, warehouse, tmp_path):
    csv_dir = write_exports(tmp_path / "csv", HANDWRITTEN_TABLES)
    assert (
        main(
            [
                "build",
                warehouse.root,
                "--csv",
                csv_dir,
                "--won-stage",
                "9",
                "--free-form-times",
            ],
            spark,
        )
        == 0
    )
    won_changes = [
        ("300", "5 Mar 2024 2 PM EST", "stage_id", "9"),
        ("300", "2024-03-02", "add_time", "March 2024"),
    ]
    deliver_exports(tmp_path, "2025-01-02", {CHANGES_TABLE: won_changes})
    (tmp_path / CHANGES_TABLE).mkdir()
    pq.write_table(
        make_raw_arrow_table(
            CHANGES_TABLE, HANDWRITTEN_TABLES[CHANGES_TABLE] + won_changes
        ),
        tmp_path / CHANGES_TABLE / "all.parquet",
    )
    assert main(["merge", warehouse.root, str(tmp_path / "in")], spark) == 0
    assert main(["stream", "current-state", warehouse.root, str(tmp_path)], spark) == 0

    for deals_df in (
        deal_outcomes(spark, warehouse.root),
        changes.read_current_state(warehouse),
    ):
        assert to_sorted_tuples(deals_df.select("deal_id", "status")) == [
            (100, "lost"),
            (200, "open"),
            (300, "won"),
        ]
    passed_df = (
        warehouse.read("fact_deals")
        .where("is_passed = 1")
        .select("deal_id", "valid_from", "day_in_pipeline")
    )
    assert to_sorted_tuples(passed_df) == [
        (200, at("2024-01-15 08:00"), None),
        (300, at("2024-03-05 19:00"), 4),
    ]
