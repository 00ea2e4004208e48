"""Test that table commits are atomic and scratch space uses the cluster's checkpoint directory."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest

from dealmart.concurrency import map_concurrently
from dealmart.incremental.merging import Batch, upsert
from dealmart.operators.key_ranges import (
    build_key_range_filter,
    prefilter_by_batch_keys,
)
from dealmart.operators.reshape import union_by_name
from dealmart.session import BROADCAST_MAX_BYTES
from dealmart.sources.scratch import (
    CHECKPOINT_DIR,
    materialize,
    scratch_folder,
    scratch_scope,
)
from dealmart.sources.tables import UNDATED_MONTH_KEY, Table
from tests.comparison import to_sorted_tuples
from tests.helpers import (
    SimulatedCrash,
    at,
    frame,
    killed_before_publishing,
    get_executed_plan,
    count_scanned_rows,
)


def to_local_path(path):
    return Path(path.removeprefix("file:"))


def test_overwriting_table_from_itself_preserves_reader_snapshots(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    table.append(spark.range(1))
    assert to_sorted_tuples(snapshot_df) == [(0,), (1,)]
    assert to_sorted_tuples(table.read()) == [(0,), (10,), (11,)]
    assert to_sorted_tuples(table.read_appended({3})) == [(0,)]


def test_failed_and_uncommitted_writes_leave_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(2), {"batch": 1})
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(
            spark.range(-3, 1, numPartitions=1).selectExpr("1 DIV id AS id"),
            {"batch": 2},
        )
    with killed_before_publishing("numbers"), pytest.raises(SimulatedCrash):
        table.append(spark.range(5), {"batch": 2})
    assert to_sorted_tuples(table.read()) == [(0,), (1,)]
    assert table.version().marks == {"batch": 1}
    assert len(table.unused_folders()) == 2


def test_publish_rejects_existing_version(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        table.publish(table.version())


def test_append_rejects_schema_mismatch(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="do not fit"):
        table.append(spark.range(1).selectExpr("string(id) AS id"))


def test_reads_month_partitions_and_replaces_rows_by_position(spark, warehouse):
    def make_events_df(*rows):
        return frame(spark, rows, "id int, time timestamp_ntz")

    table = warehouse.table("events", filed_by="time")
    table.replace(
        make_events_df(
            (1, at("2024-01-31")),
            (2, at("2024-02-01")),
            (3, None),
            (5, at("2024-02-02")),
        )
    )
    assert [
        table.read({month}).count() for month in (202401, 202402, UNDATED_MONTH_KEY)
    ] == [1, 2, 1]
    table.append(
        union_by_name(
            [
                table.read({202402}, with_places=True).where("id = 2"),
                make_events_df((4, at("2024-01-01"))),
            ]
        )
    )
    assert [row[0] for row in to_sorted_tuples(table.read())] == [1, 3, 4, 5]
    assert [row[0] for row in to_sorted_tuples(table.read({202401}))] == [1, 4]
    assert table.read(set()).collect() == []
    with pytest.raises(ValueError, match="filed by time"):
        warehouse.table("events").append(make_events_df((6, None)))


@pytest.mark.parametrize("filed_by", [None, "time"])
def test_compaction_preserves_rows_and_commit_metadata(spark, warehouse, filed_by):
    table = warehouse.table("events", filed_by)
    for batch_id in range(3):
        table.append(
            frame(spark, [(batch_id, at("2024-01-01"))], "id int, time timestamp_ntz"),
            {"batch": batch_id},
        )
    expected_rows = to_sorted_tuples(table.read())
    for _ in range(2):
        warehouse.table("events").compact()
    assert (to_sorted_tuples(table.read()), len(table.read().inputFiles())) == (
        expected_rows,
        1,
    )
    assert (table.version().number, table.version().marks) == (4, {"batch": 2})
    assert table.version().filed_by == filed_by


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [None],
        [-(2**63), 2**63 - 1, 2**63 - 2, 0, 0, None],
        [7**power for power in range(22)],
    ],
)
def test_key_range_filter_matches_every_key(spark, keys):
    keys_df = frame(spark, [(key,) for key in keys], "key bigint")
    assert to_sorted_tuples(
        keys_df.where(build_key_range_filter(keys_df, "key", most=3))
    ) == to_sorted_tuples(keys_df)


def test_key_range_filter_excludes_widest_gaps(spark):
    keys_df = frame(spark, [(1,), (3,), (50,), (90,), (92,)], "id bigint")
    filtered_df = spark.range(100).where(build_key_range_filter(keys_df, "id", most=3))
    assert [row.id for row in filtered_df.collect()] == [1, 2, 3, 50, 90, 91, 92]


@pytest.mark.parametrize("filed_by", [None, "time"])
def test_sorted_table_supports_upsert_and_lookup_without_full_scan(
    spark, warehouse, filed_by
):
    unsorted_df = spark.range(0, 100_000, 1, 2).selectExpr(
        "id * 7919 % 100000 AS id", "timestamp_ntz'2024-01-01' AS time"
    )
    table = warehouse.table("deals", filed_by, sorted_by="id")
    table.replace(unsorted_df.selectExpr("*", "false AS changed"))
    batch_df = unsorted_df.where("id IN (5, 40000) OR id >= 99998").selectExpr(
        "*", "true AS changed"
    )
    upsert(table, batch_df, "id", Batch(1))
    for _ in range(2):
        assert (
            to_sorted_tuples(table.read().where("changed"))
            == to_sorted_tuples(table.read_near(batch_df))
            == to_sorted_tuples(batch_df)
        )
        assert to_sorted_tuples(
            table.read().selectExpr("count(*)", "count(DISTINCT id)")
        ) == [(100_000, 100_000)]
        assert count_scanned_rows(table.read_near(batch_df)) < 8_000
        warehouse.table("deals").compact()


def test_prefilter_returns_all_versions_of_batch_keys_without_full_scan(
    spark, warehouse
):
    versions_df = spark.range(0, 100_000, 1, 1).selectExpr(
        "id % 50000 AS user_id", "id AS version"
    )
    stored_df = warehouse.store("dim_users", versions_df, sorted_by="user_id")
    batch_df = frame(
        spark, [(7,), (7,), (None,), (40_000,), (60_000,)], "user_id bigint"
    )
    filtered_df = prefilter_by_batch_keys(stored_df, batch_df, "user_id")
    assert to_sorted_tuples(filtered_df) == [
        (7, 7),
        (7, 50_007),
        (40_000, 40_000),
        (40_000, 90_000),
    ]
    assert count_scanned_rows(filtered_df) < 4_000


def test_tables_are_readable_by_name(spark, warehouse):
    with pytest.raises(FileNotFoundError, match="dim_numbers"):
        warehouse.read("dim_numbers")
    warehouse.store("dim_numbers", spark.range(3))
    warehouse.register_views()
    assert spark.sql("SELECT count(*) FROM dim_numbers").first()[0] == 3


def test_materialize_writes_under_checkpoint_dir(spark):
    checkpoint_dir = to_local_path(
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        to_local_path(file).is_relative_to(checkpoint_dir)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        scratch_folder(cluster_session)


def test_scratch_scope_removes_only_dirs_created_inside_it(spark):
    unscoped_dir = scratch_folder(spark)
    with scratch_scope():
        scoped_dirs = [
            scratch_folder(spark),
            *map_concurrently(spark, scratch_folder, [spark]),
        ]
        assert all(to_local_path(path).exists() for path in scoped_dirs)
    assert not any(to_local_path(path).exists() for path in scoped_dirs)
    assert to_local_path(unscoped_dir).exists()


def test_read_excludes_many_superseded_rows_without_shuffling_table(spark, warehouse):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_MAX_BYTES, "20000")
    table = Table(session, warehouse.table("numbers").path)
    table.replace(session.range(0, 50_000, 1, 2))
    table.append(table.read(with_places=True).where("id % 67 != 0 AND id < 45000"))
    assert to_sorted_tuples(table.read()) == [
        (number,) for number in range(50_000) if number % 67 == 0 or number >= 45_000
    ]
    assert "BroadcastHashJoin" in get_executed_plan(
        table.read()
    ) and "SortMergeJoin" not in get_executed_plan(table.read())


def test_replace_partitions_without_shuffle_and_compaction_merges_files(
    spark, warehouse
):
    df = spark.range(0, 60, 1, 3).selectExpr(
        "id", "make_timestamp_ntz(2024, id % 2 + 1, 1, 0, 0, 0) AS time"
    )
    table = warehouse.table("events", filed_by="time", sorted_by="id")
    table.replace(df)
    assert (len(table.read().inputFiles()), table.read({202402}).count()) == (6, 30)
    table.compact()
    assert (len(table.read().inputFiles()), to_sorted_tuples(table.read())) == (
        2,
        to_sorted_tuples(df),
    )
    compacted_version = table.version()
    table.compact()
    assert table.version() == compacted_version


def test_sequential_ids_and_timestamps_compress_well(spark, warehouse):
    df = spark.range(0, 200_000, 1, 1).selectExpr(
        "id", "timestampadd(SECOND, id, timestamp_ntz'2024-01-01') AS time"
    )
    for stored_df in (warehouse.store("events", df), materialize(df)):
        assert (
            sum(to_local_path(file).stat().st_size for file in stored_df.inputFiles())
            < 200_000
        )
        assert stored_df.count() == 200_000 and df.exceptAll(stored_df).isEmpty()
