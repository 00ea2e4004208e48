"""Test shard assignment against a cumulative sum computed in Python."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dealmart.llm.queries import shard_manifest
from dealmart.llm.sharding import assign_shards, write_shards
from tests.comparison import to_sorted_tuples
from tests.helpers import frame, setting
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, write_tables


@pytest.mark.parametrize("shards", [1, 8, 700])
def test_rows_are_assigned_to_shards_by_midpoint_offset(any_session, shards):
    rng = random.Random(shards)
    sizes = [rng.choice([0, 1, 50, rng.randrange(10**15)]) for _ in range(500)] + [1]
    expected = []
    offset = 0
    rows_per_shard = Counter()
    for doc_id, size in enumerate(sizes):
        shard = (2 * offset + size) * shards // (2 * sum(sizes))
        expected.append((doc_id, size, shard, rows_per_shard[shard]))
        offset, rows_per_shard[shard] = offset + size, rows_per_shard[shard] + 1
    docs_df = frame(
        any_session,
        rng.sample(list(enumerate(sizes)), len(sizes)),
        "doc_id bigint, size bigint",
    )
    with setting(any_session, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert (
            to_sorted_tuples(assign_shards(docs_df, shards, F.col("size"))) == expected
        )


def test_handles_ties_nulls_and_column_name_collisions(spark):
    docs_df = frame(
        spark,
        [(None, None, "a", "b"), (1, -5, "a", "b"), *[(7, 10, "a", "b")] * 8],
        "doc_id int, range int, key string, shard string",
    )
    sharded_df = assign_shards(docs_df, 4, F.col("range"))
    assert sharded_df.columns == ["doc_id", "range", "key", "shard", "slot"]
    assert [row[3:] for row in to_sorted_tuples(sharded_df)] == [
        (0, 0),
        (0, 1),
        (0, 2),
        (0, 3),
        *[(shard, slot) for shard in (1, 2, 3) for slot in (0, 1)],
    ]


def test_written_shards_contain_all_documents_in_order(spark, tmp_path):
    write_shards(documents(spark, EDGE_CASE_TEXTS * 3), str(tmp_path / "shards"), 3)
    written_rows = (
        spark.read.parquet(str(tmp_path / "shards")).orderBy("shard", "slot").collect()
    )
    assert [row.text for row in written_rows] == EDGE_CASE_TEXTS * 3
    assert {row.shard for row in written_rows} == {0, 1, 2}


def test_manifest_reports_sizes_in_utf8_bytes(spark, tmp_path):
    actual = to_sorted_tuples(
        shard_manifest(spark, write_tables(tmp_path, EDGE_CASE_TEXTS)).drop(
            "shard", "slot"
        )
    )
    encoded = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    assert actual == [
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes", None)
        for doc_id, data in enumerate(encoded)
    ]
