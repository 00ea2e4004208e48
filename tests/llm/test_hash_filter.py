"""Test that the hash filter has no false negatives and a low false positive rate for a large benchmark."""

import numpy as np

from dealmart.llm.hash_filter import HashFilter, broadcast_filter


def test_large_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(1_000_000).selectExpr(
        "xxhash64(id) AS hash", "id % 1000 AS weight"
    )
    entries = df.toArrow()
    hashes = entries["hash"].to_numpy().view(np.uint64)
    hash_filter = HashFilter(broadcast_filter(df, "hash", "weight"))
    assert len(hash_filter.passing(hashes)) == len(hashes)
    assert (hash_filter.weights(hashes) >= entries["weight"].to_numpy()).all()
    assert (
        len(
            hash_filter.passing(
                np.random.default_rng(0).integers(0, 2**64, 3_000_000, np.uint64)
            )
        )
        < 150
    )


def test_empty_filter_rejects_all_hashes(spark):
    empty_filter = HashFilter(broadcast_filter(spark.range(0), "id"))
    assert not len(empty_filter.passing(np.arange(9, dtype=np.uint64)))
    assert not len(empty_filter.passing(np.empty(0, np.uint64)))
