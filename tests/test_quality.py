"""Tests for data quality check behavior beyond basic counts. The corrupted rows are synthetic."""

from __future__ import annotations

import pytest
from dealmart.quality.history_audits import audit_scd2_intervals
from tests.helpers import at, frame
from tests.made_up import write_extracts


def test_scd2_audit_detects_invalid_intervals(any_session):
    timestamps = [None, *[at(f"2024-01-0{day}") for day in range(1, 6)]]
    valid = [(1, 1, 1, 0), (1, 1, 3, 0), (1, 3, 0, 1)]
    inverted = [(2, 1, 2, 0), (2, 2, 1, 0)]
    gap = [(3, 1, 2, 0), (3, 4, 0, 1)]
    overlap = [(4, 1, 3, 0), (4, 2, 3, 1), (4, 3, 0, 1)]
    rows = [
        (key, timestamps[start], timestamps[end], is_current)
        for key, start, end, is_current in valid + inverted + gap + overlap
    ]
    versions_df = frame(
        any_session,
        rows,
        "key int, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current int",
    )
    assert audit_scd2_intervals(versions_df, "key").first().asDict() == {
        "entities": 4,
        "versions": 10,
        "current_versions": 4,
        "zero_length_versions": 1,
        "shared_keys": 1,
        "max_versions": 3,
        "broken_intervals": 3,
    }
