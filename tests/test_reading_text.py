"""Tests for parsing integers, timestamps, JSON options and CSV lines. All malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io

import pytest

from dealmart.functions.calendar import days_between, month_of, seconds_between
from dealmart.functions.keys import surrogate_key
from dealmart.functions.text import (
    categorize,
    is_blank,
    normalized,
    read_integer,
    parse_flag,
)
from dealmart.functions.timestamps import read_timestamp, detect_timestamp_format
from dealmart.operators.free_form_times import with_free_form_time
from dealmart.operators.reshape import flatten_json_objects
from tests.helpers import at, frame, setting


def make_text_df(spark, values):
    return frame(spark, [(value,) for value in values], "text string")


def evaluate(spark, values, expression):
    return dict(make_text_df(spark, values).select("text", expression).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_read_integer_accepts_only_in_range_ascii_integers(spark, ansi):
    valid_cases = {"7": 7, " 007 ": 7, "+7": 7, "-0": 0, "0" * 30 + "1": 1}
    valid_cases |= {str(limit): limit for limit in (2**63 - 1, -(2**63))}
    invalid_texts = [
        None,
        "",
        " ",
        "7.0",
        "1e3",
        "#7",
        "nan",
        "\t7",
        "7\n",
        "7 7",
        "+",
        "--7",
        "٧",
        str(2**63),
    ]
    expected = valid_cases | dict.fromkeys(invalid_texts)
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        assert evaluate(spark, expected, read_integer("text")) == expected
        int32_cases = {str(2**31 - 1): 2**31 - 1, str(2**31): None}
        assert evaluate(spark, int32_cases, read_integer("text", "int")) == int32_cases


def test_only_plain_spaces_are_trimmed(spark):
    expected = {" DÉJEUNER ": "déjeuner", "\tA ": "\ta ", "  ": "", None: None}
    assert evaluate(spark, expected, normalized("text")) == expected
    blank_cases = {None: True, "": True, "  ": True, "\t": False}
    assert evaluate(spark, blank_cases, is_blank("text")) == blank_cases


def test_parse_flag_and_categorize_never_return_null(spark):
    flags = {"True": 1, "TRUE": 1, " True": 0, "1": 0, None: 0}
    assert evaluate(spark, flags, parse_flag("text", "true")) == flags
    categories = {"a": "first", "c": "second", "A": "other", None: "other"}
    assert (
        evaluate(
            spark,
            categories,
            categorize("text", {"first": "ab", "second": "ac"}, "other"),
        )
        == categories
    )


FIXED_FORMAT_CASES = {
    "2024-03-09T14:05:33": ("iso", "2024-03-09 14:05:33"),
    " 2024-03-09 14:05:33 ": ("iso", "2024-03-09 14:05:33"),
    "2024-02-29": ("iso", "2024-02-29"),
    "2024-03-10T02:30:00": ("iso", "2024-03-10 02:30:00"),
    "2024-03-09T14:05:33.999999999Z": ("iso", "2024-03-09 14:05:33"),
    "1969-12-31T23:59:59.9": ("iso", "1969-12-31 23:59:59"),
    "2024-01-01T01:00:00.5+05:30": ("iso", "2023-12-31 19:30:00"),
    "2024-03-09T14:05:33-00:30": ("iso", "2024-03-09 14:35:33"),
    "2024-03-09T18:00:00+18:00": ("iso", "2024-03-09"),
    "1582-10-10": ("iso", "1582-10-10"),
    "1721803630": ("epoch", "2024-07-24 06:47:10"),
    "000000001": ("epoch", "1970-01-01 00:00:01"),
    "9999999999": ("epoch", "2286-11-20 17:46:39"),
    "20240309": ("compact", "2024-03-09"),
    "20240309140533": ("compact", "2024-03-09 14:05:33"),
    "9/3/2024": ("day_first", "2024-03-09"),
    "09/03/2024 14:05:33": ("day_first", "2024-03-09 14:05:33"),
    "9 mAR 2024": ("day_first", "2024-03-09"),
    "31 Dec 2024 23:59:59": ("day_first", "2024-12-31 23:59:59"),
}
INVALID_FIXED_FORMAT_TEXTS = [
    *[
        "",
        "nan",
        "now",
        "epoch",
        "2024",
        "202407",
        "06:47:10",
        "2024-3-9",
        "2024-03-09T14:05",
        "2024-03-09Z",
    ],
    *[
        "2023-02-29",
        "0000-01-01",
        "2024-03-09T24:00:00",
        "2024-03-09T23:59:60",
        "2024-03-09t14:05:33",
    ],
    *["2024-03-09T14:05:33+18:01", "2024-03-09T14:05:33+01:60"],
    *["2024-03-09T14:05:33.", "2024-03-09T14:05:33.1234567890"],
    *[
        "2024-03-09\n",
        "\t2024-03-09",
        "2024-03-09  14:05:33",
        "20241301",
        "20240309250000",
        "17218036300",
    ],
    *[
        "13/13/2024",
        "0/3/2024",
        "9/3/24",
        "9 March 2024",
        "9 Foo 2024",
        "9/Mar/2024",
        "9 3 2024",
    ],
]


def test_parses_fixed_format_timestamps(any_session):
    parsed_df = make_text_df(
        any_session, [*FIXED_FORMAT_CASES, *INVALID_FIXED_FORMAT_TEXTS]
    ).withColumn("time", read_timestamp("text"))
    rows = parsed_df.select(
        "text", detect_timestamp_format("text", "time"), "time"
    ).collect()
    expected = {
        text: (format_name, at(time))
        for text, (format_name, time) in FIXED_FORMAT_CASES.items()
    }
    expected |= dict.fromkeys(INVALID_FIXED_FORMAT_TEXTS, ("unreadable", None))
    assert {text: (format_name, time) for text, format_name, time in rows} == expected


FREE_FORM_CASES = {
    "Sat, 09 Mar 2024 14:05:33 GMT": ("2024-03-09 14:05:33", "second"),
    "Sat, 09 Mar 2024 14:05:33 +0530": ("2024-03-09 08:35:33", "second"),
    "Sat Mar  9 14:05:33 PST 2024": ("2024-03-09 22:05:33", "second"),
    "Saturday, the 9th of March 2024 at 2:05 p.m. CET": (
        "2024-03-09 13:05:00",
        "minute",
    ),
    "March 9, 2024 12 AM": ("2024-03-09 00:00:00", "hour"),
    "12pm on 9 Sept 2024": ("2024-09-09 12:00:00", "hour"),
    "2024/3/9 7:05 UTC+2": ("2024-03-09 05:05:00", "minute"),
    "2024-03-09T14:05Z": ("2024-03-09 14:05:00", "minute"),
    "2024-03-09 14:05:33,25 MSK": ("2024-03-09 11:05:33", "second"),
    "20240309T140533Z": ("2024-03-09 14:05:33", "second"),
    "24 Jul 2024 EST": ("2024-07-24 05:00:00", "day"),
    "11/1/23 +14:00": ("2023-01-10 10:00:00", "day"),
    "9.3.24": ("2024-03-09", "day"),
    "09-Mar-99": ("1999-03-09", "day"),
    "9mar2024": ("2024-03-09", "day"),
    "3/25/2024": ("2024-03-25", "day"),
    "\t2024-3-9\n": ("2024-03-09", "day"),
    "August 2024": ("2024-08-01", "month"),
    "03/2024": ("2024-03-01", "month"),
    "202403": ("2024-03-01", "month"),
    "2024": ("2024-01-01", "year"),
    "1721803630123": ("2024-07-24 06:47:10", "second"),
    "1721803630.5": ("2024-07-24 06:47:10", "second"),
}
UNPARSEABLE_TIMES = [
    *[
        None,
        "",
        "soon",
        "n/a",
        "Monday",
        "09:15:44",
        "9 March",
        "13/13/2024",
        "30 Feb 2024",
        "0000-00-00 00:00:00",
    ],
    *[
        "2023-11-05T25:10:00",
        "9 Mar 2024 13 pm",
        "9 Mar 2024 14:65",
        "9 Mar 2024 14:05 IST",
    ],
    *["March 2024 14:05", "202413", "1234", "9999", "2106", "March 2024 EST"],
]


def test_parses_free_form_timestamps(any_session):
    rows = with_free_form_time(
        make_text_df(any_session, [*FREE_FORM_CASES, *UNPARSEABLE_TIMES]),
        "text",
        "time",
        "precision",
    ).collect()
    expected = {
        text: (at(time), precision)
        for text, (time, precision) in FREE_FORM_CASES.items()
    }
    expected |= dict.fromkeys(UNPARSEABLE_TIMES, (None, None))
    assert {text: (time, precision) for text, time, precision in rows} == expected


def test_time_arithmetic_ignores_session_time_zone(any_session):
    # The second timestamp falls in New York's daylight saving time gap.
    timestamps_df = frame(
        any_session,
        [(at("2024-03-09 23:00"), at("2024-03-10 02:30"))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    row = timestamps_df.select(
        days_between("a", "b"), seconds_between("a", "b"), month_of("b")
    ).first()
    assert tuple(row) == (1, 12600, at("2024-03-01").date())


def test_surrogate_keys_depend_only_on_id_and_timestamp(any_session):
    rows = [
        (1, 1, at("2024-01-01")),
        (1, 1, at("2024-01-02")),
        (2, 2, at("2024-01-01")),
        (1, 1, None),
    ]
    versions_df = frame(
        any_session, rows, "narrow int, wide bigint, start timestamp_ntz"
    )
    keys_from_int, keys_from_bigint = zip(
        *versions_df.select(
            surrogate_key("narrow", "start"), surrogate_key("wide", "start")
        ).collect()
    )
    assert keys_from_int == keys_from_bigint
    assert len(set(keys_from_bigint)) == 4 and keys_from_bigint[3] == 0


def test_flattens_json_options(spark):
    null_result = [(None, None)]
    expected = {
        '[{"id": "1", "label": "Soir\\u00e9e "}, {"id": "1", "label": ""}]': [
            ("1", "Soirée "),
            ("1", None),
        ],
        '[{"id": 1, "label": {"b": [1, 2]}}, {"id": null, "Label": "x"}]': [
            ("1", '{"b":[1,2]}'),
            (None, None),
        ],
        ' [3, null, "{\\"id\\": 5}", [{"id": 6}]] ': null_result * 4,
        '[{"id": 12345678901234567890.123, "label": [-1e2, "n1 \\"s2", true]}]': [
            ("12345678901234567890.123", '[-1e2,"n1 \\"s2",true]')
        ],
        '[{"id": "1", "id": "2", "label": false}, "{\\"id\\": \\"9\\"}"]': [
            ("2", "false"),
            (None, None),
        ],
        **dict.fromkeys([None, "", "nan", "[]", '{"id": "1"}'], null_result),
        **dict.fromkeys(['[{"id": "1"', '[{"id": "1"}] x', "[{'id': 1}]"], null_result),
    }
    df = make_text_df(spark, expected).selectExpr("text", "text AS options")
    actual = {}
    for text, *field_values in flatten_json_objects(
        df, "options", {"id": "id", "label": "label"}
    ).collect():
        actual.setdefault(text, []).append(tuple(field_values))
    assert actual == expected
