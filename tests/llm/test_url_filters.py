"""Test the point-in-time join of captures to the URL filter list. All hosts and list entries are synthetic."""

import random

from dealmart.llm.url_filters import ACTIONS, screen_captures, validity_intervals
from tests.comparison import to_sorted_tuples
from tests.helpers import at, frame

ENTRIES_SCHEMA = "pattern string, action string, category string, listed_at timestamp_ntz, expires_at timestamp_ntz"
CAPTURES_SCHEMA = "page_id bigint, url string, fetched_at timestamp_ntz"


def day(day_of_month):
    return day_of_month and at(f"2024-01-{day_of_month:02}")


def make_entries_df(spark, rows):
    return frame(
        spark,
        [
            (pattern, action, "spam", day(start), day(end))
            for pattern, action, start, end in rows
        ],
        ENTRIES_SCHEMA,
    )


def test_builds_validity_intervals_from_entries(spark):
    rows = [
        ("A.test", "block", 1, None),
        ("a.test.", "remove", 5, None),
        ("a.test", "block", 9, 12),
        ("a.test", "block", 9, 12),
    ]
    rows += [
        ("b.test/x/", "allow", 3, None),
        ("b.test/x", "block", 3, 20),
        ("b.test/x", "allow", 7, None),
    ]
    rows += [
        (None, "block", 1, None),
        ("c.test", None, 1, None),
        ("c.test", "block", None, None),
        ("c.test", "block", 4, 2),
    ]
    assert to_sorted_tuples(
        validity_intervals(make_entries_df(spark, rows)).select(
            "pattern", "valid_from", "valid_to", "action"
        )
    ) == [
        ("a.test", day(1), day(5), "block"),
        ("a.test", day(9), day(12), "block"),
        ("b.test/x", day(3), day(7), "block"),
        ("b.test/x", day(7), None, "allow"),
    ]


def test_patterns_match_whole_host_labels_and_path_segments(spark):
    entries = [
        ("bad.test", "block", 2, 9),
        ("bad.test/open", "allow", 2, None),
        ("[::1]", "block", 1, None),
    ]
    cases = [
        ("HTTP://user:pw@WWW.Bad.Test.:8080/a?b#c", 2, True),
        (f" bad.test/{'deep/' * 20_000} ", 8, True),
        ("https://bad.test", 1, False),
        ("https://bad.test", 9, False),
        ("https://bad.test", None, False),
        ("https://notbad.test/bad.test?bad.test", 5, False),
        ("https://bad.test@good.test/", 5, False),
        ("https://x.bad.test//open/page", 5, False),
        ("https://bad.test/opener", 5, True),
        ("http://[::1]:80/", 5, True),
        *[
            (url, 5, False)
            for url in (None, "", "http://", "not a url", "@" * 200_000 + " x")
        ],
    ]
    rows = [
        (page_id, url, day(fetch_day), "x")
        for page_id, (url, fetch_day, _) in enumerate(cases)
    ]
    result_df = screen_captures(
        frame(spark, rows, f"{CAPTURES_SCHEMA}, pattern string"),
        make_entries_df(spark, entries),
    )
    assert [
        row[1] for row in to_sorted_tuples(result_df.select("page_id", "blocked"))
    ] == [blocked for _, _, blocked in cases]


def test_screening_matches_changelog_replay(any_session):
    rng = random.Random(4)
    hosts = ["a.test"] * 4 + ["x.a.test", "b.test"]
    paths = ["", "/p", "/p/q"]
    changelog = {
        (
            rng.choice(hosts),
            rng.choice(paths),
            rng.randint(1, 28),
            rng.randrange(3),
        ): rng.choice([None, rng.randint(1, 30)])
        for _ in range(90)
    }
    fetches = [
        (rng.choice(hosts), rng.choice([*paths, "/r"]), rng.randint(1, 30))
        for _ in range(600)
    ]

    def get_expected_match(host, path, fetch_day):
        matching_entries = [
            entry
            for entry in sorted(changelog)
            if f".{host}".endswith(f".{entry[0]}")
            and f"{path}/".startswith(f"{entry[1]}/")
        ]
        latest_entries = {
            entry[:2]: entry for entry in matching_entries if entry[2] <= fetch_day
        }.values()
        active_entries = [
            entry
            for entry in latest_entries
            if ACTIONS[entry[3]] != "remove" and fetch_day < (changelog[entry] or 99)
        ]
        best_match = max(
            active_entries,
            key=lambda entry: (len(entry[0]), len(entry[1])),
            default=None,
        )
        return (
            (best_match[0] + best_match[1], ACTIONS[best_match[3]], day(best_match[2]))
            if best_match
            else (None, None, None)
        )

    entries_df = make_entries_df(
        any_session,
        [
            (host + path, ACTIONS[action], start, end)
            for (host, path, start, action), end in changelog.items()
        ],
    )
    captures = [
        (page_id, f"https://{host}{path}", day(fetch_day))
        for page_id, (host, path, fetch_day) in enumerate(fetches)
    ]
    result_df = screen_captures(
        frame(any_session, captures * 2, CAPTURES_SCHEMA), entries_df
    ).select("page_id", "pattern", "action", "valid_from")
    assert to_sorted_tuples(result_df) == [
        (page_id, *get_expected_match(*fetch))
        for page_id, fetch in enumerate(fetches)
        for _ in range(2)
    ]


def test_handles_empty_entries_and_empty_captures(spark):
    captures_df = frame(spark, [(None, "https://a.test/", day(1))], CAPTURES_SCHEMA)
    assert to_sorted_tuples(
        screen_captures(captures_df, make_entries_df(spark, [])).select(
            "host", "blocked"
        )
    ) == [("a.test", False)]
    assert screen_captures(
        captures_df.limit(0), make_entries_df(spark, [("a.test", "block", 1, None)])
    ).isEmpty()
