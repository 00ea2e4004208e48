"""Small synthetic raw tables for tests. All names, emails and corrupted text are fictitious."""

from __future__ import annotations

import csv
import json
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from dealmart.sources.schemas import RAW_TABLES

Tables = Mapping[str, Sequence[tuple]]


def _make_options_json(*labels: str) -> str:
    return json.dumps(
        [
            {"id": str(option_id), "label": label}
            for option_id, label in enumerate(labels, 1)
        ]
    )


# Small enough to compute every model's expected output by hand.
HANDWRITTEN_TABLES = {
    "raw_activity_types": [
        ("1", "Meeting", "Yes", "meeting"),
        ("2", "Call", "Yes", "call"),
        ("3", "Fax", "No", "fax"),
    ],
    "raw_stages": [("1", "Lead"), ("2", None), ("9", " Last Offer ")],
    "raw_fields": [
        ("13", "add_time", "Created", None),
        ("3", "user_id", "Owner", None),
        (
            "10",
            "stage_id",
            "Stage",
            _make_options_json("LEAD", "Qualified", "Only an option"),
        ),
        (
            "23",
            "lost_reason",
            "Why lost",
            _make_options_json(
                "Feature Gap", "Pricing Issues", "Went Silent", "went silent"
            ),
        ),
    ],
    "raw_users": [
        ("1", " Ada ", " ADA@Example.com ", "2024-01-01T00:00:00"),
        ("1", "Ada L", "ada.l@example.com", "2024-02-01T00:00:00"),
        ("2", "Bo", "bo@example.com", "2024-03-01T00:00:00"),
        ("3", "  ", "ghost@example.com", "2024-01-01T00:00:00"),
    ],
    "raw_deal_changes": [
        ("100", "2024-01-10T23:00:00", "add_time", "2024-01-10T23:00:00"),
        ("100", "2024-01-11T01:00:00", "user_id", "1"),
        ("100", "2024-01-12T09:00:00", "STAGE_ID", " 1 "),
        ("100", "2024-02-01T00:00:00", "user_id", "2"),
        ("100", "2024-02-05T09:00:00", "lost_reason", "2"),
        ("200", "2024-01-15T08:00:00", "stage_id", "9"),
        ("200", "2024-01-20T08:00:00", "stage_id", "10"),
        ("200", "2024-01-21T08:00:00", "title", "Renewal"),
    ],
    "raw_activity": [
        ("1", "meeting", "1", "100", "True", "2024-01-05T00:00:00"),
        ("2", " CALL ", "1", "100", "False", "2024-01-11T01:00:00"),
        ("2", "fax", "1", "200", "TRUE", "2024-02-01T00:00:00"),
        ("3", "webinar", "2", "999", " true", "2024-02-10T00:00:00"),
        ("4", "meeting", "3", "100", "True", "2024-03-01T00:00:00"),
    ],
}

EDGE_CASE_FILES = {
    "stages/plain.csv": [
        "stage_id,stage_name",
        "007, padded ",
        '2,"a ""b"", c"',
        ',""',
        "",
    ],
    "stages/damaged.csv": ["stage_id,stage_name", "3", "4,x,y", '5,a"b', '6,"cut'],
    "stages/turned.csv": [
        'extra,"stage_name",extra,stage_id',
        "x,nan,y,1",
        'x,back\\,y,"2"',
        'x,"a"b,y,3',
        " ",
    ],
    "stages/header_only.csv": ["stage_id,stage_name"],
    "stages/twice.csv": ["stage_id,stage_name,stage_id", "1,a,1"],
    "stages/spaced.csv": ["stage_id, stage_name", "1,a", ""],
    "stages/broken_header.csv": ['stage_id,"stage_name', "1,a"],
    "users/nested/long.csv": [
        "modified,email,name,id",
        ',,"' + '""é,' * 20_000 + '",9',
    ],
    "contacts/unknown.csv": ["id,name", "1,a"],
    "stages": ["stage_name,stage_id", "no folder,8"],
}

_MALFORMED_VALUES = (
    None,
    "",
    " ",
    "nan",
    "7.0",
    "#7",
    "\t7",
    "7\n",
    "99999999999999999999",
    "2024-02-30",
    "202403",
    "٧",
)
_TEXTS = (
    "plain",
    "Plain",
    " padded ",
    'said "yes", then\nleft',
    "back\\slash\\",
    "ü ✓ 🙂",
    "\uffff",
    "#",
    "1",
    "2",
)
# Timestamps that fall on a cutoff or window boundary in at least one report.
_BOUNDARY_TIMES = (
    "2023-01-01",
    "2024-01-01",
    "2024-07-01",
    "2024-12-01",
    "2024-12-11",
    "2025-01-01",
    "2024-03-10T02:30:00",
)


def generate_edge_case_tables(seed: int = 1) -> Tables:
    """Generate tables with ties, malformed values, late arrivals and duplicates, skewed toward one deal, user and row."""
    rng = random.Random(seed)
    base_times = [datetime.fromisoformat(boundary) for boundary in _BOUNDARY_TIMES]
    base_times += [
        datetime(2022, 12, 1) + timedelta(seconds=rng.randrange(790 * 86400))
        for _ in range(40)
    ]
    offsets_seconds = (
        0,
        0,
        0,
        -1,
        1,
        1800,
        1801,
        3601,
        86400,
        3 * 86400,
        21 * 86400,
        27 * 86400,
        28 * 86400,
    )

    def add_noise(text: str) -> str | None:
        return (
            rng.choice(_MALFORMED_VALUES)
            if rng.random() < 0.06
            else rng.choice((text, text, text, f" {text} "))
        )

    def generate_id(upper_bound: int) -> str | None:
        value = 1 if rng.random() < 0.34 else rng.randrange(-1, upper_bound)
        return add_noise(rng.choice(("{:d}", "{:d}", "{:03d}", "{:+d}")).format(value))

    def generate_timestamp() -> str | None:
        value = rng.choice(base_times) + timedelta(seconds=rng.choice(offsets_seconds))
        formats = ("%Y-%m-%dT%H:%M:%S",) * 6
        formats += (
            "%Y-%m-%d %H:%M:%S.5-03:30",
            "%Y%m%d%H%M%S",
            "%d %b %Y",
            "%d/%m/%Y %H:%M:%S",
        )
        return add_noise(value.strftime(rng.choice(formats)))

    def add_duplicates_and_load_dates(rows: list[tuple]) -> list[tuple]:
        load_dates = [
            date(2023, 6, 1),
            date(2024, 1, 1),
            date(2024, 7, 1),
            date(2024, 7, 2),
            date(2024, 11, 30),
        ]
        load_dates += [date(2024, 12, 1), date(2024, 12, 15), date(2024, 12, 16)]
        return [
            (*row, rng.choice(load_dates))
            for row in rows + rng.sample(rows, len(rows) // 10)
        ]

    def generate_deal_change() -> tuple:
        value_generators = {
            "add_time": generate_timestamp,
            "stage_id": lambda: add_noise(
                str(rng.choice((0, 1, 2, 2, 3, 10, 10, 10, 11, -4, 2**31)))
            ),
            "user_id": lambda: generate_id(14),
            "lost_reason": lambda: generate_id(7),
            "deal_value": lambda: generate_id(9000),
        }
        field_weights = {
            "add_time": 8,
            "stage_id": 40,
            "user_id": 22,
            "lost_reason": 2,
            "deal_value": 6,
            "channel": 6,
        }
        field_weights |= {
            "title": 3,
            "note": 3,
            "STAGE_ID": 3,
            " stage_id": 1,
            "": 1,
            None: 2,
        }
        (field_key,) = rng.choices(list(field_weights), list(field_weights.values()))
        deal_id = (
            generate_id(90) if field_key != "lost_reason" else str(rng.randrange(2, 90))
        )
        return (
            deal_id,
            generate_timestamp(),
            field_key,
            value_generators.get(
                (field_key or "").lower(), lambda: add_noise(rng.choice(_TEXTS))
            )(),
        )

    def generate_activity() -> tuple:
        activity_type = add_noise(
            rng.choice(("meeting", "CALL", "fax", "Déjeuner", "webinar"))
        )
        done = rng.choice(
            ("True", "True", "true", "False", "False", " True", "1", None)
        )
        return (
            generate_id(400),
            activity_type,
            generate_id(14),
            generate_id(95),
            done,
            generate_timestamp(),
        )

    def generate_user() -> tuple:
        email = add_noise(
            f"Box{rng.randrange(60) if rng.random() < 0.2 else 0}@example.com"
        )
        return (
            generate_id(12),
            add_noise(rng.choice(("Ada", "Ada", "ada", "Bo"))),
            rng.choice((email, None)),
            generate_timestamp(),
        )

    edge_case_options = (
        "",
        "nan",
        "[]",
        '{"id": "1"}',
        '[{"id": "1"',
        '[{"id": "1"}] x',
        "[{'id': '1'}]",
        '[{"id": "1"}]]',
    )
    edge_case_options += (
        '[{"id": 1, "label": {"b": [1, 2], "a": true}}, 3, null, "{\\"id\\": 5}", [{"id": 6}], {"ID": 7}]',
    )
    single_change_values = {
        "title": "Plain",
        "add_time": "2024-05-02",
        "user_id": "2",
        "lost_reason": "1",
        "deal_value": "70",
    }
    single_change_deals = [
        (str(deal_id), "2024-05-01", *change)
        for deal_id, change in enumerate(single_change_values.items(), 500)
    ]
    return {
        "raw_activity_types": HANDWRITTEN_TABLES["raw_activity_types"]
        + [("4", None, " Yes", " Call"), (None, "No id", "yes", "fax")]
        + [("2", "A lunch", None, "DÉJEUNER"), ("x", "", "", None)],
        "raw_stages": HANDWRITTEN_TABLES["raw_stages"]
        + [("01", "Again"), ("3", "  "), ("10", None), ("2147483648", "Too big")],
        "raw_fields": HANDWRITTEN_TABLES["raw_fields"]
        + [
            (None, "channel", None, _make_options_json("Web", "")),
            ("24", "lost_reason", "Again", _make_options_json("Went Silent")),
        ]
        + [("7", "title", str(i), text) for i, text in enumerate(edge_case_options)],
        "raw_users": add_duplicates_and_load_dates(
            [generate_user() for _ in range(130)]
            + [("1", "Ada", None, "2024-01-01")] * 40
        ),
        "raw_deal_changes": add_duplicates_and_load_dates(
            [generate_deal_change() for _ in range(1500)]
            + [("2", "2024-07-01", "stage_id", "3")] * 400
            + single_change_deals
        ),
        "raw_activity": add_duplicates_and_load_dates(
            [generate_activity() for _ in range(700)]
            + [("5", "call", None, "1", "True", "2024-07-01")] * 200
        ),
        "export_lines": [
            (file_name, line_no, line)
            for file_name, lines in EDGE_CASE_FILES.items()
            for line_no, line in enumerate(lines, 1)
        ]
        + [("stages/headless.csv", 2, "1,a")],
    }


def write_extracts(output_dir: Path, tables: Tables) -> str:
    """Write all Parquet extracts, using an empty table for any not provided."""
    for name in RAW_TABLES:
        pq.write_table(
            make_raw_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    schema = pa.schema(
        {"file_name": pa.string(), "line_no": pa.int64(), "line": pa.string()}
    )
    pq.write_table(
        _make_arrow_table(schema, tables.get("export_lines", [])),
        output_dir / "export_lines.parquet",
    )
    return str(output_dir)


def write_exports(output_dir: Path, tables: Tables, **dialect) -> str:
    """Write each given raw table to a CSV file with a header row."""
    output_dir.mkdir(exist_ok=True)
    for name in RAW_TABLES.keys() & tables.keys():
        table = RAW_TABLES[name]
        with open(
            output_dir / f"{table.export_name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file, **dialect).writerows(
                [table.columns, *[row[: len(table.columns)] for row in tables[name]]]
            )
    return str(output_dir)


def make_raw_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    table = RAW_TABLES[name]
    column_types = dict.fromkeys(table.columns, pa.string()) | (
        {"load_date": pa.date32()} if table.dated else {}
    )
    return _make_arrow_table(pa.schema(column_types), rows)


def _make_arrow_table(schema: pa.Schema, rows: Sequence[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
