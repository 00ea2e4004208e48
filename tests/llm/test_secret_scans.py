"""Test secret detection and redaction. All credentials are synthetic."""

import base64
import hashlib
import random
import re
import string
import uuid
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealmart.llm.queries import BYTE_RANKS, secret_scan
from dealmart.llm.secret_scans import (
    MAX_CHARS_PER_TOKEN,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from dealmart.llm.vocabularies import vocabulary_path
from tests.comparison import to_sorted_tuples
from tests.helpers import frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_table,
)

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_pattern_spans(text):
    spans = [
        ("assign", *match.span())
        for match in re.finditer(SECRET_ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(
        Path(vocabulary_path(BYTE_RANKS)).read_bytes(), MAX_CHARS_PER_TOKEN
    )


def find_flagged_as_random(scanner, candidates):
    spans = scanner.scan(
        pa.array([f"see {candidate}, then" for candidate in candidates])
    )
    return [
        candidate
        for candidate, candidate_spans in zip(candidates, spans)
        if any(span.kind == "random" for span in candidate_spans)
    ]


TEXT_FRAGMENTS = [
    "Token",
    "to\u212aen",
    "API_key",
    "passwd",
    "=",
    ": ",
    '"',
    " ",
    "😀",
    "AKIA",
    "12345678",
    "abcdef012345",
    "x",
]


@settings(deadline=None, max_examples=400)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(scanner, text):
    assert [
        span[:3] for span in scanner.scan(pa.array([text]))[0] if span.kind != "random"
    ] == find_pattern_spans(text)


def test_chars_per_token_heuristic_detects_random_strings(scanner):
    rng = random.Random(1)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 60))
        )
        for _ in range(300)
    ]
    keys += [f"live_{key}" for key in keys[:100]] + [
        base64.b64encode(rng.randbytes(32)).decode() for _ in range(200)
    ]
    assert len(find_flagged_as_random(scanner, keys)) >= 0.98 * len(keys)


def test_long_random_string_yields_single_span(scanner):
    blob = "".join(random.Random(2).choices(string.ascii_letters, k=2_000_000))
    assert scanner.scan(pa.array([blob])) == [[("random", 0, len(blob), 0)]]


def test_digests_identifiers_and_long_words_are_not_flagged_as_random(scanner):
    seeds = [bytes([i]) for i in range(40)]
    non_secrets = [
        hashlib.new(algorithm, seed).hexdigest().upper()
        for algorithm in ("md5", "sha1", "sha256")
        for seed in seeds
    ]
    non_secrets += [
        f"urn/{uuid.UUID(bytes=hashlib.md5(seed).digest())}" for seed in seeds
    ]
    non_secrets += [
        prefix + base64.b64encode(hashlib.sha256(seed).digest()).decode()
        for seed in seeds
        for prefix in ("sha256-", ";base64,")
    ]
    non_secrets += [
        "AbstractSingletonProxyFactoryBean",
        "parseXMLHttpRequestBody2JSON",
        "usr/lib/x86_64-linux-gnu/libz",
    ]
    non_secrets += [
        "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT",
        "12345678901234567890123",
        "-" * 40,
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
    ]
    assert find_flagged_as_random(scanner, non_secrets) == []


def test_spans_use_code_point_offsets_in_long_texts(spark):
    prefix = f"😀é {generate_text(1, 400_000)} "
    rows_by_id = collect_by_id(
        find_secrets(
            documents(spark, [f"{prefix}password=hunter2222", *EDGE_CASE_TEXTS]),
            vocabulary_path(BYTE_RANKS),
        )
    )
    assert list(map(tuple, rows_by_id.pop(0).spans)) == [
        ("assign", len(prefix), len(prefix) + 19, len(prefix) + 9)
    ]
    assert [row.spans for row in rows_by_id.values()] == [[]] * len(EDGE_CASE_TEXTS)


def test_redaction_masks_each_secret_once_and_preserves_other_data(spark):
    text = f'é token = "{"ab12" * 10}" and q8Zr4LmX0vTk7NbW2yHs9PdC.'
    docs_df = frame(
        spark,
        [(1, text, "a"), (1, text, "a"), (None, None, None), (2, "", "b")],
        "doc_id int, text string, spans string",
    )
    redacted_row = (1, 'é token = "[SECRET]" and [SECRET].', "a")
    assert to_sorted_tuples(redact_secrets(docs_df, vocabulary_path(BYTE_RANKS))) == [
        (None, None, None),
        redacted_row,
        redacted_row,
        (2, "", "b"),
    ]


def test_report_matches_reference_on_sample_documents(spark, medium_dir):
    rows_by_id = collect_by_id(secret_scan(spark, medium_dir))
    for document in read_sample_table(medium_dir):
        spans = find_pattern_spans(document["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert rows_by_id[document["doc_id"]][1:] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
