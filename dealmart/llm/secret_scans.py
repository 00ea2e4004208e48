"""Finding credentials in text by fixed patterns and by token efficiency. Nothing is shuffled.

A BPE vocabulary has long tokens for what people write and none for random strings, which therefore take about
one token for every one and a half characters. Digests and identifiers are just as random but no secret, so they
are set aside first.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealmart.llm.batches import limit_arrow_batch_size, split_batches
from dealmart.llm.rows import readable
from dealmart.llm.vocabularies import broadcast_file

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
MAX_CHARS_PER_TOKEN = 1.9

# Per kind: its pattern, the least length of the secret in it, and a cheaper pattern that every text with one has.
_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<secret>[A-Z0-9+/_.=-]+)""",
        8,
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=]""",
    ),
    "access": (r"(?P<secret>AKIA[A-Z0-9]+)", 16, "AKIA"),
    "hex": (r"(?<![0-9a-f])(?P<secret>[0-9a-f]{32,})", 32, "[0-9a-f]{32}"),
    "random": (r"(?<![\w+/-])(?P<secret>[\w+/-]{20,}={0,2})", 20, r"[\w+/-]{20}"),
}

# Strings that look random, or long, but are public by design.
_ALLOWLIST_PATTERN = re.compile(
    r"""
      (0x)? (?i: [0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56} | [0-9a-f]{64} | [0-9a-f]{96} | [0-9a-f]{128} )
    | (?i: md5 | sha1 | sha256 | sha384 | sha512 ) - [\w+/-]+ =*       # digest that names its algorithm
    | Qm [1-9A-HJ-NP-Za-km-z]{44} | baf [a-z2-7]{56}                   # content identifier
    | [0-9a-f]{24} | [0-7] [0-9A-HJKMNP-TV-Z]{25}                      # object id, ULID
    """,
    re.ASCII | re.VERBOSE,
)
_UUID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE)
# One part of a name or path: a number, a time stamp, or a word in any usual casing with perhaps a number after it.
_NAME_PART = re.compile(
    r"(?:[A-Z]+|[a-z]*(?:[A-Z][a-z]{2,})*|[A-Z][a-z])\d*|\d+T\d+Z?", re.ASCII
)
_PART_SEPARATOR = re.compile(r"[_/+-]")
# What stands right before an inlined file or a checksum.
_ALLOWLIST_PREFIX = re.compile(
    r"(?i)(;base64,|\b(md5|sha-?\d+|h1|checksum|digest|etag)\W{1,4})\Z"
)

# How the rank files expect text to be split.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Span(NamedTuple):
    """Code points from ``start`` until before ``end``. The secret begins at ``secret_start``, after any name."""

    kind: str
    start: int
    end: int
    secret_start: int


_SPANS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "secret_start": pa.int64(),
        }
    )
)


class SecretScanner:
    """Scans the batches of one task."""

    def __init__(self, rank_file: bytes, max_chars_per_token: float):
        self._rank_file = rank_file
        self._max_chars_per_token = max_chars_per_token
        self._encoding: tiktoken.Encoding | None = None

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        """Each text's spans, by start and then in the order of ``KINDS``. Those of one kind never overlap."""
        found: list[list[Span]] = [[] for _ in range(len(texts))]
        for kind, (pattern, least_length, sign) in _PATTERNS.items():
            suspects = pc.match_substring_regex(texts, sign).fill_null(False)
            for row in np.flatnonzero(suspects.to_numpy(zero_copy_only=False)):
                for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                    if len(match["secret"]) >= least_length and (
                        kind != "random" or self._is_random(match)
                    ):
                        found[row].append(
                            Span(kind, *match.span(), match.start("secret"))
                        )
        return [sorted(spans, key=lambda span: span.start) for spans in found]

    def _is_random(self, match: re.Match) -> bool:
        candidate = match[0]
        parts = _PART_SEPARATOR.split(_UUID.sub("", candidate.rstrip("=")))
        if all(
            _NAME_PART.fullmatch(part) or _ALLOWLIST_PATTERN.fullmatch(part)
            for part in parts
        ):
            return False
        lead = match.string[max(0, match.start() - 16) : match.start()]
        if _ALLOWLIST_PATTERN.fullmatch(candidate) or _ALLOWLIST_PREFIX.search(lead):
            return False
        return len(candidate) <= self._max_chars_per_token * self._count_tokens(
            candidate
        )

    def _count_tokens(self, text: str) -> int:
        if self._encoding is None:
            lines = map(bytes.split, self._rank_file.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
            self._encoding = tiktoken.Encoding(
                "ranks",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
        # Encoding one long run takes quadratic time.
        return sum(
            len(self._encoding.encode_ordinary(text[at : at + 256]))
            for at in range(0, len(text), 256)
        )


def find_secrets(
    documents: DataFrame,
    rank_path: str,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> DataFrame:
    """For every row: ``doc_id`` and the ``spans`` of its secrets. ``rank_path`` is a tiktoken rank file.

    The kinds are ``assign`` (a value given to a name such as password), ``access`` (a cloud access key), ``hex``
    (32 or more hex digits) and ``random`` (20 or more characters that fail the token test). Spans of different
    kinds may overlap. Texts of any length are scanned whole, and null or empty ones have no spans. Every row is
    scanned on its own, whatever its id, and other columns are not read.
    """
    limit_arrow_batch_size(documents.sparkSession)
    rank_file = broadcast_file(documents.sparkSession, rank_path)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = SecretScanner(rank_file.value, max_chars_per_token)
        for batch in split_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "spans": pa.array(scanner.scan(batch["text"]), _SPANS),
                }
            )

    schema = "doc_id bigint, spans array<struct<kind string, start bigint, end bigint, secret_start bigint>>"
    return documents.select(F.col("doc_id").cast("bigint"), readable()).mapInArrow(
        scan, schema
    )


def redact_secrets(
    documents: DataFrame,
    rank_path: str,
    mask: str = "[SECRET]",
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> DataFrame:
    """All rows and columns, with ``mask`` in place of every secret of ``find_secrets``; overlapping ones get one.

    The name in an assignment stays, and a null text stays null.
    """
    limit_arrow_batch_size(documents.sparkSession)
    rank_file = broadcast_file(documents.sparkSession, rank_path)

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = SecretScanner(rank_file.value, max_chars_per_token)
        for batch in split_batches(batches):
            texts = batch["text"]
            found = scanner.scan(texts)
            masked = [
                _mask_spans(texts[row].as_py(), spans, mask)
                for row, spans in enumerate(found)
                if spans
            ]
            texts = pc.replace_with_mask(
                texts,
                pa.array(map(bool, found), pa.bool_()),
                pa.array(masked, texts.type),
            )
            yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)

    documents = documents.withColumn("text", F.make_valid_utf8("text"))
    return documents.mapInArrow(redact, documents.schema)


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    kept, reached = [], 0
    for span in sorted(spans, key=lambda span: span.secret_start):
        if span.secret_start >= reached:
            kept.append(text[reached : span.secret_start])
        reached = max(reached, span.end)
    return mask.join([*kept, text[reached:]])
