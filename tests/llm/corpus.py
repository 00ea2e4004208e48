"""Synthetic text generators and DataFrame helpers for the corpus tests."""

from __future__ import annotations

import random
import string
from collections.abc import Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.comparison import assert_same_table
from tests.helpers import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "a\0b \0",
    "É é İ 😀\u00a0x\u2028y",
    "x" * 5000,
    "\r\n".join(["Same line."] * 3),
]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(random.Random(seed), num_words))


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[index : index + num_removed] = generate_words(rng, num_added)
    return words


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return frame(spark, list(enumerate(texts)), "doc_id bigint, text string")


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def read_sample_table(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def assert_agrees_with_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``result`` matches a DuckDB query, comparing only the columns the query returns."""
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        expected = conn.sql(query).to_arrow_table()
    assert_same_table(result.select(*expected.column_names).toArrow(), expected)


def write_tables(
    output_dir, texts: Sequence[str | None], benchmark_items: Sequence[str] = ()
) -> str:
    """Write all corpus tables, using ``texts`` as both documents and pages, and return the output directory."""
    ids = pa.array(range(len(texts)), pa.int64())
    texts = pa.array(texts, pa.string())
    nulls = pa.nulls(len(ids), pa.string())
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": nulls,
            "source": nulls,
            "n_chars": ids,
        },
        "pages": {"page_id": ids, "url": nulls, "html": texts},
        "labels": {"doc_id": ids, "quality": pa.array([1] * len(ids), pa.int32())},
        "benchmark": {
            "item_id": pa.array(range(len(benchmark_items)), pa.int64()),
            "text": pa.array(benchmark_items, pa.string()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), f"{output_dir}/{name}.parquet")
    return str(output_dir)
