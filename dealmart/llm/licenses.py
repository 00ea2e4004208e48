"""Detect license notices by exact phrase matching and by finding text blocks that contain most of a template's words.

The first pass counts the template words across the corpus to order them by ascending frequency. The second pass does
a map-side join of each block with the templates, so no text is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealmart.llm.batches import limit_arrow_batch_size, split_batches, split
from dealmart.llm.containment_join import TemplateIndex
from dealmart.llm.license_templates import PHRASES, TEMPLATES, Template
from dealmart.llm.words import ALPHANUMERIC, Words, find_words

# A block ends at a newline that follows a sentence end or precedes a blank line. Other newlines are just line wrapping.
_BLOCK_END = re.compile(rb"\n(?:(?<=[.!?]\n)|(?<=[.!?][\r \"')]\n)|[ \t\r]*\n)")
_MAX_TEMPLATE_WORDS = 5_000_000

_SCHEMA = """doc_id bigint, n_words bigint, phrases array<struct<label string, word bigint>>,
    matches array<struct<template int, label string, first_word bigint, last_word bigint, containment double,
    decisive boolean>>"""


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the positions of ``phrases`` and the template ``matches`` for each row.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased, indexed from 0. A block
    is a paragraph. It matches a template if it contains at least a ``threshold`` fraction of the template's distinct
    words, in any order. A match is ``decisive`` if it includes the template's ``naming`` keywords and no other such
    match fits the block better; tied matches are all decisive.

    Texts are never truncated, and null or empty texts have no words. Rows are scanned independently, regardless
    of id, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    template_hashes = _word_hashes([template.text for template in templates])
    if sum(map(len, template_hashes)) > _MAX_TEMPLATE_WORDS:
        raise ValueError(
            "the templates are too large to send to every task; scan for them in several parts"
        )
    vocabulary = _sort_by_frequency(
        texts, np.unique(np.concatenate([np.empty(0, np.uint64), *template_hashes]))
    )
    word_to_token = {word: token for token, word in enumerate(vocabulary.tolist())}

    def to_token_sets(hashes: list[np.ndarray]) -> list[set[int]]:
        return [
            {word_to_token.get(word, -1) for word in words.tolist()} for words in hashes
        ]

    template_tokens = to_token_sets(template_hashes)
    keywords = to_token_sets(_word_hashes([template.naming for template in templates]))
    index = TemplateIndex(
        template_tokens,
        max(1, len(vocabulary)),
        Fraction(threshold).limit_denominator(1_000_000),
    )
    labels = [template.label for template in templates]
    labelled_phrases = [
        (words, label)
        for words, label in zip(_word_hashes(list(phrases)), phrases.values())
        if len(words)
    ]

    def find_matches(words: Words) -> Iterator[tuple[int, tuple]]:
        bounds = _block_bounds(words)
        positions, tokens = _lookup_words(words, vocabulary)
        for block, rows in groupby(
            index.join(bounds.searchsorted(positions, "right") - 1, tokens),
            lambda row: row[0],
        ):
            matches = {
                template: (overlap, len(overlap) / len(template_tokens[template]))
                for _, template, overlap in rows
            }
            candidates = [
                match
                for template, match in matches.items()
                if keywords[template] <= match[0]
            ]
            text_idx, first = _locate_word(words, bounds[block])
            last = first + bounds[block + 1] - bounds[block] - 1
            for template, (overlap, score) in matches.items():
                dominated = any(
                    overlap < other or (overlap == other and score < other_score)
                    for other, other_score in candidates
                )
                yield text_idx, (
                    template,
                    labels[template],
                    first,
                    last,
                    score,
                    keywords[template] <= overlap and not dominated,
                )

    schema = StructType.fromDDL(_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = find_words(batch["text"], ALPHANUMERIC)
            match_columns = [
                _group_by_text(rows, len(batch))
                for rows in (
                    _find_phrases(words, labelled_phrases),
                    find_matches(words),
                )
            ]
            yield pa.record_batch(
                [batch["doc_id"], np.diff(words.bounds), *match_columns], arrow_schema
            )

    return texts.mapInArrow(scan_partition, schema)


def license_labels() -> Column:
    """Return the sorted, distinct labels of the phrases and decisive matches in a ``scan_licenses`` row."""
    return F.sort_array(
        F.array_union(F.col("phrases.label"), _decisive_matches()["label"])
    )


def license_score() -> Column:
    """Return the highest containment among the decisive matches in a ``scan_licenses`` row, or 0 if there are none."""
    return F.coalesce(F.array_max(_decisive_matches()["containment"]), F.lit(0.0))


def _decisive_matches() -> Column:
    return F.filter("matches", lambda match: match["decisive"])


def _sort_by_frequency(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Sort word hashes by ascending corpus frequency. Counts are pre-aggregated per partition before the shuffle."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary), np.int64)
        for batch in split_batches(batches):
            _, tokens = _lookup_words(
                find_words(batch["text"], ALPHANUMERIC), vocabulary
            )
            counts += np.bincount(tokens, minlength=len(counts))
        yield pa.record_batch(
            {"word": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_words, "word bigint, count bigint"
    )
    totals = partial_counts.groupBy("word").agg(F.sum("count").alias("count")).toArrow()
    frequency = np.zeros(len(vocabulary), np.int64)
    frequency[totals["word"].to_numpy()] = totals["count"].to_numpy()
    return vocabulary[frequency.argsort(kind="stable")]


def _lookup_words(
    words: Words, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch positions of in-vocabulary words and their vocabulary indices."""
    vocab_indices = (
        pc.index_in(words.hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    positions = np.flatnonzero(vocab_indices >= 0)
    return positions, vocab_indices[positions]


def _block_bounds(words: Words) -> np.ndarray:
    breaks = [match.start() for match in _BLOCK_END.finditer(words.data)]
    return np.union1d(words.bounds, words.starts.searchsorted(breaks))


def _find_phrases(
    words: Words, phrases: list[tuple[np.ndarray, str]]
) -> Iterator[tuple[int, tuple]]:
    for phrase, label in phrases:
        starts = np.flatnonzero(
            words.hashes[: max(0, len(words.hashes) - len(phrase) + 1)] == phrase[0]
        )
        for offset in range(1, len(phrase)):
            starts = starts[words.hashes[starts + offset] == phrase[offset]]
        for start in starts:
            text_idx, word_idx = _locate_word(words, start)
            if start + len(phrase) <= words.bounds[text_idx + 1]:
                yield text_idx, (label, word_idx)


def _locate_word(words: Words, position: int) -> tuple[int, int]:
    """Map a word's position in the batch to the index of its text and its index within that text."""
    text_idx = words.bounds.searchsorted(position, "right") - 1
    return text_idx, position - words.bounds[text_idx]


def _group_by_text(
    rows: Iterator[tuple[int, tuple]], n_texts: int
) -> list[list[tuple]]:
    groups: list[list[tuple]] = [[] for _ in range(n_texts)]
    for text_idx, row in rows:
        groups[text_idx].append(row)
    return groups


def _word_hashes(texts: list[str]) -> list[np.ndarray]:
    words = find_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    return split(words.hashes, words.bounds)
