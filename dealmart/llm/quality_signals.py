"""Text quality signals, computed per row with built-in Spark functions and no shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]+"
_WINDOW = 3


def with_signals(df: DataFrame) -> DataFrame:
    """Add quality signal counts for a ``text`` column of any length. All counts are 0 for null or empty text.

    Words are split on ASCII whitespace and compared without normalization. Adds ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_capitals``, ``n_digits``, ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of
    an earlier line) and ``n_repeat_words`` (words in any trigram that occurs more than once).
    """
    text = F.coalesce("text", F.lit(""))
    words, lines = F.col("words"), F.col("lines")

    def count_ascii_chars(pattern: str) -> Column:
        return F.octet_length(
            F.array_join(F.regexp_extract_all(text, F.lit(pattern), 0), "")
        )

    # Arrays referenced in a lambda must be columns, or Spark recomputes them for every element.
    tokenized = df.withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(_WORD), 0),
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD)),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_ascii_chars(_SYMBOLS),
        "n_capitals": count_ascii_chars("[A-Z]+"),
        "n_digits": count_ascii_chars("[0-9]+"),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_covered_words(F.col("repeat_starts")),
    }
    signal_columns = [
        count.cast("bigint").alias(name) for name, count in counts.items()
    ]
    return _with_repeat_starts(tokenized).select(*df.columns, *signal_columns)


def _with_repeat_starts(df: DataFrame) -> DataFrame:
    """Add the sorted start positions of the n-grams in ``words`` that occur more than once.

    Sorting strings is slow, so each n-gram is first packed into one integer: hash in the high bits, position in
    the low bits. Only the few n-grams with a duplicate hash are compared as text.
    """
    words = F.col("words")
    position_mask = F.col("position_bits")

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(_WINDOW)]

    def pack_ngram(_: Column, start: Column) -> Column:
        return F.coalesce(
            F.xxhash64(*get_ngram(start)).bitwiseOR(position_mask)
            - position_mask
            + start,
            F.lit(0),
        )

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(position_mask).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    ngram_starts = F.slice(words, 1, F.greatest(F.size(words) - _WINDOW + 1, F.lit(0)))
    candidates = _filter_adjacent_duplicates(
        F.col("numbers"), lambda packed: packed.bitwiseOR(position_mask)
    )
    duplicates = _filter_adjacent_duplicates(
        F.col("suspects"), lambda candidate: candidate["text"]
    )
    return (
        df.withColumn(
            "position_bits", F.expr("shiftleft(1L, length(bin(size(words)))) - 1")
        )
        .withColumn("numbers", F.transform(ngram_starts, pack_ngram))
        # The explode separates the interpreted lambda from the sort, so the sort uses codegen on primitive integers.
        .withColumn("numbers", F.explode(F.array("numbers")))
        .withColumn("numbers", F.sort_array("numbers"))
        .withColumn("suspects", F.sort_array(F.transform(candidates, unpack_ngram)))
        .withColumn("repeat_starts", F.sort_array(duplicates["start"]))
    )


def _filter_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    def equals_neighbour(item: Column, i: Column) -> Column:
        return (key(item) == key(F.get(sorted_array, i - 1))) | (
            key(item) == key(F.get(sorted_array, i + 1))
        )

    return F.filter(sorted_array, equals_neighbour)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted positions ``starts``, counting overlaps once."""
    increments = F.transform(
        starts, lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(_WINDOW))
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
