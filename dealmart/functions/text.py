"""Parse raw string columns into typed values.

Malformed values become null instead of failing the job, regardless of the session's ANSI mode.
``dealmart.quality.quarantine`` detects these values and can reject them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealmart.functions.columns import ColumnOrName, column, flag

# Stricter than Spark's cast, which also accepts tabs and, outside ANSI mode, decimals such as "7.0".
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def read_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse a string as an integer, returning null if it is malformed or overflows ``data_type``."""
    text = column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def normalized(text: ColumnOrName) -> Column:
    """Trim and lowercase a string for comparing codes and emails."""
    return F.lower(F.trim(text))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is null, empty or contains only spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null. Strings containing only spaces are preserved."""
    text = column(text)
    return F.when(text != "", text)


def parse_flag(text: ColumnOrName, true_value: str) -> Column:
    """Return 1 if the lowercased string equals ``true_value``, otherwise 0. Whitespace is not trimmed."""
    return flag(F.lower(text) == true_value)


def categorize(
    label: ColumnOrName, categories: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first category containing an exact match for the label, or ``default`` if there is none."""
    matches = [
        F.when(column(label).isin(*labels), category)
        for category, labels in categories.items()
    ]
    return F.coalesce(*matches, F.lit(default))
