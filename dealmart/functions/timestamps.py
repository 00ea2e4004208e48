"""Parse the known timestamp formats in CRM exports.

Timestamps are UTC ``timestamp_ntz`` values with second precision. Each format is detected by a full
regex match and normalized for a plain cast, which rejects invalid dates and times. Parsing is
independent of the session's time zone, locale and parser policy.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealmart.functions.columns import ColumnOrName

# English month abbreviations, in calendar order.
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_YEAR = r"(?!0000)\d{4}"
_TIME_OF_DAY = r"\d\d:\d\d:\d\d"
_OFFSET = r"[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"

_ISO_PLAIN = rf"{_YEAR}-\d\d-\d\d(?:[T ]{_TIME_OF_DAY})?"
_ISO_DETAILED = rf"{_YEAR}-\d\d-\d\d[T ]{_TIME_OF_DAY}(?:\.\d{{1,9}})?(?:Z|{_OFFSET})?"
_EPOCH = r"\d{9,10}"
_COMPACT = rf"{_YEAR}\d{{4}}(?:\d{{6}})?"
_DAY_FIRST = rf"\d\d?/\d\d?/{_YEAR}(?: {_TIME_OF_DAY})?"
_DAY_FIRST_NAMED = rf"\d\d? [A-Za-z]{{3}} {_YEAR}(?: {_TIME_OF_DAY})?"


@cache
def read_timestamp(text_column: str) -> Column:
    """Parse a string column as a UTC timestamp, returning null for unparseable values.

    Supported formats, ignoring surrounding spaces: ``2024-03-09``, ``2024-03-09T14:05:33.25+02:00`` (a space may
    replace the T; fractional seconds and offset are optional), Unix seconds, ``20240309``, ``20240309140533``,
    ``9/3/2024`` and ``9 Mar 2024``. The last two may include a time of day.
    """
    text = F.trim(text_column)
    offset = F.regexp_extract(text, rf"{_OFFSET}\z", 0)
    offset = (
        F.when(offset == "", "00:00").otherwise(offset).cast("interval hour to minute")
    )
    return (
        F.when(_full_match(text, _ISO_PLAIN), text.try_cast("timestamp_ntz"))
        .when(
            _full_match(text, _ISO_DETAILED),
            F.substring(text, 1, 19).try_cast("timestamp_ntz") - offset,
        )
        .when(_full_match(text, _EPOCH), from_unix_seconds(text.try_cast("bigint")))
        .otherwise(_normalize_to_iso(text).try_cast("timestamp_ntz"))
    )


def detect_timestamp_format(text: ColumnOrName, parsed: ColumnOrName) -> Column:
    """Return the name of the format that ``read_timestamp`` used to parse ``text`` into ``parsed``."""
    text = F.trim(text)
    return (
        F.when(F.isnull(parsed), "unreadable")
        .when(text.contains("-"), "iso")
        .when(_full_match(text, _EPOCH), "epoch")
        .when(_full_match(text, _COMPACT), "compact")
        .otherwise("day_first")
    )


def from_unix_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a UTC timestamp."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + seconds.cast("interval second")


def month_number(abbreviation: Column) -> Column:
    """Map a three-letter English month (case-insensitive) to 1-12, and other strings to the invalid month 0."""
    return F.find_in_set(F.lower(abbreviation), F.lit(",".join(MONTHS)))


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _normalize_to_iso(text: Column) -> Column:
    """Reformat a compact or day-first timestamp as ``year-month-day time``. Return null for other formats."""
    compact = F.regexp_replace(
        F.rpad(text, 14, "0"), "(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    month = month_number(F.regexp_extract(text, "[A-Za-z]+", 0)).cast("string")
    month = F.when(_full_match(text, _DAY_FIRST), "$2").when(
        _full_match(text, _DAY_FIRST_NAMED), month
    )
    day_first = F.regexp_replace(
        text, r"\A(\d+).(\w+).(\d+)", F.concat(F.lit("$3-"), month, F.lit("-$1"))
    )
    return F.when(_full_match(text, _COMPACT), compact).otherwise(day_first)
