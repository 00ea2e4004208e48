"""Parsing of free-form timestamps entered by users or produced by other systems.

The text is split into time, time zone and date components, each parsed with regular expressions.
Intermediate results are separate columns to avoid recomputation, and every step runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealmart.functions.columns import (
    ColumnOrName,
    without_codegen,
    with_pushdown_barrier,
    null_to_zero,
)
from dealmart.functions.timestamps import (
    from_unix_seconds,
    month_number,
    read_timestamp,
)

# UTC offsets in hours by time zone abbreviation. Ambiguous abbreviations such as IST are excluded.
ZONE_OFFSET_HOURS = {
    "z": 0,
    "ut": 0,
    "utc": 0,
    "gmt": 0,
    "wet": 0,
    "west": 1,
    "bst": 1,
    "cet": 1,
    "cest": 2,
    "eet": 2,
    "eest": 3,
    "msk": 3,
    "msd": 4,
    "jst": 9,
    "aest": 10,
    "aedt": 11,
    "est": -5,
    "edt": -4,
    "cst": -6,
    "cdt": -5,
    "mst": -7,
    "mdt": -6,
    "pst": -8,
    "pdt": -7,
}

# Two-digit years below this are in the 2000s, the others in the 1900s.
CENTURY_PIVOT = 70
# Accepted year range for dates without a day. A number outside it is more likely a code or an amount.
PARTIAL_DATE_YEARS = (1970, 2105)

_WEEKDAY = r"(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?"
_FILLER = rf"\b(?:{_WEEKDAY}|the|of|at|on)\b\.?|(?<=\d)(?:st|nd|rd|th)\b"
_MONTH_NAME = (
    r"jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?"
    r"|sep(?:t|tember)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?"
)
_TIME_PARTS = (
    "hour",
    "minute",
    "second",
    "half",
    "zone",
    "sign",
    "offset_hours",
    "offset_minutes",
)
_TIME_PATTERN = (
    r"(?:(?<=\d)t|(?<![\d:]))(\d\d?)(?::([0-5]\d)(?::([0-5]\d)(?:[.,]\d+)?)?|(?= *[ap]\.?m))(?![\d:])"
    r" *(?:([ap])\.?m\b\.?)?"
    rf" *(?:({'|'.join(ZONE_OFFSET_HOURS)})\b)?"
    r"(?:([+-])(1[0-4]|0?\d)(?::?([0-5]\d))?(?!\d))?"
)
# Supported date formats after separators are normalized to spaces, each with its year/month/day replacement.
_DATE_PATTERNS = (
    (r"(\d{4})(\d\d)?(\d\d)?", "$1/$2/$3"),
    (rf"(\d{{4}}) (\d\d?|{_MONTH_NAME})(?: (\d\d?))?", "$1/$2/$3"),
    (rf"(\d\d?|{_MONTH_NAME}) (\d{{4}})", "$2/$1/"),
    (rf"(\d\d?) (0?[1-9]|1[0-2]|{_MONTH_NAME}) (\d\d|\d{{4}})", "$3/$2/$1"),
    (rf"(\d\d?|{_MONTH_NAME}) (\d\d?) (\d\d|\d{{4}})", "$3/$1/$2"),
)
_ZONED_DATE = rf"\A([^:]*\d) ({'|'.join(ZONE_OFFSET_HOURS)}|[+-]\d\d(?::?\d\d)?)\z"
_UNIX_TIME = r"\A(\d{9,10}(?=\.\d+\z|\z)|\d{10}(?=\d{3}\z))"


def with_parsed_time(
    df: DataFrame, text_col: str, timestamp_col: str, allow_free_form: bool
) -> DataFrame:
    """Parse ``text_col`` into ``timestamp_col`` using fixed formats, with an optional free-form fallback."""
    if not allow_free_form:
        return df.withColumn(timestamp_col, read_timestamp(text_col))
    fixed_format_df = df.withColumn(
        "_fixed", with_pushdown_barrier(read_timestamp(text_col))
    )
    parsed_df = with_free_form_time(
        fixed_format_df,
        F.when(F.isnull("_fixed"), F.col(text_col)),
        "_free",
        "_precision",
    )
    return parsed_df.withColumn(
        timestamp_col, F.coalesce("_fixed", without_codegen("_free"))
    ).drop("_fixed", "_free", "_precision")


def with_free_form_time(
    df: DataFrame, text_col: ColumnOrName, timestamp_col: str, precision_col: str
) -> DataFrame:
    """Parse ``text_col`` into a UTC timestamp and its precision, from ``year`` to ``second``.

    Supports weekday and month names, ordinals, two-digit years, AM/PM, time zone abbreviations, short
    offsets, Unix milliseconds and partial dates, which resolve to the start of the period. Ambiguous
    numeric dates are parsed day first. Text with no year or with an unrecognized word yields null in
    both columns rather than a guess.
    """
    normalized_text = F.regexp_replace(F.lower(text_col), _FILLER, " ")
    normalized_text = F.regexp_replace(
        normalized_text, r"(?<=\d{8})t(\d\d)(\d\d)(\d\d)", " $1:$2:$3"
    )
    time_parts = F.struct(
        *[
            F.regexp_extract("_tidy", _TIME_PATTERN, index).alias(part)
            for index, part in enumerate(_TIME_PARTS, 1)
        ]
    )
    unix_seconds = F.regexp_extract("_tidy", _UNIX_TIME, 1).try_cast("bigint")
    parsed_df = (
        df.withColumn(
            "_tidy", F.trim(F.regexp_replace(normalized_text, r"[\s\h]+", " "))
        )
        .withColumn(
            "_zoned_date", with_pushdown_barrier(F.col("_tidy").rlike(_ZONED_DATE))
        )
        .withColumn("_tidy", F.regexp_replace("_tidy", _ZONED_DATE, "$1 0:00 $2"))
        .withColumn("_clock", with_pushdown_barrier(time_parts))
        .withColumns(
            {
                "_date": with_pushdown_barrier(_parse_date_parts(F.col("_tidy"))),
                "_unix": unix_seconds,
            }
        )
        .withColumn(
            timestamp_col,
            F.coalesce(
                from_unix_seconds(F.col("_unix")),
                _build_utc_timestamp(F.col("_date"), F.col("_clock")),
            ),
        )
    )
    precision = (
        F.when(F.isnull(timestamp_col), None)
        .when(F.col("_zoned_date"), "day")
        .when(F.isnotnull("_unix") | (F.col("_clock.second") != ""), "second")
        .when(F.col("_clock.minute") != "", "minute")
        .when(F.col("_clock.hour") != "", "hour")
        .when(F.get("_date", 2) != "", "day")
        .when(F.get("_date", 1) != "", "month")
        .otherwise("year")
    )
    return parsed_df.withColumn(precision_col, precision).drop(
        "_tidy", "_zoned_date", "_clock", "_date", "_unix"
    )


def _parse_date_parts(normalized_text: Column) -> Column:
    """Return [year, month, day] as strings; month and day may be empty. Any other length means no format matched."""
    date_text = F.regexp_replace(normalized_text, rf"\A(.*?){_TIME_PATTERN}", "$1 ")
    date_text = F.trim(
        F.regexp_replace(date_text, r"[ ,./'-]+|(?<=\d)(?=[a-z])|(?<=[a-z])(?=\d)", " ")
    )
    for pattern, replacement in _DATE_PATTERNS:
        date_text = F.regexp_replace(date_text, rf"\A{pattern}\z", replacement)
    return F.split(date_text, "/")


def _build_utc_timestamp(date_parts: Column, time_parts: Column) -> Column:
    year_text, month_text, day_text = (F.get(date_parts, index) for index in range(3))
    year = year_text.try_cast("int")
    year = F.when(
        F.length(year_text) == 2,
        year + F.when(year < CENTURY_PIVOT, 2000).otherwise(1900),
    ).otherwise(year)
    month = F.coalesce(
        month_text.try_cast("int"), month_number(F.substring(month_text, 1, 3))
    )
    month = F.when(month_text == "", 1).otherwise(month)
    is_partial = (
        (day_text == "")
        & (time_parts["hour"] == "")
        & year.between(*PARTIAL_DATE_YEARS)
    )
    day = F.when(is_partial, 1).otherwise(day_text.try_cast("int"))

    def get_int(part: str) -> Column:
        return null_to_zero(time_parts[part].try_cast("int"))

    hour_from_am_pm = F.when(
        get_int("hour").between(1, 12),
        get_int("hour") % 12 + (time_parts["half"] == "p").cast("int") * 12,
    )
    hour = F.when(time_parts["half"] == "", get_int("hour")).otherwise(hour_from_am_pm)
    local_timestamp = F.try_make_timestamp_ntz(
        F.when(year > 0, year), month, day, hour, get_int("minute"), get_int("second")
    )

    zone_offsets = F.create_map(
        *[F.lit(value) for entry in ZONE_OFFSET_HOURS.items() for value in entry]
    )
    explicit_offset = (
        get_int("offset_hours") * 60 + get_int("offset_minutes")
    ) * F.when(time_parts["sign"] == "-", -1).otherwise(1)
    return local_timestamp - (
        null_to_zero(zone_offsets[time_parts["zone"]]) * 60 + explicit_offset
    ).cast("interval minute")
