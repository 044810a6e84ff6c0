"""Timestamp parsing and formatting.

Timestamps in feeds and logs have no time zone and are interpreted as UTC. Nothing here depends on
the session time zone, and unparseable strings return null even in ANSI mode.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    month,
    substring,
    timestamp_add,
    timestamp_seconds,
    trim,
    try_to_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)
from pyspark.sql.types import TimestampType

from loadledger.functions.columns import column

MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400

# Regex for each two-digit field of a date pattern.
_TWO_DIGIT_FIELDS = {
    "yy": r"\d\d",
    "MM": r"(?:0[1-9]|1[0-2])",
    "dd": r"[0-3]\d",
    "HH": r"(?:[01]\d|2[0-3])",
    "mm": r"[0-5]\d",
}

# Nonstandard order date formats seen in exports, as (regex, datetime pattern) pairs.
_OPTIONAL_TIME = r"( \d{1,2}:\d\d(:\d\d)?)?"
_FALLBACK_FORMATS = (
    (r"\d{1,2}/\d{1,2}/\d\d" + _OPTIONAL_TIME, "M/d/yy[ H:mm[:ss]]"),
    (r"\d{1,2}/\d{1,2}/20\d\d" + _OPTIONAL_TIME, "M/d/yyyy[ H:mm[:ss]]"),
    (r"20\d\d-\d\d-\d\d \d\d:\d\d:\d\d", "yyyy-MM-dd HH:mm:ss"),
)


def is_positional(pattern: str) -> bool:
    """Return whether ``pattern`` has exactly the five two-digit fields, making it fixed-width."""
    return sorted(re.split("[-/: ]", pattern)) == sorted(_TWO_DIGIT_FIELDS)


def parse_utc(text: Column, pattern: str) -> Column:
    """Parse ``text`` as UTC, returning null unless it exactly matches the zone-less ``pattern``."""
    if is_positional(pattern):
        return _parse_by_position(text, pattern)
    return try_to_timestamp(concat(text, lit("Z")), lit(pattern + "X"))


def extract_year_month(text: Column, pattern: str) -> Column:
    """Extract ``yyMM`` as an integer if ``text`` matches the fixed-width ``pattern``, else null."""
    digits = concat(
        *(substring(text, pattern.index(name) + 1, 2) for name in ("yy", "MM"))
    )
    return when(_matches_pattern(text, pattern), digits.try_cast("int"))


def _matches_pattern(text: Column, pattern: str) -> Column:
    regex = re.sub(r"\w\w", lambda match: _TWO_DIGIT_FIELDS[match.group()], pattern)
    return text.rlike(rf"\A{regex}\z")


def _parse_by_position(text: Column, pattern: str) -> Column:
    """Parse by offset: Spark's parser is slow with time zones and throws on each invalid value."""

    def extract_field(name: str) -> Column:
        return substring(text, pattern.index(name) + 1, 2)

    iso_date = concat(
        lit("20"),
        concat_ws("-", extract_field("yy"), extract_field("MM"), extract_field("dd")),
    )
    midnight_secs = (
        unix_date(iso_date.try_cast("date")).cast("bigint") * _SECONDS_PER_DAY
    )
    minutes = extract_field("HH").try_cast("int") * 60 + extract_field("mm").try_cast(
        "int"
    )
    return when(
        _matches_pattern(text, pattern), timestamp_seconds(midnight_secs + minutes * 60)
    )


def parse_near_miss(text: Column) -> Column:
    """Parse a date in the years 2000-2099 using the fallback formats.

    Accepts surrounding spaces, unpadded numbers, four-digit years, seconds, a missing time of day
    and ISO field order. Day and month are never swapped, as that would be a guess.
    """
    text = trim(text)
    return coalesce(
        *(
            when(text.rlike(rf"\A{regex}\z"), parse_utc(text, pattern))
            for regex, pattern in _FALLBACK_FORMATS
        )
    )


def parse_log_time(text: Column, separator: str = " ") -> Column:
    """Parse ``yyyy-MM-dd<separator>HH:mm:ss`` with up to six fractional digits; null if invalid."""
    regex = rf"\A\d{{4}}-\d\d-\d\d{separator}\d\d:\d\d:\d\d(\.\d{{1,6}})?\z"
    return when(text.rlike(regex), concat(text, lit("Z")).try_cast(TimestampType()))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_key(timestamp: Column) -> Column:
    """Return the UTC month of ``timestamp`` as ``yyyy-MM``."""
    return substring(utc_day(timestamp).cast("string"), 1, 7)


def month_number(date: Column) -> Column:
    """Return the months since year 0, for computing differences in whole calendar months."""
    return year(date) * 12 + month(date) - 1


def time_text(df: DataFrame, name: str) -> Column:
    """Return a log's time column as a string, whether stored as a timestamp or a string."""
    if isinstance(df.schema[name].dataType, TimestampType):
        return to_utc_ntz(column(name)).cast("string")
    return column(name)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND
