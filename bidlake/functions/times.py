"""Parse portal and scraper timestamps and derive partition labels from them.

Timestamps have no time zone, and none of these functions depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    hour,
    lit,
    minute,
    quarter,
    regexp_replace,
    timestamp_add,
    try_to_timestamp,
    unix_seconds,
    when,
)

from bidlake.functions.text import extract_first_group

# The valid year range, and partition labels for records with a missing or out-of-range year.
FIRST_YEAR = 2000
LAST_YEAR = 2030
UNPARSED = "unparsed"
TOO_EARLY = "pre_2000"
TOO_LATE = "future_typo"


def _parse_portal_time(text: Column | str, year_pattern: str) -> Column:
    date_pattern = rf"\d\d?-\p{{Alpha}}{{3}}-(?:{year_pattern})"
    matched = extract_first_group(
        text, rf"^\s*+({date_pattern}\s++\d\d?:\d\d?\s++[AaPp][Mm])\s*+\z"
    )
    # Parse as UTC so that a DST transition in the session time zone cannot shift the timestamp.
    utc_text = concat(regexp_replace(matched, r"\s+", " "), lit(" Z"))
    seconds = unix_seconds(try_to_timestamp(utc_text, lit("d-MMM-y h:m a X")))
    return timestamp_add("SECOND", seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


def portal_time(text: Column | str) -> Column:
    """Parse a timestamp like '07-Aug-2019 03:30 PM'; null if invalid.

    Case and extra whitespace are ignored. The year is taken literally, with no range check.
    """
    return _parse_portal_time(text, r"\d{1,4}")


def sound_time(text: Column | str) -> Column:
    """Parse a portal timestamp; null if it is invalid or outside the valid year range."""
    return _parse_portal_time(
        text, "|".join(map(str, range(LAST_YEAR, FIRST_YEAR - 1, -1)))
    )


def sound_day(text: Column | str) -> Column:
    """Return the date of a portal timestamp in the valid year range.

    There are only 11,323 such dates, which bounds the size of any window over days.
    """
    return sound_time(text).cast("date")


def scrape_time(text: Column | str) -> Column:
    """Parse '2026-06-03 14:05:09.25'; null without fractional seconds, or with a 'T' or offset."""
    pattern = r"^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{1,6})\z"
    return extract_first_group(text, pattern).try_cast("timestamp_ntz")


def strip_offset(text: Column | str) -> Column:
    """Remove one trailing UTC offset such as '+02', '+0530' or '-05:30'."""
    return regexp_replace(text, r"[+-]\d{2}(:?\d{2})?\z", "")


def minutes_between(start: str, end: str) -> Column:
    """Return the whole minutes between two timestamp columns; negative if `end` is earlier."""
    return expr(f"CAST({end} - {start} AS BIGINT) DIV 60")


def floor_to_minutes(timestamp: Column, minutes: int) -> Column:
    """Round a timestamp down to a multiple of `minutes` since midnight."""
    minute_of_day = hour(timestamp) * 60 + minute(timestamp)
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return timestamp_add("MINUTE", minute_of_day - minute_of_day % minutes, midnight)


def _label(year: Column, valid_label: Column) -> Column:
    return (
        when(year.isNull(), UNPARSED)
        .when(year < FIRST_YEAR, TOO_EARLY)
        .when(year > LAST_YEAR, TOO_LATE)
        .otherwise(valid_label)
    )


def year_label(year: Column) -> Column:
    """Return the year as a partition label, or a fallback label if it is null or out of range."""
    return _label(year, year.cast("string"))


def quarter_label(timestamp: Column) -> Column:
    """Like `year_label`, but split valid years into quarters, e.g. '2024-q1' to '2024-q4'."""
    return _label(
        F.year(timestamp), concat_ws("-q", F.year(timestamp), quarter(timestamp))
    )


def labels_of_years(first_year: int | None, last_year: int | None) -> list[str]:
    """Return the partition labels covering an inclusive year range; None means unbounded."""
    low = FIRST_YEAR - 1 if first_year is None else first_year
    high = LAST_YEAR + 1 if last_year is None else last_year
    labels = [
        str(year) for year in range(max(low, FIRST_YEAR), min(high, LAST_YEAR) + 1)
    ]
    if low < FIRST_YEAR:
        labels.append(TOO_EARLY)
    if high > LAST_YEAR:
        labels.append(TOO_LATE)
    return labels
