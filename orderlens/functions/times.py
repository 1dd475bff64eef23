"""Helpers for timezone-naive timestamps, which are unaffected by the session time zone or daylight saving.

Nearly every plan uses these, so each is built as a single SQL expression over column names. This takes
one JVM call instead of a dozen per operator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_time_sql(text: str) -> str:
    """Return SQL that strictly parses a ``YYYY-MM-DD HH:MM:SS`` timestamp, yielding null for invalid input."""
    return f"CASE WHEN {text} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({text} AS timestamp_ntz) END"


def parse_time(text: str) -> Column:
    return expr(parse_time_sql(text))


def elapsed_seconds(start: str, end: str) -> Column:
    return expr(f"bigint({end} - {start})")


def elapsed_days(start: str, end: str) -> Column:
    """Return the number of 24-hour periods between two timestamps, rounded down: minus one hour gives -1."""
    return expr(f"floor(bigint({end} - {start}) / {SECONDS_PER_DAY})")


def date_of(time: str) -> Column:
    return expr(f"date({time})")


def month_of(time: str) -> Column:
    """Return the month as ``YYYY-MM``."""
    return expr(f"substring(string(date({time})), 1, 7)")


def weekday_number(time: str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return expr(f"bigint(weekday(date({time})) + 1)")


def weekday_name(time: str) -> Column:
    return expr(f"elt(weekday(date({time})) + 1, {', '.join(map(repr, WEEKDAYS))})")


def hour_of(time: str) -> Column:
    return expr(f"bigint(hour({time}))")


def half_year_of(month: str) -> Column:
    """Return the half-year of a ``YYYY-MM`` month, e.g. ``2017-H2``."""
    return expr(
        f"substring({month}, 1, 5) || if(substring({month}, 6, 2) <= '06', 'H1', 'H2')"
    )


def month_index(month: str) -> Column:
    """Convert a ``YYYY-MM`` month to the number of months since year 0, for computing month differences."""
    return expr(
        f"bigint(substring({month}, 1, 4)) * 12 + bigint(substring({month}, 6, 2)) - 1"
    )
