"""Timezone-naive date arithmetic. Results are independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    extract,
    floor,
    lit,
    raise_error,
    trunc,
    when,
)

DAYS_PER_WEEK = 7
SECONDS_PER_DAY = 86_400

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"

# Upper bound on the number of days between the years 1 and 9999.
_CALENDAR_DAYS = 4_000_000


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal. A date is interpreted as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def date_array(dates: Iterable[date]) -> Column:
    """Return an array literal of dates. Unlike `lit`, this supports any year and empty input."""
    return expr(
        f"cast(array({', '.join(repr(day.isoformat()) for day in dates)}) AS array<date>)"
    )


def parse_timestamp(text: Column, strict: bool = False) -> Column:
    """Parse `yyyy-MM-dd` with an optional ` HH:mm:ss`. Invalid input returns null, or raises an error if `strict`."""
    parsed = when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    if strict:
        return coalesce(
            parsed,
            when(text.isNotNull(), raise_error(concat(lit("unreadable date: "), text))),
        )
    return parsed


def days_between(start: Column, end: Column) -> Column:
    """Return the elapsed 24-hour days from `start` to `end`, floored. `datediff` counts date boundaries instead."""
    # Spark truncates toward zero, so offset the interval to make it positive before extracting the days.
    offset_interval = end - start + expr(f"INTERVAL {_CALENDAR_DAYS} DAYS")
    return extract(lit("DAY"), offset_interval) - _CALENDAR_DAYS


def weeks_between(start: Column, end: Column) -> Column:
    """Return the number of whole elapsed days divided by seven."""
    return days_between(start, end) / DAYS_PER_WEEK


def period_start(timestamp: Column, period: str) -> Column:
    """Truncate `timestamp` to the first date of its `day`, `week` (starting Monday), `month`, `quarter` or `year`."""
    if period not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"unknown period {period!r}")
    day = timestamp.cast("date")
    return day if period == "day" else trunc(day, period)


def _weeks_to_seconds(weeks: float) -> int:
    return round(weeks * DAYS_PER_WEEK * SECONDS_PER_DAY)


def is_within_weeks(start: date, timestamp: Column, weeks: float) -> Column:
    """Check whether `timestamp` is in `[start, start + weeks)`. Supports predicate pushdown."""
    start_ts = timestamp_ntz_literal(start)
    return (timestamp >= start_ts) & (
        timestamp < start_ts + expr(f"INTERVAL '{_weeks_to_seconds(weeks)}' SECOND")
    )


def period_number(start: date, timestamp: Column, weeks: float) -> Column:
    """Return the 1-based index of the `weeks`-long period since `start` containing `timestamp`; null before `start`."""
    start_ts = timestamp_ntz_literal(start)
    return when(
        timestamp >= start_ts,
        floor((timestamp - start_ts).cast("long") / _weeks_to_seconds(weeks)) + 1,
    ).cast("int")
