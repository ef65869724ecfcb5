"""Date and time helpers. All expressions are independent of the session and system time zones."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    convert_timezone,
    date_from_unix_date,
    dayofweek,
    expr,
    floor,
    lit,
    month,
    timestamp_seconds,
    trunc,
    try_element_at,
    unix_micros,
    unix_seconds,
    weekday,
    when,
    year,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

# English day names, in the order of day_of_week.
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def utc_today() -> date:
    """Return the current date in UTC."""
    return datetime.now(timezone.utc).date()


def time_slot(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the fixed-width time slot containing the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_slot(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_seconds(time_slot(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def utc_midnight(day: date) -> Column:
    """Return the timestamp at the start of a UTC day. Comparisons with it are pushed down to the scan."""
    return timestamp_seconds(
        lit(int(datetime.combine(day, time(), timezone.utc).timestamp()))
    )


def to_local_timestamp(timestamp: Column | str, zone: str) -> Column:
    """Convert a timestamp to local time in ``zone``, as a timestamp without time zone."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_ntz = epoch + unix_micros(timestamp) * expr("INTERVAL '0.000001' SECOND")
    return convert_timezone(lit("UTC"), lit(zone), utc_ntz)


def local_day(timestamp: Column | str, zone: str) -> Column:
    """Return the date of a timestamp in ``zone``."""
    return (
        utc_day(timestamp)
        if zone == "UTC"
        else to_local_timestamp(timestamp, zone).cast("date")
    )


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Return the time from ``start`` to ``end`` in fractional days of 86,400 seconds."""
    return elapsed_micros(start, end) / MICROS_PER_DAY


def month_number(day: Column | str) -> Column:
    """Return the number of months since year 0, so that differences count calendar months."""
    return year(day) * 12 + month(day) - 1


def day_of_week(day: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(day) - 1


def day_name(day: Column | str) -> Column:
    """Return the full English day name. Uses an array lookup, which is far cheaper per row than a date formatter."""
    return try_element_at(lit(list(DAY_NAMES)), dayofweek(day))


def is_weekend(day: Column | str) -> Column:
    """Return true for Saturday and Sunday."""
    return weekday(day) >= 5


def half_year_start(day: Column | str) -> Column:
    """Truncate a date to the start of its half-year: 1 January or 1 July."""
    return add_months(trunc(day, "year"), when(month(day) > 6, 6).otherwise(0))
