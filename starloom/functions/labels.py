"""Display formatting for dashboard metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    date_format,
    format_number,
    lit,
    when,
)

from starloom.functions.dates import to_local_timestamp

# The dashboard's time zone and the abbreviation shown for it.
DASHBOARD_ZONE = "America/New_York"
DASHBOARD_ZONE_LABEL = "ET"


def format_updated_at(timestamp: Column | str) -> Column:
    """Format a timestamp like 'June 05, 2025 14:03 ET', or return 'unknown' for null."""
    formatted = date_format(
        to_local_timestamp(timestamp, DASHBOARD_ZONE), "MMMM dd, yyyy HH:mm"
    )
    return coalesce(concat(formatted, lit(f" {DASHBOARD_ZONE_LABEL}")), lit("unknown"))


def format_count(count: Column | str) -> Column:
    """Format an integer with commas as thousands separators."""
    return format_number(count, 0)


def format_decimal(value: Column | str, decimals: int) -> Column:
    """Format a number to fixed decimal places, with half-even rounding and no thousands separators."""
    return bround(value, decimals).cast(f"decimal(30, {decimals})").cast("string")


def gap_label(days: Column) -> Column:
    """Format a mean gap to one decimal place, or return 'N/A' when it is null or exactly 0."""
    return when(days != 0, format_decimal(days, 1)).otherwise("N/A")
