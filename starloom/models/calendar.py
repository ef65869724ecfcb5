"""The calendar dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    lit,
    month,
    quarter,
    trunc,
    weekofyear,
    year,
)

from starloom.functions.dates import day_name, day_of_week, half_year_start, is_weekend

# Start date of the calendar, and therefore of every published time series.
CALENDAR_START = date(2013, 1, 1)


def calendar_days(spark: SparkSession, start: date, through: date) -> DataFrame:
    """Return every ``date_day`` from ``start`` to ``through`` inclusive, or no rows if ``start`` is later."""
    offsets = spark.range(max((through - start).days + 1, 0), numPartitions=1)
    return offsets.select(date_add(lit(start), col("id").cast("int")).alias("date_day"))


def calendar(
    spark: SparkSession, through: date, start: date = CALENDAR_START
) -> DataFrame:
    """Return one row per day with date parts, English month and day names, period start dates and weekend flags.

    ``week_of_year`` is the ISO week while ``year`` is the calendar year: 2024-12-30 is in 2024 and week 1.
    """
    day = "date_day"
    return calendar_days(spark, start, through).withColumns(
        {
            "year": year(day),
            "quarter": quarter(day),
            "month": month(day),
            "month_name": date_format(day, "MMMM"),
            "week_of_year": weekofyear(day),
            "day_of_week": day_of_week(day),
            "day_name": day_name(day),
            "date_month": trunc(day, "month"),
            "date_quarter": trunc(day, "quarter"),
            "date_half": half_year_start(day),
            "is_weekend": is_weekend(day),
            "is_weekday": ~is_weekend(day),
        }
    )
