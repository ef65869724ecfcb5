"""Gap-free daily and cumulative stars per repo.

The series is a step function, so it is computed as intervals: each day with stars starts an interval with a
constant running total, which is then exploded into daily rows. The dense rows are never joined or shuffled.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    expr,
    greatest,
    lead,
    lit,
)

from starloom.functions.dates import day_name, is_weekend, local_day, utc_midnight
from starloom.models.calendar import CALENDAR_START
from starloom.operators.joins import repartition_by_keys
from starloom.session import get_shuffle_partitions


def daily_series(
    stars: DataFrame, through: date, start: date = CALENDAR_START, zone: str = "UTC"
) -> DataFrame:
    """Return one row per repo and day in ``zone``, from the later of ``start`` and its first star to ``through``.

    Stars outside that inclusive range or with a null timestamp are not counted, so totals start from zero.
    """
    return expand_intervals(build_series_intervals(stars, through, start, zone))


def build_series_intervals(
    stars: DataFrame, through: date, start: date = CALENDAR_START, zone: str = "UTC"
) -> DataFrame:
    """Return one row per interval (``first_day`` to ``last_day``) in which a repo's running total is constant."""
    # A star before ``start`` is not counted, but it makes the repo's series begin on ``start``.
    intervals = (
        stars.select("repo", local_day("starred_at", zone).alias("day"))
        .filter(col("day") <= through)
        .groupBy("repo", greatest("day", lit(start)).alias("first_day"))
        .agg(count_if(col("day") >= start).alias("stars_on_first_day"))
    )
    return repartition_by_keys(intervals, "repo").withColumns(
        {
            "cumulative_stars": F.sum("stars_on_first_day").over(_interval_window()),
            "last_day": _last_day(through),
        }
    )


def sorted_series(
    series: DataFrame, through: date, start: date = CALENDAR_START
) -> DataFrame:
    """Sort a ``daily_series`` by repo and day. ``through`` and ``start`` must match those used to build it.

    An interval begins on a day with stars or on ``start``, and its remaining rows can be derived from the first.
    Only those first rows are shuffled and sorted; they are then expanded within their partitions.
    """
    intervals = series.filter(
        (col("stars_on_day") > 0) | (col("starred_date") == start)
    ).selectExpr(
        "repo",
        "starred_date AS first_day",
        "stars_on_day AS stars_on_first_day",
        "cumulative_stars",
    )
    # Use the full shuffle partition count, as in ``repartition_by_keys``, because the rows are exploded next.
    partitioned = intervals.repartitionByRange(
        get_shuffle_partitions(series.sparkSession), "repo"
    )
    return expand_intervals(
        partitioned.withColumn("last_day", _last_day(through)).sortWithinPartitions(
            "repo", "first_day"
        )
    )


def build_intervals_after(
    last_rows: DataFrame, stars: DataFrame, last_date: date, through: date
) -> DataFrame:
    """Build the intervals that extend a UTC series from its ``last_rows`` on ``last_date``, reading only later stars."""
    start = last_date + timedelta(days=1)
    new_stars = stars.filter(col("starred_at") >= utc_midnight(start)).select(
        "repo", "starred_at"
    )
    intervals = build_series_intervals(
        new_stars.union(last_rows.select("repo", utc_midnight(last_date))),
        through,
        start,
    )
    joined = intervals.join(
        last_rows.selectExpr("repo", "cumulative_stars AS opening"), "repo", "left"
    )
    return joined.withColumn(
        "cumulative_stars", expr("cumulative_stars + zeroifnull(opening)")
    ).drop("opening")


def expand_intervals(intervals: DataFrame) -> DataFrame:
    """Explode each interval into one row per day, in the published series schema."""
    days = intervals.filter("first_day <= last_day").selectExpr(
        "*", "explode(sequence(0, datediff(last_day, first_day))) AS days_in"
    )
    return with_day_attributes(
        days.selectExpr(
            "repo",
            "date_add(first_day, days_in) AS starred_date",
            "IF(days_in = 0, stars_on_first_day, 0) AS stars_on_day",
            "cumulative_stars",
        )
    )


def with_day_attributes(counts: DataFrame) -> DataFrame:
    """Project daily counts to the published series schema, adding the day name and weekend/weekday flags."""
    return counts.select(
        "repo",
        "starred_date",
        day_name("starred_date").alias("day_name"),
        is_weekend("starred_date").alias("is_weekend"),
        (~is_weekend("starred_date")).alias("is_weekday"),
        "stars_on_day",
        "cumulative_stars",
    )


def _interval_window() -> WindowSpec:
    return Window.partitionBy("repo").orderBy("first_day")


def _last_day(through: date) -> Column:
    return coalesce(
        date_sub(lead("first_day").over(_interval_window()), 1), lit(through)
    )
