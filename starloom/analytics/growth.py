"""Repo growth metrics. Every row with a timestamp counts as a star, including duplicates and unknown users.

Stars are pre-aggregated by repo and day or month, so window partitions are bounded by the number of periods.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    hour,
    inline,
    lag,
    lead,
    lit,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from starloom.functions.dates import (
    day_of_week,
    elapsed_days,
    half_year_start,
    month_number,
    utc_day,
    to_local_timestamp,
)
from starloom.models.calendar import CALENDAR_START
from starloom.models.stars import daily_counts
from starloom.operators.joins import lookup, repartition_by_keys
from starloom.operators.ordering import top_per_group, with_running_total
from starloom.sources.scratch import materialize

_POWERS_OF_TEN = f"array({', '.join(f'{10**exponent}L' for exponent in range(19))})"


def count_monthly_stars(stars: DataFrame) -> DataFrame:
    """Count ``stars`` per repo and UTC month (``date_month``), omitting months with no stars."""
    return (
        stars.filter("starred_at IS NOT NULL")
        .groupBy("repo", trunc(utc_day("starred_at"), "month").alias("date_month"))
        .agg(count("*").alias("stars"))
    )


def compute_period_totals(stars: DataFrame) -> DataFrame:
    """Count each repo's stars by month, quarter, half year and year, with growth over the previous calendar period."""
    grains = {
        "month": (1, col("date_month")),
        "quarter": (3, trunc("date_month", "quarter")),
        "half": (6, half_year_start("date_month")),
        "year": (12, trunc("date_month", "year")),
    }
    periods = [
        struct(
            lit(grain).alias("grain"),
            lit(months).alias("months"),
            start.alias("period_start"),
        )
        for grain, (months, start) in grains.items()
    ]
    by_period = Window.partitionBy("repo", "grain").orderBy("period_start")
    is_consecutive = add_months(lag("period_start").over(by_period), "months") == col(
        "period_start"
    )
    return (
        count_monthly_stars(stars)
        .repartition("repo")
        .select("repo", "stars", inline(array(*periods)))
        .groupBy("repo", "grain", "months", "period_start")
        .agg(F.sum("stars").alias("stars"))
        .withColumn(
            "previous_stars",
            when(is_consecutive, lag("stars").over(by_period)).otherwise(0),
        )
        .withColumn("growth", try_divide("stars", "previous_stars") - 1)
        .drop("months")
    )


def count_by_weekday_hour(stars: DataFrame, time_zone: str) -> DataFrame:
    """Compute each repo's star count and share by local day of week and hour in ``time_zone``."""
    return (
        stars.filter("starred_at IS NOT NULL")
        .select("repo", to_local_timestamp("starred_at", time_zone).alias("clock"))
        .groupBy(
            "repo",
            day_of_week("clock").alias("day_of_week"),
            hour("clock").alias("hour_of_day"),
        )
        .count()
        .selectExpr(
            "repo",
            "day_of_week",
            "hour_of_day",
            "day_of_week IN (0, 6) AS is_weekend",
            "count AS stars",
            "count / sum(count) OVER (PARTITION BY repo) AS share",
        )
    )


def rank_weekly_top_repos(
    stars: DataFrame, end_date: date, size: int = 10, start_date: date = CALENDAR_START
) -> DataFrame:
    """Return each day's top ``size`` repos by star count over the seven-day window ending on that day.

    A repo's rolling count cannot increase until its next star. If ``size`` repos each got more stars in one day
    than it got in the whole week, it cannot reach the top before then, so its zero-star days are not generated.
    This prunes nearly all repos on nearly all days.
    """
    daily = daily_counts(stars)
    daily_thresholds = (
        top_per_group(daily, ["starred_date"], [desc("stars_on_day")], size)
        .filter(f"position = {size}")
        .selectExpr("starred_date", "stars_on_day AS bar")
    )
    gap_days = "datediff(lead(starred_date) OVER (PARTITION BY repo ORDER BY starred_date), starred_date) - 1"
    rolling_counts = (
        repartition_by_keys(
            daily.join(broadcast(daily_thresholds), "starred_date", "left"), "repo"
        )
        .withColumn("contends", _sum_stars_in_window(-6, 0) >= zeroifnull("bar"))
        .selectExpr("*", f"IF(contends, least({gap_days}, 6), 0) AS quiet_days")
        .selectExpr("*", "explode(sequence(0, quiet_days)) AS later")
        .selectExpr(
            "repo",
            "contends",
            "date_add(starred_date, later) AS starred_date",
            "IF(later = 0, stars_on_day, 0) AS stars_on_day",
        )
        .withColumns(
            {
                "week_stars": _sum_stars_in_window(-6, 0),
                "previous_week_stars": _sum_stars_in_window(-13, -7),
            }
        )
        .filter(col("contends") & col("starred_date").between(start_date, end_date))
    )
    return top_per_group(
        rolling_counts, ["starred_date"], [desc("week_stars"), "repo"], size
    ).selectExpr(
        "starred_date AS date_day",
        "position",
        "repo",
        "week_stars",
        "previous_week_stars",
    )


def detect_spikes(
    stars: DataFrame, baseline_days: int = 28, factor: int = 5, min_stars: int = 5
) -> DataFrame:
    """Find days with at least ``min_stars`` and at least ``factor`` times the mean of the prior ``baseline_days``."""
    return (
        daily_counts(stars)
        .withColumn("earlier", _sum_stars_in_window(-baseline_days, -1))
        .filter(
            f"stars_on_day >= {min_stars} AND stars_on_day * {baseline_days} >= {factor} * earlier"
        )
        .selectExpr(
            "repo",
            "starred_date",
            "stars_on_day",
            f"earlier / {baseline_days} AS baseline",
        )
        .selectExpr("*", "try_divide(stars_on_day, baseline) AS ratio")
    )


def find_milestones(stars: DataFrame) -> DataFrame:
    """Find each repo's power-of-ten stars (1st, 10th, 100th, ...). Only stars on milestone days are sorted."""
    milestone_days = materialize(
        daily_counts(stars)
        .selectExpr(
            "*",
            "sum(stars_on_day) OVER (PARTITION BY repo ORDER BY starred_date) - stars_on_day AS before",
        )
        .filter(
            f"exists({_POWERS_OF_TEN}, m -> m > before AND m <= before + stars_on_day)"
        )
        .drop("stars_on_day")
    )
    day_keys = ["repo", "starred_date"]
    dated = stars.filter("starred_at IS NOT NULL").withColumn(
        "starred_date", utc_day("starred_at")
    )
    candidates = (
        lookup(dated, milestone_days, day_keys)
        .groupBy(*day_keys, "before", "starred_at", "user_id")
        .count()
    )
    milestones = (
        with_running_total(
            candidates, day_keys, ["starred_at", asc_nulls_last("user_id")], "count"
        )
        .selectExpr("*", "before + running_total AS total")
        .selectExpr(
            "repo",
            f"explode(filter({_POWERS_OF_TEN}, m -> m > total - count AND m <= total)) AS milestone",
            "starred_at AS reached_at",
            "user_id",
        )
    )
    first_starred_at = F.min("reached_at").over(Window.partitionBy("repo"))
    return milestones.withColumn(
        "days_from_first", elapsed_days(first_starred_at, "reached_at")
    )


def find_longest_streaks(stars: DataFrame) -> DataFrame:
    """Find each repo's longest streak of days with stars (earliest on ties) and longest gap between active days."""
    by_day = "OVER (PARTITION BY repo ORDER BY starred_date)"
    streaks = (
        daily_counts(stars)
        .selectExpr(
            "*", f"datediff(starred_date, lag(starred_date) {by_day}) - 1 AS drought"
        )
        .selectExpr(
            "*", f"max(IF(drought = 0, NULL, starred_date)) {by_day} AS first_day"
        )
        .groupBy("repo", "first_day")
        .agg(expr("count(*) AS days"), expr("max(drought) AS drought"))
    )
    return streaks.groupBy("repo").agg(
        expr("sum(days) AS active_days"),
        expr("max(days) AS longest_streak_days"),
        expr("min(struct(-days, first_day)).first_day AS streak_start"),
        expr("coalesce(max(drought), 0L) AS longest_drought_days"),
    )


def compute_month_end_ranks(
    stars: DataFrame, end_date: date, start_date: date = CALENDAR_START
) -> DataFrame:
    """Rank each repo by cumulative stars at the end of every month since its first star. Ties share a rank.

    Ranks are computed over each month's distinct totals. These sum to at most the total star count N, so there
    are fewer than sqrt(2N) of them, regardless of the number of repos.
    """
    monthly_counts = count_monthly_stars(
        stars.filter(utc_day("starred_at").between(start_date, end_date))
    )
    by_month = Window.partitionBy("repo").orderBy("date_month")
    next_month = coalesce(
        lead("date_month").over(by_month), add_months(lit(end_date), 1)
    )
    month_end_totals = (
        repartition_by_keys(monthly_counts, "repo")
        .withColumns(
            {
                "cumulative_stars": F.sum("stars").over(by_month),
                "months": month_number(next_month) - month_number("date_month"),
            }
        )
        .selectExpr("*", "explode(sequence(0, months - 1)) AS later")
        .selectExpr(
            "repo", "add_months(date_month, later) AS date_month", "cumulative_stars"
        )
    )
    keys = ["date_month", "cumulative_stars"]
    running_count = (
        "sum(count) OVER (PARTITION BY date_month ORDER BY cumulative_stars DESC)"
    )
    ranks = (
        month_end_totals.groupBy(*keys)
        .count()
        .selectExpr(*keys, f"{running_count} - count + 1 AS repo_rank")
    )
    return lookup(month_end_totals, ranks.hint("shuffle_hash"), keys).withColumn(
        "places_gained", lag("repo_rank").over(by_month) - col("repo_rank")
    )


def compute_launch_quartiles(
    stars: DataFrame, end_date: date, max_weeks: int = 52
) -> DataFrame:
    """Compute exact quartiles of cumulative stars by repo age in whole weeks and launch year (year of first star).

    Quartiles come from a frequency table of distinct totals, which stays small however many repos share a total.
    """
    weekly = (
        repartition_by_keys(daily_counts(stars), "repo")
        .selectExpr("*", "min(starred_date) OVER (PARTITION BY repo) AS launch_day")
        .groupBy(
            "repo",
            "launch_day",
            expr("int(datediff(starred_date, launch_day) DIV 7) + 1 AS week"),
        )
        .agg(F.sum("stars_on_day").alias("stars"))
        .selectExpr(
            "*",
            f"least(int((datediff(DATE '{end_date}', launch_day) + 1) DIV 7), {max_weeks}) AS last_week",
        )
        .filter("week <= last_week")
    )
    by_week = "OVER (PARTITION BY repo ORDER BY week)"
    frequencies = (
        weekly.selectExpr(
            "*",
            f"sum(stars) {by_week} AS total",
            f"coalesce(lead(week) {by_week} - 1, last_week) AS until",
        )
        .selectExpr(
            "year(launch_day) AS launch_year",
            "explode(sequence(week, until)) AS age_weeks",
            "total",
        )
        .groupBy("launch_year", "age_weeks", "total")
        .count()
    )
    return (
        frequencies.groupBy("launch_year", "age_weeks")
        .agg(
            expr("sum(count) AS repos"),
            expr("percentile(total, array(0.25, 0.5, 0.75), count) AS quartiles"),
        )
        .selectExpr(
            "launch_year",
            "age_weeks",
            "repos",
            "quartiles[0] AS p25_stars",
            "quartiles[1] AS median_stars",
            "quartiles[2] AS p75_stars",
        )
    )


def _sum_stars_in_window(start_offset: int, end_offset: int) -> Column:
    """Sum the repo's stars over an inclusive range of day offsets from the row's ``starred_date``."""
    window = (
        Window.partitionBy("repo")
        .orderBy(unix_date("starred_date"))
        .rangeBetween(start_offset, end_offset)
    )
    return coalesce(F.sum("stars_on_day").over(window), lit(0))
