"""Jobs that analyze repo growth."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.analytics import growth
from starloom.functions.dates import utc_today
from starloom.functions.labels import DASHBOARD_ZONE
from starloom.sources.inputs import read_input


def stars_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repo's stars by month, quarter, half year and year, with period-over-period growth."""
    return growth.compute_period_totals(read_input(spark, data_dir, "raw_stars"))


def local_weekday_profile(
    spark: SparkSession, data_dir: str, zone: str = DASHBOARD_ZONE
) -> DataFrame:
    """Count each repo's stars by day of week and hour in the given time zone."""
    return growth.count_by_weekday_hour(read_input(spark, data_dir, "raw_stars"), zone)


def trending_repos(
    spark: SparkSession, data_dir: str, run_date: date | None = None, size: int = 10
) -> DataFrame:
    """Return each day's top repos by stars gained in the trailing 7-day window."""
    return growth.rank_weekly_top_repos(
        read_input(spark, data_dir, "raw_stars"), run_date or utc_today(), size
    )


def star_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each repo's daily star count relative to its average over the previous 28 days."""
    return growth.detect_spikes(read_input(spark, data_dir, "raw_stars"))


def star_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the timestamp and user of each repo's milestone stars (1st, 10th, 100th and so on)."""
    return growth.find_milestones(read_input(spark, data_dir, "raw_stars"))


def star_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each repo's longest streak of consecutive days with stars and its longest gap without any."""
    return growth.find_longest_streaks(read_input(spark, data_dir, "raw_stars"))


def monthly_repo_ranks(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Rank all repos by cumulative stars at each month end, with the month-over-month rank change."""
    return growth.compute_month_end_ranks(
        read_input(spark, data_dir, "raw_stars"), run_date or utc_today()
    )


def launch_curves(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Compute quartiles of repos' cumulative stars for each of their first 52 weeks, by launch year."""
    return growth.compute_launch_quartiles(
        read_input(spark, data_dir, "raw_stars"), run_date or utc_today()
    )
