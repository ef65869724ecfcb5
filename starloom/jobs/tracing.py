"""Debugging jobs that expose intermediate results, for tracing a published metric back to its source rows."""

from pyspark.sql import DataFrame, SparkSession

from starloom.analytics.dashboard import filter_gap_cohort
from starloom.models.activity import activity_per_user, star_gaps
from starloom.models.stars import daily_counts
from starloom.models.totals import first_star_days, repos_per_user
from starloom.plans.loading import extract
from starloom.sources.fetching import read_sources_and_responses
from starloom.sources.inputs import read_input


def extracted_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star rows that a load would extract from the landed pages, without writing them."""
    return extract(*read_sources_and_responses(spark, data_dir)).stars


def daily_star_totals(
    spark: SparkSession, data_dir: str, zone: str = "UTC"
) -> DataFrame:
    """Count stars per repo and day in ``zone``, for all days with stars, including those outside the calendar."""
    return daily_counts(read_input(spark, data_dir, "raw_stars"), zone)


def first_star_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repo's first star date, where its time series starts unless the calendar starts later."""
    return first_star_days(read_input(spark, data_dir, "raw_stars"))


def user_repo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct repos per user id. The audience overlap is aggregated from these counts."""
    return repos_per_user(read_input(spark, data_dir, "raw_stars"))


def previous_star_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each star with the user's previous star timestamp, used to compute the mean time between stars."""
    return star_gaps(read_input(spark, data_dir, "raw_stars"))


def gap_cohort_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user cohort used for the dashboard's histogram, median and binge count."""
    return filter_gap_cohort(
        activity_per_user(read_input(spark, data_dir, "raw_stars"), list_repos=False)
    )
