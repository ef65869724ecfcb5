"""Job wrappers with date and repo parameters pinned to those of the H1 2025 report.

Pinning makes the results reproducible and matches the reference queries in the ``*_sql`` modules. Each function
wraps the job of the same name, which otherwise runs as of today.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs import (
    audiences,
    behaviour,
    dashboard,
    estimates,
    growth,
    incremental,
    ingestion,
    learning,
    monitoring,
    publishing,
)

# Inclusive end date of the calendar and of every series and ranking.
REPORT_DATE = date(2025, 6, 30)

# The last night with logged extraction runs, and the following night, which has landed API responses.
LAST_LOGGED_NIGHT = date(2025, 7, 4)
REFRESH_DATE = date(2025, 7, 5)

# The repo used by single-repo jobs.
FEATURED_REPO = "vexmorin/quoltdb"

# Each model is trained on stars before its cutoff date.
RECOMMENDATION_CUTOFF = date(2025, 1, 1)
FORECAST_CUTOFF = date(2025, 4, 1)
RETURN_CUTOFF = date(2024, 7, 1)


def stars_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return publishing.stars_over_time(spark, data_dir, run_date=REPORT_DATE)


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return publishing.build_models(spark, data_dir, run_date=REPORT_DATE)


def check_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return publishing.check_models(spark, data_dir, run_date=REPORT_DATE)


def build_and_check_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return publishing.build_and_check_models(spark, data_dir, run_date=REPORT_DATE)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return publishing.daily_refresh(spark, data_dir, run_date=REFRESH_DATE)


def refresh_repo_on_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return publishing.refresh_repo_on_demand(
        spark, data_dir, FEATURED_REPO, run_date=REFRESH_DATE
    )


def extract_load_one_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingestion.extract_load_one_repo(spark, data_dir, FEATURED_REPO)


def resume_stopped_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingestion.resume_stopped_refresh(spark, data_dir, night=LAST_LOGGED_NIGHT)


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dashboard_report(spark, data_dir, run_date=REPORT_DATE)


def reconcile_published_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.reconcile_published_totals(spark, data_dir, REPORT_DATE)


def incremental_stars_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental.incremental_stars_over_time(
        spark, data_dir, None, LAST_LOGGED_NIGHT, REPORT_DATE
    )


def trending_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.trending_repos(spark, data_dir, REPORT_DATE)


def monthly_repo_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.monthly_repo_ranks(spark, data_dir, REPORT_DATE)


def launch_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.launch_curves(spark, data_dir, REPORT_DATE)


def related_repos_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    return audiences.related_repos_walk(spark, data_dir, FEATURED_REPO)


def user_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.user_growth_accounting(spark, data_dir, REPORT_DATE)


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_rolling_active_users(spark, data_dir, REPORT_DATE)


def recommend_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.recommend_repos(spark, data_dir, cutoff=RECOMMENDATION_CUTOFF)


def forecast_repo_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.forecast_repo_stars(spark, data_dir, FORECAST_CUTOFF)


def predict_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.predict_returning_users(spark, data_dir, RETURN_CUTOFF)


def repo_growth_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.repo_growth_turning_points(spark, data_dir, REPORT_DATE)
