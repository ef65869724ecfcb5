"""Jobs that produce the dashboard metrics and panels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starloom.analytics.dashboard import (
    build_all_drilldowns,
    get_default_login,
    build_drilldown,
    build_gap_histogram,
    build_leaderboard_from_stars,
    login_choices,
)
from starloom.functions.dates import utc_today
from starloom.models.activity import (
    activity_by_sorting,
    activity_per_user,
    repo_counts_per_user,
    stars_for_users,
)
from starloom.plans.building import CurrentTables
from starloom.plans.panels import publish_panels
from starloom.sources.inputs import read_input
from starloom.sources.warehouse import Warehouse


def dashboard_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    login: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Publish the data for all panels and return the headline metrics.

    Writes user panels to the warehouse's ``dashboard`` section and registers every panel as a ``dashboard_NAME`` view.
    Published tables are not modified; missing ones are computed on the fly, which may require a full raw data scan.
    """
    warehouse = Warehouse(spark, output_dir)
    tables = CurrentTables(
        warehouse, read_input(spark, data_dir, "raw_stars"), run_date or utc_today()
    )
    return publish_panels(tables, warehouse.section("dashboard"), login)["headline"]


def gap_histogram(
    spark: SparkSession, data_dir: str, limit_days: int = 730, bins: int = 60
) -> DataFrame:
    """Build a histogram of the mean days between stars for multi-repo users."""
    return build_gap_histogram(
        activity_per_user(read_input(spark, data_dir, "raw_stars"), list_repos=False),
        limit_days,
        bins,
    )


def top_users_leaderboard(
    spark: SparkSession, data_dir: str, size: int = 50
) -> DataFrame:
    """List the users who starred the most repos."""
    return build_leaderboard_from_stars(read_input(spark, data_dir, "raw_stars"), size)


def multi_repo_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drill-down options: the logins of all multi-repo users, sorted and numbered."""
    return login_choices(repo_counts_per_user(read_input(spark, data_dir, "raw_stars")))


def user_drilldown(
    spark: SparkSession, data_dir: str, login: str | None = None
) -> DataFrame:
    """Return the star timeline and summary card for ``login``, which defaults to the first drill-down option."""
    stars = read_input(spark, data_dir, "raw_stars")
    if login is None:
        login = get_default_login(repo_counts_per_user(stars))
    user_stars, is_small = stars_for_users(
        stars, users=stars.filter(col("user_login") == lit(login))
    )
    return build_drilldown(
        user_stars, activity_by_sorting(user_stars, list_repos=False), login, is_small
    )


def user_drilldown_all(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each multi-repo login's timeline and summary card, sorted by login within files for data skipping."""
    stars = read_input(spark, data_dir, "raw_stars")
    drilldowns = build_all_drilldowns(
        stars, activity_per_user(stars, list_repos=False)
    ).sortWithinPartitions("user_login")
    return Warehouse(spark, output_dir).publish("user_drilldowns", drilldowns)
