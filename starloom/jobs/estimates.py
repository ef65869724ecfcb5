"""Jobs for sketch-based estimates and approximate similarity search."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.analytics import sketches
from starloom.analytics.lookalikes import lookalike_users
from starloom.functions.dates import utc_today
from starloom.models.activity import activity_per_user
from starloom.sources.inputs import read_input
from starloom.sources.warehouse import Warehouse


def approx_distinct_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a user sketch per repo and year, and estimate distinct users by repo, by year and overall."""
    yearly_sketches = sketches.build_yearly_user_sketches(
        read_input(spark, data_dir, "raw_stars")
    )
    return sketches.estimate_distinct_users(
        Warehouse(spark, output_dir).publish("yearly_user_sketches", yearly_sketches)
    )


def approx_rolling_active_users(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Estimate rolling 7-, 30- and 365-day active users for each day."""
    return sketches.estimate_rolling_users(
        read_input(spark, data_dir, "raw_stars"), run_date or utc_today()
    )


def approx_gap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of users' mean days between stars."""
    return sketches.estimate_gap_percentiles(
        activity_per_user(read_input(spark, data_dir, "raw_stars"), list_repos=False)
    )


def approx_shared_audience(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, size: int = 50
) -> DataFrame:
    """Store an audience sketch per repo, and estimate pairwise union and intersection sizes for the largest repos."""
    repo_sketches = sketches.build_audience_sketches(
        read_input(spark, data_dir, "raw_stars")
    )
    return sketches.estimate_shared_audience(
        Warehouse(spark, output_dir).publish("audience_sketches", repo_sketches), size
    )


def approx_similar_users(
    spark: SparkSession, data_dir: str, min_jaccard: float = 0.6, min_repos: int = 5
) -> DataFrame:
    """Find user pairs whose starred repos have high Jaccard similarity, such as duplicate accounts."""
    return lookalike_users(
        read_input(spark, data_dir, "raw_stars"), min_jaccard, min_repos
    )
