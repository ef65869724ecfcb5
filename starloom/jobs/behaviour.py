"""Jobs that analyze starring behaviour: repo transitions, retention, sessions, unstars and lockstep accounts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.analytics import behaviour, lockstep
from starloom.functions.dates import utc_today
from starloom.sources.inputs import read_input


def next_repo_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transitions between consecutively starred repos, including the median time gap."""
    return behaviour.summarize_transitions(read_input(spark, data_dir, "raw_stars"))


def repo_audience_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each repo's users by whether it was their only, first or a subsequent starred repo."""
    return behaviour.compute_audience_origins(read_input(spark, data_dir, "raw_stars"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for user cohorts defined by the month of their first star."""
    return behaviour.compute_monthly_retention(read_input(spark, data_dir, "raw_stars"))


def user_growth_accounting(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Break down the change in monthly active users into new, returning and lapsed users."""
    return behaviour.compute_growth_accounting(
        read_input(spark, data_dir, "raw_stars"), run_date or utc_today()
    )


def binge_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions in which a user starred multiple repos; the mean gap between stars hides these bursts."""
    return behaviour.find_multi_repo_sessions(read_input(spark, data_dir, "raw_stars"))


def star_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival curve of new stars (time until unstarred) from the change feed."""
    return behaviour.estimate_survival_curve(
        read_input(spark, data_dir, "star_changes")
    )


def lockstep_user_pairs(
    spark: SparkSession, data_dir: str, within_seconds: int = 300, min_repos: int = 3
) -> DataFrame:
    """Find user pairs who starred at least ``min_repos`` common repos within ``within_seconds`` of each other."""
    return lockstep.lockstep_pairs(
        read_input(spark, data_dir, "raw_stars"), within_seconds, min_repos
    )


def lockstep_rings(
    spark: SparkSession, data_dir: str, within_seconds: int = 300, min_repos: int = 3
) -> DataFrame:
    """Group users into rings, the connected components of the lockstep pair graph."""
    return lockstep.rings(
        read_input(spark, data_dir, "raw_stars"), within_seconds, min_repos
    )


def lockstep_ring_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the repos targeted by each lockstep ring and the ring's share of their stars."""
    return lockstep.find_ring_targets(
        read_input(spark, data_dir, "raw_stars"), lockstep_rings(spark, data_dir)
    )
