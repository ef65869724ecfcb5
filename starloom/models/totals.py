"""Star counts per repo, and user counts by number of repos starred."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starloom.functions.dates import utc_day


def repo_totals(stars: DataFrame) -> DataFrame:
    """Return each repo's ``total_stars``, counting rows rather than distinct users."""
    return stars.groupBy("repo").agg(count("*").alias("total_stars"))


def first_star_days(stars: DataFrame) -> DataFrame:
    """Return each repo's ``first_star_date`` in UTC, or null if all of its star timestamps are null."""
    return stars.groupBy("repo").agg(
        utc_day(F.min("starred_at")).alias("first_star_date")
    )


def repos_per_user(stars: DataFrame) -> DataFrame:
    """Count distinct repos per ``user_id``. All rows with a null id are treated as one user."""
    pairs = stars.select("user_id", "repo").distinct()
    return pairs.groupBy("user_id").agg(count("repo").alias("repos_starred_count"))


def users_by_repo_count(stars: DataFrame) -> DataFrame:
    """Count users by the number of repos they starred. Repo counts with no users are omitted."""
    return (
        repos_per_user(stars)
        .groupBy("repos_starred_count")
        .agg(count("*").alias("user_count"))
    )
