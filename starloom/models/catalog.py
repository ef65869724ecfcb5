"""Catalog of published tables: their definitions, dependencies, data quality checks and sort orders."""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc

from starloom.models.activity import activity_order, activity_per_user
from starloom.models.series import daily_series, sorted_series
from starloom.models.totals import repo_totals, users_by_repo_count
from starloom.operators.checks import Checks
from starloom.sources.inputs import STAR_SCHEMA
from starloom.sources.warehouse import TableSpec

STAR_FACTS = TableSpec("star_facts", STAR_SCHEMA)
STAR_CHECKS = Checks(not_null=("user_login", "user_id", "repo", "starred_at"))

# Each staged source is checked with STAR_CHECKS as well.
CHECKS = {
    "star_union": STAR_CHECKS,
    "star_facts": STAR_CHECKS,
    "date_series": Checks(
        not_null=(
            "date_day",
            "date_month",
            "date_quarter",
            "date_half",
            "is_weekend",
            "is_weekday",
        ),
        unique="date_day",
    ),
    "stars_per_repo": Checks(not_null=("repo", "total_stars"), unique="repo"),
    "stars_over_time": Checks(
        not_null=(
            "repo",
            "starred_date",
            "stars_on_day",
            "cumulative_stars",
            "is_weekend",
            "is_weekday",
        )
    ),
    "audience_overlap": Checks(
        not_null=("repos_starred_count", "user_count"), unique="repos_starred_count"
    ),
    "user_activity": Checks(
        not_null=(
            "user_login",
            "user_id",
            "repos_starred_count",
            "repos_starred",
            "first_starred_at",
            "last_starred_at",
        ),
        unique="user_id",
    ),
}


class Aggregate(NamedTuple):
    """A table computed from the star facts and the run date.

    ``sort_whole`` is an optional, cheaper way to sort the full table for a run date by ``order``.
    """

    build: Callable[[DataFrame, date], DataFrame]
    order: Callable[[], list[Column | str]]
    needs: tuple[str, ...] = ("star_facts",)
    sort_whole: Callable[[DataFrame, date], DataFrame] | None = None


AGGREGATES = {
    "stars_per_repo": Aggregate(
        build=lambda stars, _: repo_totals(stars),
        order=lambda: [desc("total_stars"), "repo"],
    ),
    "stars_over_time": Aggregate(
        build=daily_series,
        order=lambda: ["repo", "starred_date"],
        needs=("star_facts", "date_series"),
        sort_whole=sorted_series,
    ),
    "audience_overlap": Aggregate(
        build=lambda stars, _: users_by_repo_count(stars),
        order=lambda: ["repos_starred_count"],
    ),
    "user_activity": Aggregate(
        build=lambda stars, _: activity_per_user(stars),
        order=activity_order,
    ),
}

PUBLISHED_TABLES = ("star_facts", "date_series", *AGGREGATES)


def sort_for_serving(
    table_name: str, df: DataFrame, whole_as_of: date | None = None
) -> DataFrame:
    """Sort an aggregate's rows in the order that consumers expect. Sorting happens on read, not on write.

    If ``df`` is the full table, ``whole_as_of`` may be set to the run date it was built for.
    """
    aggregate = AGGREGATES[table_name]
    if whole_as_of and aggregate.sort_whole:
        return aggregate.sort_whole(df, whole_as_of)
    return df.orderBy(*aggregate.order())
