"""Per-user activity: repo count and list, first and last star timestamps, and mean days between stars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, count_distinct, desc, expr, lit

from starloom.functions.dates import MICROS_PER_DAY, SECONDS_PER_HOUR, time_slot
from starloom.operators.joins import lookup, repeat_rows, filter_by_keys
from starloom.operators.sequences import with_neighbours
from starloom.sources.scratch import (
    MaterializedRows,
    materialize_and_coalesce,
    materialize,
)

USER = ("user_login", "user_id")


def activity_order() -> list[Column]:
    """Return the sort order for serving activity rows: repo count descending, then first star time ascending."""
    return [
        desc("repos_starred_count"),
        *map(asc_nulls_last, ("first_starred_at", "user_id", "user_login")),
    ]


def activity_per_user(stars: DataFrame, list_repos: bool = True) -> DataFrame:
    """Aggregate activity per login and id, including null keys. Repo lists are only built if ``list_repos`` is set.

    A row's gap is the time since the previous row with the same ``user_id``, regardless of login, so duplicate
    rows add gaps of 0. For an id with one login, the gaps sum to the time between its first and last star,
    so no sort is needed. Only the stars of ids with multiple logins are sorted.
    """
    totals = materialize(_aggregate_user_totals(stars, list_repos))
    # Materialize so the renamed ids are computed once and the planner knows both sizes before shuffling the other side.
    renamed_ids = materialize(
        totals.groupBy("user_id").agg(expr("count(*) > 1 AS ordered")).filter("ordered")
    )
    gap_totals = materialize(_aggregate_gaps(lookup(stars, renamed_ids, "user_id")))
    return _with_mean_gap(lookup(totals, renamed_ids, "user_id", "left"), gap_totals)


def activity_for_users(stars: DataFrame, users: DataFrame) -> DataFrame:
    """Return the activity rows for the ids in ``users``."""
    return activity_by_sorting(stars_for_users(stars, users).rows)


def activity_by_sorting(stars: DataFrame, list_repos: bool = True) -> DataFrame:
    """Return the same rows as ``activity_per_user`` in fewer steps. Best suited to a small number of users."""
    return _with_mean_gap(
        _aggregate_user_totals(stars, list_repos).withColumn("ordered", lit(True)),
        _aggregate_gaps(stars),
    )


def stars_for_users(stars: DataFrame, users: DataFrame) -> MaterializedRows:
    """Materialize the user, repo and timestamp of the stars for the ids in ``users``. Other stars aren't shuffled."""
    return materialize_and_coalesce(
        filter_by_keys(stars.select(*USER, "repo", "starred_at"), users, "user_id")
    )


def repo_counts_per_user(stars: DataFrame) -> DataFrame:
    """Compute only the sort key columns of the activity rows, which is much cheaper than computing all columns."""
    return stars.groupBy(*USER).agg(
        count_distinct("repo").alias("repos_starred_count"),
        F.min("starred_at").alias("first_starred_at"),
    )


def star_gaps(stars: DataFrame) -> DataFrame:
    """Return every star row with the timestamp of the previous row for the same id, or null.

    Rows are ordered by timestamp, repo and login, nulls last. Duplicates are collapsed for sorting and then expanded.
    Among an id's rows with a null timestamp, only the first can have a non-null previous timestamp.
    """
    star_columns = [*USER, "repo", "starred_at"]
    star_counts = stars.groupBy(*star_columns).agg(count("*").alias("copies"))
    order = [asc_nulls_last(name) for name in ("starred_at", "repo", "user_login")]
    with_previous = with_neighbours(star_counts, ["user_id"], order, ["starred_at"])
    previous_time = "IF(copy = 1, previous.starred_at, starred_at) AS prev_starred_at"
    return repeat_rows(with_previous, "copies").selectExpr(*star_columns, previous_time)


def _aggregate_user_totals(stars: DataFrame, list_repos: bool) -> DataFrame:
    if list_repos:
        repo_columns = [
            "bigint(size(collect_set(repo))) AS repos_starred_count",
            "array_join(sort_array(collect_set(repo)), ', ') AS repos_starred",
        ]
    else:
        repo_columns = ["count(DISTINCT repo) AS repos_starred_count"]
    return stars.groupBy("user_id", "user_login").agg(
        *map(expr, repo_columns),
        expr("min(starred_at) AS first_starred_at"),
        expr("max(starred_at) AS last_starred_at"),
        expr("count(starred_at) AS timed_rows"),
    )


def _aggregate_gaps(stars: DataFrame) -> DataFrame:
    """For each login and id, sum the gaps (``gap_micros``) and count the rows with no predecessor (``first_rows``).

    Among rows with the same timestamp, only the first has a nonzero gap, so only distinct timestamps are sorted.
    The host reports whole seconds, so an hourly chunk has at most 3,600 of them.
    """
    first_login = expr(
        "min(struct(repo, user_login IS NULL, user_login)).user_login AS user_login"
    )
    timestamps = (
        stars.filter("starred_at IS NOT NULL")
        .groupBy("user_id", "starred_at")
        .agg(first_login)
    )
    hour = time_slot("starred_at", SECONDS_PER_HOUR)
    return (
        with_neighbours(
            timestamps, ["user_id"], ["starred_at"], ["starred_at"], chunk=hour
        )
        .groupBy(*USER)
        .agg(
            expr(
                "sum(unix_micros(starred_at) - unix_micros(previous.starred_at)) AS gap_micros"
            ),
            expr("count_if(previous IS NULL) AS first_rows"),
        )
    )


def _with_mean_gap(totals: DataFrame, gap_totals: DataFrame) -> DataFrame:
    """Add ``avg_days_between_stars``, using ``gap_totals`` for the ids flagged as ``ordered`` in ``totals``."""
    total_micros = "IF(ordered, zeroifnull(gap_micros), unix_micros(last_starred_at) - unix_micros(first_starred_at))"
    gap_count = "(timed_rows - IF(ordered, zeroifnull(first_rows), 1))"
    return lookup(totals, gap_totals, USER, "left").selectExpr(
        *USER,
        *(
            name
            for name in totals.columns
            if name not in (*USER, "timed_rows", "ordered")
        ),
        f"IF({gap_count} > 0, {total_micros} / {gap_count} / {MICROS_PER_DAY}, NULL) AS avg_days_between_stars",
    )
