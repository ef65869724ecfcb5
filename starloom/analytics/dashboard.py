"""User metrics and panels for the dashboard, computed from activity rows and star facts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, bround, col, expr, lit

from starloom.functions.dates import MICROS_PER_DAY, utc_day
from starloom.functions.labels import (
    format_count,
    format_decimal,
    gap_label,
    format_updated_at,
)
from starloom.models.activity import (
    activity_for_users,
    activity_order,
    repo_counts_per_user,
)
from starloom.operators.joins import lookup, repeat_rows
from starloom.operators.ordering import (
    exact_median,
    first_per_group,
    top_overall,
    with_position,
    with_running_total,
)
from starloom.sources.scratch import materialize

GAP_COLUMN = "avg_days_between_stars"


def multi_repo_users(activity: DataFrame) -> DataFrame:
    """Return activity rows for users who starred more than one repo."""
    return activity.filter("repos_starred_count > 1")


def filter_gap_cohort(activity: DataFrame) -> DataFrame:
    """Return multi-repo users with a non-null mean gap between stars."""
    return multi_repo_users(activity).filter(f"{GAP_COLUMN} IS NOT NULL")


def compute_headline_metrics(
    stars: DataFrame, activity: DataFrame, binge_days: float = 1.0
) -> DataFrame:
    """Return one row of key metrics and display labels. The median includes gaps outside the histogram range."""
    last_updated = stars.agg(F.max("extracted_at")).scalar()
    median = (
        exact_median(filter_gap_cohort(activity), [], GAP_COLUMN)
        .select("median")
        .scalar()
    )
    counts = activity.selectExpr(
        "count(*) AS total_users",
        "count_if(repos_starred_count > 1) AS multi_repo_users",
        "count_if(repos_starred_count = 5) AS five_repo_users",
        f"count_if(repos_starred_count > 1 AND {GAP_COLUMN} <= {binge_days}) AS binge_users",
    )
    metrics = counts.select(
        last_updated.alias("last_updated"),
        "total_users",
        "multi_repo_users",
        "five_repo_users",
        median.alias("median_gap_days"),
        "binge_users",
    )
    return metrics.withColumns(
        {
            "updated_label": format_updated_at("last_updated"),
            "users_label": format_count("total_users"),
            "median_label": format_decimal("median_gap_days", 0),
        }
    )


def build_gap_histogram(
    activity: DataFrame, limit_days: int = 730, bins: int = 60
) -> DataFrame:
    """Build an equal-width histogram of the cohort's mean gaps below ``limit_days``. Empty bins are omitted."""
    # Use integer microseconds so that floating-point error can't put a boundary value in the lower bin.
    bin_number = f"int(bigint(rint({GAP_COLUMN} * {MICROS_PER_DAY})) * {bins} DIV {limit_days * MICROS_PER_DAY})"
    return (
        filter_gap_cohort(activity)
        .filter(f"{GAP_COLUMN} < {limit_days}")
        .groupBy(expr(f"{bin_number} AS bin"))
        .count()
        .selectExpr(
            "bin",
            f"bin * {limit_days} / {bins} AS bin_start",
            f"(bin + 1) * {limit_days} / {bins} AS bin_end",
            "count AS user_count",
        )
    )


def build_leaderboard(activity: DataFrame, size: int = 50) -> DataFrame:
    """Rank the top users by repo count, then earliest first star, with dates and a rounded gap for display."""
    return top_overall(multi_repo_users(activity), activity_order(), size).select(
        "position",
        "user_login",
        "repos_starred_count",
        "repos_starred",
        utc_day("first_starred_at").alias("first_starred_at"),
        utc_day("last_starred_at").alias("last_starred_at"),
        bround(GAP_COLUMN, 1).alias(GAP_COLUMN),
    )


def build_leaderboard_from_stars(stars: DataFrame, size: int = 50) -> DataFrame:
    """Build the leaderboard without an activity table, computing repo lists and gaps only for the top-ranked users."""
    top_users = (
        multi_repo_users(repo_counts_per_user(stars))
        .orderBy(*activity_order())
        .limit(size)
    )
    return build_leaderboard(activity_for_users(stars, top_users), size)


def login_choices(activity: DataFrame) -> DataFrame:
    """Return multi-repo users' logins, numbered in code point order. A shared login appears once per user ID."""
    users = multi_repo_users(activity).select("user_login", "user_id")
    return with_position(users, [], [asc_nulls_last("user_login"), "user_id"]).select(
        "position", "user_login"
    )


def get_default_login(activity: DataFrame) -> str | None:
    """Return the first login choice, used as the default drill-down selection."""
    return multi_repo_users(activity).agg(F.min("user_login")).first()[0]


def build_login_cards(activity: DataFrame) -> DataFrame:
    """Build one summary card per login. If several user IDs share a login, use the first by ``activity_order``."""
    return first_per_group(activity, ["user_login"], activity_order()).select(
        "user_login",
        "user_id",
        "repos_starred_count",
        utc_day("first_starred_at").alias("first_star_date"),
        GAP_COLUMN,
    )


def build_drilldown(
    stars: DataFrame,
    activity: DataFrame,
    login: str | None,
    single_partition: bool = False,
) -> DataFrame:
    """Return all of a login's stars, numbered chronologically and joined to its card. Empty for an unknown login.

    Set ``single_partition`` to number the rows in one task when the login is known to have few rows.
    """
    matches_login = col("user_login") == lit(login)
    login_stars = stars.filter(matches_login).select("user_login", "repo", "starred_at")
    order_by = [asc_nulls_last("starred_at"), "repo"]
    if single_partition:
        row_number = F.row_number().over(
            Window.partitionBy("user_login").orderBy(*order_by)
        )
        timeline = login_stars.withColumn("position", row_number.cast("bigint"))
    else:
        running_totals = with_running_total(
            login_stars.groupBy(login_stars.columns).count(), [], order_by, "count"
        )
        timeline = repeat_rows(running_totals, "count").withColumn(
            "position", expr("running_total - count + copy")
        )
    login_card = build_login_cards(activity.filter(matches_login))
    return timeline.join(broadcast(login_card), "user_login").select(
        "position",
        "user_login",
        "repo",
        "starred_at",
        "repos_starred_count",
        "first_star_date",
        gap_label(col(GAP_COLUMN)).alias("gap_label"),
    )


def build_all_drilldowns(stars: DataFrame, activity: DataFrame) -> DataFrame:
    """Return one row per selectable login with its card and its full timeline as two parallel arrays.

    Duplicate stars are shuffled as one row with a count and expanded only in the final arrays.
    """
    cards = materialize(
        build_login_cards(multi_repo_users(activity).filter("user_login IS NOT NULL"))
    )
    star_counts = stars.groupBy("user_login", "repo", "starred_at").count()
    timelines = (
        lookup(star_counts, cards, "user_login", "left_semi")
        .groupBy("user_login")
        .agg(
            expr(
                "sort_array(collect_list(struct(starred_at IS NULL, starred_at, repo, count))) AS entries"
            )
        )
        .selectExpr(
            "user_login",
            "flatten(transform(entries, e -> array_repeat(e.repo, int(e.count)))) AS timeline_repos",
            "flatten(transform(entries, e -> array_repeat(e.starred_at, int(e.count)))) AS timeline_times",
        )
    )
    return cards.join(timelines, "user_login")
