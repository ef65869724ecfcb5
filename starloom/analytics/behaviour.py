"""User starring behaviour over time. Stars are deduplicated by user and repo, keeping the earliest timestamp."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, product, trunc

from starloom.functions.dates import (
    MICROS_PER_DAY,
    SECONDS_PER_DAY,
    elapsed_micros,
    month_number,
    utc_day,
)
from starloom.models.changes import filter_valid_changes
from starloom.models.stars import deduplicate_stars, star_transitions
from starloom.operators.joins import lookup
from starloom.operators.ordering import exact_median
from starloom.operators.sequences import sessionize, with_neighbours


def build_transitions(stars: DataFrame) -> DataFrame:
    """Return ``from_repo, to_repo, gap_micros`` for each pair of consecutive stars by the same user."""
    transitions = star_transitions(stars).filter("previous_repo IS NOT NULL")
    return transitions.select(
        col("previous_repo").alias("from_repo"),
        col("repo").alias("to_repo"),
        elapsed_micros("previous_at", "starred_at").alias("gap_micros"),
    )


def summarize_transitions(stars: DataFrame) -> DataFrame:
    """Compute the user count, share of outgoing transitions and median gap in days per ``from_repo, to_repo``."""
    transition_stats = exact_median(
        build_transitions(stars), ["from_repo", "to_repo"], "gap_micros"
    )
    outgoing_totals = transition_stats.groupBy("from_repo").agg(
        F.sum("value_count").alias("departures")
    )
    return lookup(transition_stats, outgoing_totals, "from_repo").selectExpr(
        "from_repo",
        "to_repo",
        "value_count AS users",
        "value_count / departures AS share",
        f"median / {MICROS_PER_DAY} AS median_gap_days",
    )


def compute_audience_origins(stars: DataFrame) -> DataFrame:
    """Segment each repo's users by whether they starred it exclusively, first of several, or after another repo."""
    unique_stars = deduplicate_stars(stars)
    multi_repo_users = (
        unique_stars.groupBy("user_id")
        .agg(
            expr("count(*) - 1 AS other_repos"),
            expr("min(struct(starred_at, repo)).repo AS first_repo"),
        )
        .filter("other_repos > 0")
    )
    return (
        lookup(unique_stars, multi_repo_users, "user_id", "left")
        .groupBy("repo")
        .agg(
            expr("count(starred_at) AS users"),
            expr("count_if(first_repo IS NULL) AS exclusive_users"),
            expr("count_if(first_repo = repo) AS gateway_users"),
            expr("count_if(first_repo <> repo) AS arriving_users"),
            expr("coalesce(sum(other_repos), 0) / count(*) AS mean_other_repos"),
        )
    )


def compute_monthly_retention(stars: DataFrame) -> DataFrame:
    """Compute monthly retention, with users assigned to cohorts by the month of their first star."""
    return (
        _get_active_months(stars)
        .selectExpr("month", "min(month) OVER (PARTITION BY user_id) AS cohort_month")
        .groupBy(
            "cohort_month",
            (month_number("month") - month_number("cohort_month")).alias(
                "months_since"
            ),
        )
        .agg(count("*").alias("active_users"))
        .selectExpr(
            "*",
            "first(active_users) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cohort_users",
        )
        .selectExpr("*", "active_users / cohort_users AS retention")
    )


def compute_growth_accounting(stars: DataFrame, end_date: date) -> DataFrame:
    """Count monthly active users (new, retained from the previous month or returning) and lapsed users.

    Active users = previous month's active users + new + returning - lapsed.
    """
    by_month = "OVER (PARTITION BY user_id ORDER BY month)"
    status_expr = f"""CASE
        WHEN lag(month) {by_month} IS NULL THEN 'new'
        WHEN lag(month) {by_month} = add_months(month, -1) THEN 'retained'
        ELSE 'returning'
    END"""
    statuses = ("new", "retained", "returning", "lapsed")
    return (
        _get_active_months(stars.filter(utc_day("starred_at") <= end_date))
        .selectExpr(
            "month",
            f"{status_expr} AS arrival",
            f"lead(month) {by_month} <=> add_months(month, 1) AS stays",
        )
        .selectExpr(
            "stack(2, month, arrival, add_months(month, 1), IF(stays, NULL, 'lapsed')) AS (date_month, kind)"
        )
        .filter(col("date_month") <= end_date)
        .groupBy("date_month")
        .agg(
            expr("count_if(kind <> 'lapsed') AS active_users"),
            *(
                expr(f"count_if(kind = '{status}') AS {status}_users")
                for status in statuses
            ),
        )
    )


def find_multi_repo_sessions(
    stars: DataFrame, gap_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Find sessions in which a user starred at least two repos, with no inactivity gap longer than ``gap_seconds``."""
    return (
        sessionize(
            deduplicate_stars(stars), "user_id", "starred_at", gap_seconds, min_events=2
        )
        .groupBy("user_id", "session_start")
        .agg(
            expr("max(starred_at) AS session_end"),
            expr("count(*) AS stars"),
            expr("sort_array(collect_list(struct(starred_at, repo))).repo AS repos"),
        )
    )


def estimate_survival_curve(changes: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of new stars by age in days.

    Each star is observed until the next change for its user and repo, or until the feed ends. It counts as removed
    if that change is an unstar and is censored otherwise. The curve has one row per age, so its windows are small.
    """
    valid_changes = filter_valid_changes(changes).select(
        "user_id", "repo", "changed_at", "change_id", "change_type"
    )
    feed_end = valid_changes.agg(F.max("changed_at")).scalar()
    value_columns = ["changed_at", "change_type"]
    counts_by_age = (
        with_neighbours(
            valid_changes.distinct(),
            ["user_id", "repo"],
            ["changed_at", "change_id"],
            value_columns,
        )
        .filter("change_type = 'starred'")
        .withColumn(
            "watched_micros",
            elapsed_micros("changed_at", coalesce("next.changed_at", feed_end)),
        )
        .withColumn("age_days", expr(f"int(watched_micros DIV {MICROS_PER_DAY})"))
        .groupBy("age_days")
        .agg(
            expr("count(*) AS ended"),
            expr("count_if(next.change_type = 'unstarred') AS removed"),
        )
    )
    return counts_by_age.selectExpr(
        "age_days", "sum(ended) OVER (ORDER BY age_days DESC) AS at_risk", "removed"
    ).withColumn(
        "survival",
        product(expr("1 - removed / at_risk")).over(Window.orderBy("age_days")),
    )


def _get_active_months(stars: DataFrame) -> DataFrame:
    """Return one row per user and active UTC ``month``, so per-user windows are bounded by the number of months."""
    return (
        deduplicate_stars(stars)
        .select("user_id", trunc(utc_day("starred_at"), "month").alias("month"))
        .distinct()
    )
