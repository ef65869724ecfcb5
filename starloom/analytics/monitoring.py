"""Reports on extraction health and raw data quality."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, max_by, struct

from starloom.functions.dates import MICROS_PER_HOUR, elapsed_micros, utc_day, utc_hour
from starloom.models.calendar import CALENDAR_START
from starloom.models.changes import filter_valid_changes
from starloom.models.snapshots import latest_runs, snapshots_for_runs
from starloom.operators.joins import lookup
from starloom.sources.listing import (
    END_OF_DATA,
    HOURLY_RATE_LIMIT,
    OK,
    PAGE_CAP,
    PAGE_SIZE,
    RATE_LIMITED,
    announced_pages,
    deduplicate_responses,
    json_type,
    with_parsed_body,
)
from starloom.sources.raw_store import repo_sizes, with_repo_sizes


def compute_page_coverage(sources: DataFrame, responses: DataFrame) -> DataFrame:
    """Compare each source's fetched pages with the page count in its first page's Link header."""
    pages = (
        responses.filter(col("status") == OK)
        .groupBy("repo", "page")
        .agg(
            max_by(announced_pages("link"), struct("fetched_at", "response_id")).alias(
                "announced"
            )
        )
    )
    listings = pages.groupBy("repo").agg(
        expr("max(announced) FILTER (WHERE page = 1) AS announced"),
        expr(
            f"collect_list(page) FILTER (WHERE page BETWEEN 1 AND {PAGE_CAP}) AS within_cap"
        ),
        expr("count(*) AS all_landed"),
    )
    return (
        sources.join(listings, "repo", "left")
        .selectExpr("*", "coalesce(announced, 1) AS announced_pages")
        .selectExpr(
            "*",
            f"array_remove(sequence(0, least(announced_pages, {PAGE_CAP})), 0) AS due",
        )
        .selectExpr("*", "array_except(due, coalesce(within_cap, array())) AS missing")
        .selectExpr("*", "CAST(size(due) - size(missing) AS bigint) AS landed_pages")
        .selectExpr(
            "repo",
            "announced_pages",
            f"announced_pages > {PAGE_CAP} AS capped",
            "landed_pages",
            "array_min(missing) AS first_missing_page",
            "coalesce(all_landed, 0) - landed_pages AS extra_pages",
        )
    )


def compute_budget_usage(
    sources: DataFrame, responses: DataFrame, hourly_budget: int = HOURLY_RATE_LIMIT
) -> DataFrame:
    """Count requests per credential and UTC hour. A null ``token_name`` is the shared credential."""
    requests = responses.select(
        "response_id", "repo", "status", utc_hour("fetched_at").alias("hour_start")
    ).distinct()
    per_repo = requests.groupBy("repo", "hour_start").agg(
        expr("count(*) AS requests"),
        expr(f"count_if(status IN {RATE_LIMITED}) AS refusals"),
        expr(f"count_if(status NOT IN {(OK, END_OF_DATA, *RATE_LIMITED)}) AS errors"),
    )
    return (
        lookup(per_repo, sources.select("repo", "token_name"), "repo", "left")
        .groupBy("token_name", "hour_start")
        .agg(
            *(F.sum(name).alias(name) for name in ("requests", "refusals", "errors")),
            count("*").alias("repos"),
        )
        .withColumn("budget_share", col("requests") / hourly_budget)
    )


def estimate_refresh_budget(
    sources: DataFrame, stars: DataFrame, hourly_budget: int = HOURLY_RATE_LIMIT
) -> DataFrame:
    """Estimate the requests and hours of rate limit budget that a full refresh needs per credential.

    Assumes listing sizes are unchanged. Each listing takes at least one request and at most the page cap.
    """
    return (
        with_repo_sizes(sources, stars)
        .selectExpr("token_name", f"ceil(row_count / {PAGE_SIZE}) AS pages")
        .groupBy("token_name")
        .agg(
            expr("count(*) AS repos"),
            expr(f"count_if(pages >= {PAGE_CAP}) AS repos_at_cap"),
            expr(f"sum(least(greatest(pages, 1), {PAGE_CAP})) AS requests"),
        )
        .withColumn("budget_hours", col("requests") / hourly_budget)
    )


def profile_fields(responses: DataFrame) -> DataFrame:
    """Profile item and nested user fields by JSON type, with counts and first and last seen timestamps."""
    items = (
        deduplicate_responses(responses.filter(col("status") == OK))
        .transform(with_parsed_body, "map<string, variant>")
        .selectExpr("fetched_at", "explode_outer(items) AS item")
    )
    return (
        items.selectExpr(
            "fetched_at",
            "stack(2, '', item, 'user.', try_cast(item.user AS map<string, variant>))",
        )
        .toDF("fetched_at", "prefix", "fields")
        .selectExpr("fetched_at", "prefix", "explode(fields)")
        .groupBy(expr("prefix || key AS field"), json_type("value").alias("json_type"))
        .agg(
            expr("count(*) AS items"),
            expr("min(fetched_at) AS first_seen_at"),
            expr("max(fetched_at) AS last_seen_at"),
        )
    )


def detect_feed_drift(
    stars: DataFrame, changes: DataFrame, runs: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Reconcile each repo's latest complete snapshot against ``stars`` plus the change feed up to that run.

    ``missed_stars`` are in the snapshot but not expected, and ``missed_removals`` are expected but not in the
    snapshot. If both stay near 0, the feed can replace full refreshes.
    """
    keys = ["repo", "user_id"]
    latest = latest_runs(runs)
    stored_rows = stars.selectExpr(*keys, "true AS held")
    change_rows = filter_valid_changes(changes).select(
        *keys, "changed_at", "change_id", "change_type"
    )
    snapshot_rows = snapshots_for_runs(snapshots, latest).selectExpr(
        *keys, "true AS listed"
    )
    combined = stored_rows.unionByName(
        change_rows, allowMissingColumns=True
    ).unionByName(snapshot_rows, allowMissingColumns=True)
    last_change = "max(struct(changed_at, change_id, change_type)).change_type"
    pairs = (
        lookup(combined.filter("user_id IS NOT NULL"), latest, "repo")
        .filter("changed_at IS NULL OR changed_at <= started_at")
        .groupBy(*keys)
        .agg(
            expr(f"coalesce({last_change} = 'starred', count(held) > 0) AS expected"),
            expr("count(listed) > 0 AS listed"),
        )
    )
    counts = pairs.groupBy("repo").agg(
        expr("count_if(expected) AS expected_users"),
        expr("count_if(listed) AS listed_users"),
        expr("count_if(listed AND NOT expected) AS missed_stars"),
        expr("count_if(expected AND NOT listed) AS missed_removals"),
    )
    return latest.select("repo", "run_id").join(counts, "repo", "left").fillna(0)


def check_freshness(
    sources: DataFrame, stars: DataFrame, stale_hours: float = 24
) -> DataFrame:
    """Report each repo's lag behind the latest extraction and its status: 'untracked', 'empty', 'stale' or 'fresh'."""
    max_extracted_at = stars.agg(F.max("extracted_at")).scalar()
    status_expr = f"""CASE
        WHEN tracked IS NULL THEN 'untracked'
        WHEN row_count IS NULL THEN 'empty'
        WHEN hours_behind > {stale_hours} THEN 'stale'
        ELSE 'fresh'
    END AS freshness"""
    return (
        repo_sizes(stars)
        .withColumn(
            "hours_behind",
            elapsed_micros("last_extracted_at", max_extracted_at) / MICROS_PER_HOUR,
        )
        .join(sources.selectExpr("repo", "true AS tracked"), "repo", "full")
        .selectExpr(
            "repo",
            "coalesce(row_count, 0) AS row_count",
            "last_extracted_at",
            "hours_behind",
            status_expr,
        )
    )


def compute_total_breakdown(
    stars: DataFrame, through: date, start: date = CALENDAR_START
) -> DataFrame:
    """Break down each repo's total by date range, and separately into distinct users, duplicates and anonymous rows."""
    day = col("day")
    date_filters = {
        "in_series": day.between(start, through),
        "before_calendar": day < start,
        "after_calendar": day > through,
        "untimed": day.isNull(),
    }
    per_user = (
        stars.withColumn("day", utc_day("starred_at"))
        .groupBy("repo", "user_id")
        .agg(
            count("*").alias("stars"),
            *(
                count_if(predicate).alias(name)
                for name, predicate in date_filters.items()
            ),
        )
    )
    return per_user.groupBy("repo").agg(
        expr("sum(stars) AS total_stars"),
        *(F.sum(name).alias(name) for name in date_filters),
        expr("count(user_id) AS distinct_users"),
        expr("sum(IF(user_id IS NULL, 0, stars - 1)) AS repeat_rows"),
        expr("sum(IF(user_id IS NULL, stars, 0)) AS anonymous_rows"),
    )
