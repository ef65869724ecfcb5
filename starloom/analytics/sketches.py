"""Approximate aggregates from mergeable, bounded-size sketches, which avoid shuffling every user ID."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    least,
    lit,
    theta_sketch_agg,
    year,
)

from starloom.analytics.dashboard import GAP_COLUMN, filter_gap_cohort
from starloom.functions.dates import utc_day
from starloom.models.calendar import CALENDAR_START, calendar_days
from starloom.models.stars import distinct_user_repo_pairs
from starloom.operators.joins import repartition_by_keys
from starloom.operators.ordering import top_overall

# Sketches keep up to 2 ** bits entries. The standard errors are about 1.1% and 0.8%.
HLL_BITS = 13
THETA_BITS = 14

_HAS_USER_AND_TIMESTAMP = "user_id IS NOT NULL AND starred_at IS NOT NULL"


def build_yearly_user_sketches(stars: DataFrame) -> DataFrame:
    """Return the exact ``stars`` count and a HyperLogLog ``sketch`` of users per repo and UTC year."""
    return (
        stars.filter(_HAS_USER_AND_TIMESTAMP)
        .groupBy("repo", year(utc_day("starred_at")).alias("star_year"))
        .agg(
            count("*").alias("stars"),
            hll_sketch_agg("user_id", HLL_BITS).alias("sketch"),
        )
    )


def estimate_distinct_users(sketches: DataFrame) -> DataFrame:
    """Roll up the sketches into star counts and estimated users per repo and year, per repo, per year and overall."""
    aggregates = [
        expr("coalesce(sum(stars), 0) AS stars"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_users"),
    ]
    estimates = sketches.selectExpr(
        "repo", "star_year", "stars", "hll_sketch_estimate(sketch) AS approx_users"
    )
    for keys in (["repo"], ["star_year"], []):
        estimates = estimates.unionByName(
            sketches.groupBy(*keys).agg(*aggregates), allowMissingColumns=True
        )
    return estimates


def estimate_rolling_users(
    stars: DataFrame,
    through: date,
    widths: tuple[int, ...] = (7, 30, 365),
    start: date = CALENDAR_START,
) -> DataFrame:
    """Estimate distinct users over trailing windows for each day, in columns such as ``users_7d``.

    The calendar is split into blocks of the window width, so any window is a suffix of one block plus a prefix
    of the next. Cumulative unions give all prefixes and suffixes, so each day costs three merges regardless of width.
    """
    lookback_start = start - timedelta(days=max(widths) - 1)
    date_spine = calendar_days(stars.sparkSession, lookback_start, through)
    daily = (
        stars.filter(_HAS_USER_AND_TIMESTAMP)
        .select(utc_day("starred_at").alias("date_day"), "user_id")
        .filter(col("date_day").between(lookback_start, through))
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("date_day")
        .agg(hll_sketch_agg("user_id", HLL_BITS).alias("sketch"))
    )
    blocks = daily.select("*", explode(lit(list(widths))).alias("width")).selectExpr(
        "*", "floor(unix_date(date_day) / width) AS block"
    )
    union_expr = (
        "hll_union_agg(sketch) OVER (PARTITION BY width, block ORDER BY date_day {})"
    )
    windows = (
        repartition_by_keys(blocks, "width", "block")
        .selectExpr(
            "date_day",
            "width",
            f"{union_expr.format('ASC')} AS head",
            f"{union_expr.format('DESC')} AS tail",
        )
        .selectExpr(
            "width",
            "stack(2, date_day, head, date_add(date_day, width - 1), tail) AS (date_day, sketch)",
        )
        .filter(col("date_day").between(start, through))
    )
    return windows.groupBy("date_day").agg(
        *(
            expr(
                f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE width = {width})) AS users_{width}d"
            )
            for width in widths
        )
    )


def estimate_gap_percentiles(activity: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate percentiles 1 to 99 of the cohort's mean gaps, with relative rank error at most 1 / ``accuracy``."""
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in range(1, 100))
    return (
        filter_gap_cohort(activity)
        .selectExpr(
            "count(*) AS cohort_users",
            f"percentile_approx({GAP_COLUMN}, array({quantiles}), {accuracy}) AS gaps",
        )
        .selectExpr("cohort_users", "posexplode(gaps) AS (index, gap_days)")
        .selectExpr("index + 1 AS percentile", "cohort_users", "gap_days")
    )


def build_audience_sketches(stars: DataFrame) -> DataFrame:
    """Return each repo's exact ``users`` count and a theta ``sketch`` of its users, which supports intersection."""
    return (
        distinct_user_repo_pairs(stars)
        .groupBy("repo")
        .agg(
            count("*").alias("users"),
            theta_sketch_agg("user_id", THETA_BITS).alias("sketch"),
        )
    )


def estimate_shared_audience(sketches: DataFrame, top_n: int = 50) -> DataFrame:
    """Estimate audience union and intersection sizes for every pair of the ``top_n`` largest repos."""
    top_repos = top_overall(sketches, [desc("users"), "repo"], top_n)
    other_repos = top_repos.selectExpr(
        "position AS other_position", "repo AS other_repo", "sketch AS other_sketch"
    )
    return (
        top_repos.filter("position > 1")
        .selectExpr(
            "repo", "sketch", "explode(sequence(1, position - 1)) AS other_position"
        )
        .join(broadcast(other_repos), "other_position")
        .selectExpr(
            "least(repo, other_repo) AS repo_a",
            "greatest(repo, other_repo) AS repo_b",
            f"theta_sketch_estimate(theta_union(sketch, other_sketch, {THETA_BITS})) AS approx_either",
            "theta_sketch_estimate(theta_intersection(sketch, other_sketch)) AS approx_shared",
        )
        .withColumn("approx_shared", least("approx_shared", "approx_either"))
    )
