"""Test the published tables and dashboard against hand-calculated results for twelve star records."""

from datetime import date

import pytest
from pyspark.sql.functions import col, expr, lit

from starloom.analytics.dashboard import build_drilldown, build_gap_histogram
from starloom.functions.labels import format_count, format_decimal, format_updated_at
from starloom.models.activity import activity_per_user
from starloom.models.calendar import calendar
from starloom.models.catalog import sort_for_serving
from starloom.models.series import daily_series
from starloom.plans.building import CurrentTables, build_tables
from starloom.plans.panels import publish_panels
from starloom.sources.warehouse import Warehouse
from tests.builders import utc_timestamp, make_input_df, collect_sorted_rows, make_star

STARS = [
    make_star(
        user_id,
        repo,
        utc_timestamp(starred_at),
        user_login=login,
        extracted_at=utc_timestamp("2024-01-09 12:00"),
    )
    for login, user_id, repo, starred_at in [
        ("ann", 1, "o/a", "2024-01-05 10:00:00"),
        ("ann", 1, "o/b", "2024-01-05 22:00:00"),
        ("ann", 1, "o/c", "2024-01-07 10:00:00"),
        ("ann", 1, "o/d", "2024-01-08 10:00:00"),
        ("ann", 1, "o/e", "2024-01-09 10:00:00"),
        ("bob", 2, "o/a", "2024-01-05 23:59:59"),
        ("bob", 2, "o/b", "2024-01-07 05:59:59"),
        ("cyd", 3, "o/a", "2024-01-08 00:00:00"),
        ("dee", 4, "o/a", "2024-01-08 12:00:00"),
        ("dee", 4, "o/c", "2024-01-08 12:00:00"),
        ("eve", 5, "o/b", "2022-01-06 00:00:00"),
        ("eve", 5, "o/c", "2024-01-06 00:00:00"),
    ]
]


@pytest.fixture(scope="module")
def published(spark) -> Warehouse:
    warehouse = Warehouse(spark)
    build_tables(warehouse, make_input_df(spark, "raw_stars", STARS), date(2024, 1, 9))
    return warehouse


@pytest.fixture(scope="module")
def panels(published):
    tables = CurrentTables(published, published.read("star_facts"), date(2024, 1, 9))
    return publish_panels(tables, published.section("dashboard"))


def collect_in_serving_order(
    published: Warehouse, table_name: str, *columns: str
) -> list[tuple]:
    return [
        tuple(row)
        for row in sort_for_serving(table_name, published.read(table_name))
        .select(*columns or "*")
        .collect()
    ]


def test_totals_and_overlap_are_served_in_order(published):
    assert collect_in_serving_order(published, "stars_per_repo") == [
        ("o/a", 4),
        ("o/b", 3),
        ("o/c", 3),
        ("o/d", 1),
        ("o/e", 1),
    ]
    assert collect_in_serving_order(published, "audience_overlap") == [
        (1, 1),
        (2, 3),
        (5, 1),
    ]


def test_served_activity_is_sorted_by_repo_count_then_first_star(published):
    assert collect_in_serving_order(
        published,
        "user_activity",
        "user_login",
        "repos_starred",
        "avg_days_between_stars",
    ) == [
        ("ann", "o/a, o/b, o/c, o/d, o/e", 1.0),
        ("eve", "o/b, o/c", 730.0),
        ("bob", "o/a, o/b", 1.25),
        ("dee", "o/a, o/c", 0.0),
        ("cyd", "o/a", None),
    ]


def test_series_fills_missing_dates_and_excludes_stars_before_start(published):
    series_df = daily_series(
        published.read("star_facts"), through=date(2024, 1, 9), start=date(2024, 1, 5)
    )
    cumulative_stars = expr(
        "sort_array(collect_list(struct(starred_date, cumulative_stars))).cumulative_stars"
    )
    assert dict(
        collect_sorted_rows(series_df.groupBy("repo").agg(cumulative_stars))
    ) == {
        "o/a": [2, 2, 2, 4, 4],
        "o/b": [1, 1, 2, 2, 2],
        "o/c": [1, 2, 3, 3],
        "o/d": [1, 1],
        "o/e": [1],
    }


def test_series_supports_custom_time_zone(spark):
    stars_df = make_input_df(
        spark, "raw_stars", [make_star(1, "o/a", utc_timestamp("2024-01-08 00:00"))]
    )
    series_df = daily_series(
        stars_df, through=date(2024, 1, 8), zone="America/New_York"
    )
    assert collect_sorted_rows(series_df, "starred_date", "stars_on_day") == [
        (date(2024, 1, 7), 1),
        (date(2024, 1, 8), 0),
    ]


def test_headline(panels):
    assert collect_sorted_rows(panels["headline"]) == [
        (
            utc_timestamp("2024-01-09 12:00"),
            5,
            4,
            1,
            1.125,
            2,
            "January 09, 2024 07:00 ET",
            "5",
            "1",
        )
    ]


def test_user_panels(panels):
    assert collect_sorted_rows(panels["gap_histogram"], "bin", "user_count") == [(0, 3)]
    assert collect_sorted_rows(panels["login_choices"]) == [
        (1, "ann"),
        (2, "bob"),
        (3, "dee"),
        (4, "eve"),
    ]
    assert collect_sorted_rows(
        panels["drilldown"], "position", "repo", "gap_label"
    ) == [(n, f"o/{name}", "1.0") for n, name in enumerate("abcde", 1)]
    assert collect_sorted_rows(
        panels["leaderboard"], "position", "user_login", "avg_days_between_stars"
    ) == [
        (1, "ann", 1.0),
        (2, "eve", 730.0),
        (3, "bob", 1.2),
        (4, "dee", 0.0),
    ]


def test_drilldown_matches_login_exactly_and_formats_zero_gap_as_na(published):
    tables = published.read("star_facts"), published.read("user_activity")
    assert collect_sorted_rows(
        build_drilldown(*tables, "dee"), "repo", "gap_label"
    ) == [("o/a", "N/A"), ("o/c", "N/A")]
    assert build_drilldown(*tables, "Dee").isEmpty()


def test_gap_spanning_login_change_is_attributed_to_new_login(spark):
    stars = [
        make_star(9, "o/a", utc_timestamp("2024-01-01"), user_login="old"),
        *[make_star(9, "o/b", utc_timestamp("2024-01-04"), user_login="new")] * 2,
    ]
    activity_df = activity_per_user(make_input_df(spark, "raw_stars", stars))
    assert collect_sorted_rows(
        activity_df, "user_login", "repos_starred_count", "avg_days_between_stars"
    ) == [("new", 1, 1.5), ("old", 1, None)]


def test_gap_histogram_bins_include_lower_bound(spark):
    stars = [
        make_star(bin_index, "o/a", utc_timestamp("2020-01-01"))
        for bin_index in range(61)
    ]
    stars += [
        make_star(bin_index, "o/b", utc_timestamp("2020-01-01", hours=292 * bin_index))
        for bin_index in range(61)
    ]
    histogram_df = build_gap_histogram(
        activity_per_user(make_input_df(spark, "raw_stars", stars))
    )
    assert collect_sorted_rows(histogram_df, "bin", "user_count") == [
        (bin_index, 1) for bin_index in range(60)
    ]


def test_calendar_at_week_and_half_year_boundaries(spark):
    expected = [
        (date(2016, 1, 3), 2016, 53, 0, "Sunday", date(2016, 1, 1), True),
        (date(2024, 6, 30), 2024, 26, 0, "Sunday", date(2024, 1, 1), True),
        (date(2024, 7, 1), 2024, 27, 1, "Monday", date(2024, 7, 1), False),
        (date(2024, 12, 30), 2024, 1, 1, "Monday", date(2024, 7, 1), False),
    ]
    calendar_df = calendar(spark, date(2024, 12, 30)).filter(
        col("date_day").isin([row[0] for row in expected])
    )
    columns = [
        "date_day",
        "year",
        "week_of_year",
        "day_of_week",
        "day_name",
        "date_half",
        "is_weekend",
    ]
    assert collect_sorted_rows(calendar_df, *columns) == expected
    assert calendar(spark, date(2012, 12, 31)).isEmpty()


def test_label_formatting(spark):
    labels = [
        format_count(lit(1_234_567)),
        *(
            format_decimal(lit(value), decimals)
            for value, decimals in [(2.5, 0), (1_233.5, 0), (0.25, 1), (1e7, 1)]
        ),
        format_updated_at(lit(None).cast("timestamp")),
    ]
    assert list(spark.range(1).select(*labels).first()) == [
        "1,234,567",
        "2",
        "1234",
        "0.2",
        "10000000.0",
        "unknown",
    ]
