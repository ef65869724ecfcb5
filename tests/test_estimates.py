"""Tests that compare approximate aggregations with exact results."""

import math
from datetime import date

import pytest

from starloom.analytics import sketches
from starloom.jobs import estimates, estimates_sql, pinned
from tests.builders import collect_sorted_rows
from tests.comparison import run_sql


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close(
    estimates_df, data_dir: str, exact_sql: str, num_key_columns: int
) -> None:
    """Assert that leading key columns match and the rest are within max(5%, 2). An exact 0 must be estimated as 0."""

    def index_by_key(rows):
        return {tuple(row[:num_key_columns]): row[num_key_columns:] for row in rows}

    actual = index_by_key(collect_sorted_rows(estimates_df))
    expected = index_by_key(
        list(row.values()) for row in run_sql(data_dir, exact_sql).to_pylist()
    )
    assert actual.keys() == expected.keys()
    for key, exact_values in expected.items():
        for estimate, exact in zip(actual[key], exact_values, strict=True):
            assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0), key


def test_distinct_users(spark, data_dir):
    assert_close(
        estimates.approx_distinct_users(spark, data_dir),
        data_dir,
        estimates_sql.EXACT_DISTINCT_USERS,
        3,
    )


def test_rolling_users(spark, data_dir):
    assert_close(
        pinned.approx_rolling_active_users(spark, data_dir),
        data_dir,
        estimates_sql.EXACT_ROLLING_USERS,
        1,
    )


def test_shared_audience(spark, data_dir):
    assert_close(
        estimates.approx_shared_audience(spark, data_dir),
        data_dir,
        estimates_sql.EXACT_SHARED_AUDIENCE,
        2,
    )


def test_gap_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    gaps = run_sql(data_dir, estimates_sql.SORTED_COHORT_GAPS)["gap_days"].to_pylist()
    rows = collect_sorted_rows(estimates.approx_gap_percentiles(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (percentile, len(gaps)) for percentile in range(1, 100)
    ]
    for percentile, num_gaps, gap in rows:
        min_rank = math.floor((percentile - 0.5) / 100 * num_gaps)
        max_rank = math.ceil((percentile + 0.5) / 100 * num_gaps)
        assert gaps[max(min_rank, 1) - 1] <= gap <= gaps[max_rank - 1]


def test_sketches_stay_small_and_accurate_for_large_audiences(spark):
    # Two repos with 300,000 users each and an overlap of 100,000.
    stars_df = spark.range(600_000).selectExpr(
        "IF(id < 300000, id, id - 100000) AS user_id",
        "IF(id < 300000, 'o/a', 'o/b') AS repo",
        "timestamp_seconds(1704067200 + id * 50) AS starred_at",
    )
    yearly_sketches_df = sketches.build_yearly_user_sketches(stars_df)
    audience_sketches_df = sketches.build_audience_sketches(stars_df)
    assert all(
        len(sketch) < 300_000
        for df in (yearly_sketches_df, audience_sketches_df)
        for (sketch,) in collect_sorted_rows(df, "sketch")
    )

    overall = (
        sketches.estimate_distinct_users(yearly_sketches_df)
        .filter("repo IS NULL AND star_year IS NULL")
        .first()
    )
    year_end = sketches.estimate_rolling_users(
        stars_df, through=date(2024, 12, 30), start=date(2024, 12, 30)
    ).first()
    pair = sketches.estimate_shared_audience(audience_sketches_df).first()
    assert [
        overall.approx_users,
        year_end.users_365d,
        pair.approx_either,
        pair.approx_shared,
    ] == pytest.approx([500_000, 500_000, 500_000, 100_000], rel=0.05)
