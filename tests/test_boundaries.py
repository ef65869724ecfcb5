"""Boundary tests for growth, monitoring and behaviour analytics, with hand-computed expected results."""

from datetime import date

import pytest

from starloom.analytics import behaviour, growth, lockstep, monitoring
from starloom.models.activity import star_gaps
from tests.builders import (
    utc_timestamp,
    make_change_event,
    make_input_df,
    make_api_response,
    collect_sorted_rows,
    make_extract_run,
    source,
    make_star,
)


@pytest.fixture
def stars(spark):
    """Return a factory that combines batches of rows into one ``raw_stars`` DataFrame."""
    return lambda *batches: make_input_df(
        spark, "raw_stars", [row for batch in batches for row in batch]
    )


def make_stars(count: int, repo: str, timestamp: str, **offset: float) -> list[dict]:
    return [
        make_star(user_id, repo, utc_timestamp(timestamp, **offset))
        for user_id in range(count)
    ]


def test_spike_requires_at_least_five_times_the_28_day_mean(stars):
    stars_df = stars(
        *(
            make_stars(5, repo, "2024-03-01")
            for repo in ("exact", "short", "forgotten")
        ),
        make_stars(28, "exact", "2024-03-01", days=-28),
        make_stars(29, "short", "2024-03-01", days=-28),
        make_stars(29, "forgotten", "2024-03-01", days=-29),
        make_stars(4, "too few", "2024-03-01"),
    )
    spikes_df = growth.detect_spikes(stars_df).filter(
        "starred_date = DATE '2024-03-01'"
    )
    assert collect_sorted_rows(spikes_df, "repo", "baseline", "ratio") == [
        ("exact", 1.0, 5.0),
        ("forgotten", 0.0, None),
    ]


def test_local_hours_across_both_dst_transitions(stars):
    timestamps = [
        "2024-03-10 04:59:59",
        "2024-03-10 06:59:59",
        "2024-03-10 07:00",
        "2024-11-03 05:30",
        "2024-11-03 06:30",
    ]
    profile_df = growth.count_by_weekday_hour(
        stars(make_star(1, "o/a", utc_timestamp(ts)) for ts in timestamps),
        "America/New_York",
    )
    assert collect_sorted_rows(profile_df, "day_of_week", "hour_of_day", "share") == [
        (0, 1, 0.6),
        (0, 3, 0.2),
        (6, 23, 0.2),
    ]


def test_tied_repos_share_rank_and_next_rank_is_skipped(stars):
    stars_df = stars(
        make_stars(2, "a", "2024-01-01"),
        make_stars(2, "b", "2024-01-31 23:59:59"),
        make_stars(1, "c", "2024-01-15"),
    )
    ranks_df = growth.compute_month_end_ranks(
        stars_df.union(stars(make_stars(2, "c", "2024-02-01"))), date(2024, 2, 29)
    )
    assert collect_sorted_rows(
        ranks_df.selectExpr("month(date_month)", "repo", "repo_rank", "places_gained")
    ) == [
        (1, "a", 1, None),
        (1, "b", 1, None),
        (1, "c", 3, None),
        (2, "a", 2, -1),
        (2, "b", 2, -1),
        (2, "c", 1, 2),
    ]


def test_weekly_ranking_uses_seven_day_window_and_breaks_ties_by_name(stars):
    stars_df = stars(
        make_stars(2, "a", "2024-01-01"),
        make_stars(2, "b", "2024-01-07"),
        make_stars(1, "a", "2024-01-14"),
    )
    top_repos_df = growth.rank_weekly_top_repos(stars_df, date(2024, 1, 14), size=1)
    assert collect_sorted_rows(
        top_repos_df.selectExpr(
            "day(date_day)", "repo", "week_stars", "previous_week_stars"
        )
    ) == [
        *((day, "a", 2, 0) for day in range(1, 8)),
        *((day, "b", 2, 0) for day in range(8, 14)),
        (14, "a", 1, 2),
    ]


def test_growth_compares_only_adjacent_periods(stars):
    stars_df = stars(
        make_stars(2, "a", "2024-06-30 23:59:59"),
        make_stars(3, "a", "2024-07-01"),
        make_stars(1, "a", "2024-09-30"),
    )
    assert collect_sorted_rows(
        growth.compute_period_totals(stars_df).selectExpr(
            "grain", "month(period_start)", "stars", "growth"
        )
    ) == [
        ("half", 1, 2, None),
        ("half", 7, 4, 1.0),
        ("month", 6, 2, None),
        ("month", 7, 3, 0.5),
        ("month", 9, 1, None),
        ("quarter", 4, 2, None),
        ("quarter", 7, 4, 1.0),
        ("year", 1, 6, None),
    ]


def test_milestones_break_timestamp_ties_by_user_id(stars):
    stars_df = stars(
        [make_star(50, "a", utc_timestamp("2024-01-01"))],
        make_stars(98, "a", "2024-01-02 12:00"),
    )
    assert collect_sorted_rows(
        growth.find_milestones(stars_df), "milestone", "user_id", "days_from_first"
    ) == [(1, 50, 0.0), (10, 8, 1.5)]


def test_longest_streak_spans_leap_day_and_breaks_ties_by_earliest_start(stars):
    days = ["02-28", "02-29", "03-01", "03-03", "03-04", "03-05", "03-10"]
    assert collect_sorted_rows(
        growth.find_longest_streaks(
            stars(make_star(1, "a", utc_timestamp(f"2024-{day}")) for day in days)
        )
    ) == [("a", 7, 3, date(2024, 2, 28), 4)]


def test_launch_weeks_span_seven_full_days(stars):
    stars_df = stars(
        make_stars(1, "a", "2024-01-01"),
        make_stars(4, "a", "2024-01-07"),
        make_stars(2, "a", "2024-01-08"),
    )
    quartiles_df = growth.compute_launch_quartiles(
        stars_df.union(stars(make_stars(1, "b", "2024-01-02"))), date(2024, 1, 14)
    )
    assert collect_sorted_rows(quartiles_df) == [
        (2024, 1, 2, 2.0, 3.0, 4.0),
        (2024, 2, 1, 7.0, 7.0, 7.0),
    ]


def test_lockstep_includes_exactly_300_seconds_and_rings_are_transitive(stars):
    delays = {1: 0, 2: 300, 3: 600, 4: 900.000001}
    stars_df = stars(
        make_star(user_id, repo, utc_timestamp("2024-01-01", seconds=delay))
        for user_id, delay in delays.items()
        for repo in "abc"
    )
    assert collect_sorted_rows(
        lockstep.lockstep_pairs(stars_df), "user_a", "user_b"
    ) == [(1, 2), (2, 3)]
    members_df = lockstep.rings(stars_df)
    assert collect_sorted_rows(members_df) == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]
    assert collect_sorted_rows(
        lockstep.find_ring_targets(stars_df, members_df), "repo", "share_of_repo"
    ) == [(repo, 0.75) for repo in "abc"]


def test_session_allows_gap_of_exactly_24_hours(stars):
    offsets = {"b": 0, "a": 86_400, "c": 172_801}
    stars_df = stars(
        make_star(1, repo, utc_timestamp("2024-03-09 12:00", seconds=offset))
        for repo, offset in offsets.items()
    )
    assert collect_sorted_rows(
        behaviour.find_multi_repo_sessions(stars_df), "stars", "repos"
    ) == [(2, ["b", "a"])]


def test_transitions_and_origins_break_ties_by_repo(stars):
    stars_df = stars(
        [
            make_star(1, "b"),
            make_star(1, "a"),
            make_star(2, "a"),
            make_star(2, "b", utc_timestamp("2024-01-04")),
        ],
        [
            make_star(3, "a"),
            make_star(3, "c", utc_timestamp("2024-01-02")),
            make_star(4, "a"),
            make_star(4, "a", utc_timestamp("2024-05-01")),
        ],
    )
    assert collect_sorted_rows(behaviour.summarize_transitions(stars_df)) == [
        ("a", "b", 2, 2 / 3, 1.5),
        ("a", "c", 1, 1 / 3, 1.0),
    ]
    origins = collect_sorted_rows(behaviour.compute_audience_origins(stars_df))
    assert origins == [
        ("a", 4, 1, 3, 0, 0.75),
        ("b", 2, 0, 0, 2, 1),
        ("c", 1, 0, 0, 1, 1),
    ]


def test_month_boundary_is_midnight_utc(stars):
    last_second = utc_timestamp("2023-12-31 23:59:59")
    stars_df = stars(
        [
            make_star(1, "a", last_second),
            make_star(1, "b"),
            make_star(2, "a", last_second),
            make_star(2, "b", utc_timestamp("2024-02-01")),
        ]
    )
    assert collect_sorted_rows(
        behaviour.compute_monthly_retention(stars_df), "months_since", "retention"
    ) == [(0, 1), (1, 0.5), (2, 0.5)]
    assert collect_sorted_rows(
        behaviour.compute_growth_accounting(stars_df, date(2024, 2, 1))
    ) == [
        (date(2023, 12, 1), 2, 2, 0, 0, 0),
        (date(2024, 1, 1), 1, 0, 1, 0, 1),
        (date(2024, 2, 1), 1, 0, 0, 1, 1),
    ]


def test_survival_curve_uses_whole_days_and_includes_censored_stars(spark):
    star_events = [
        make_change_event("starred", user_id, "a", utc_timestamp("2025-07-01"))
        for user_id in (1, 2, 3, 4)
    ]
    unstar_events = [
        make_change_event(
            "unstarred", user_id, "a", utc_timestamp("2025-07-02", seconds=user_id - 2)
        )
        for user_id in (1, 2)
    ]
    curve = collect_sorted_rows(
        behaviour.estimate_survival_curve(
            make_input_df(
                spark, "star_changes", star_events + unstar_events + unstar_events
            )
        )
    )
    assert curve == [(0, 4, 1, 0.75), (1, 3, 1, pytest.approx(0.5))]


def test_previous_timestamp_orders_nulls_last(stars):
    first_ts = utc_timestamp("2024-01-01")
    second_ts = utc_timestamp("2024-01-03")
    stars_df = stars(
        [make_star(1, "a", None)] * 2,
        [make_star(1, "b", second_ts)] * 2,
        [make_star(1, "c", first_ts)],
    )
    assert collect_sorted_rows(star_gaps(stars_df), "repo", "prev_starred_at") == [
        ("a", second_ts),
        ("a", None),
        ("b", first_ts),
        ("b", second_ts),
        ("c", None),
    ]


def test_source_is_stale_only_when_lag_exceeds_24_hours(spark, stars):
    lag_seconds = {"untracked": 0, "fresh": 86_400, "stale": 86_401}
    stars_df = stars(
        make_star(1, repo, extracted_at=utc_timestamp("2025-07-01", seconds=-lag))
        for repo, lag in lag_seconds.items()
    )
    sources_df = make_input_df(
        spark, "tracked_repos", [source("fresh"), source("stale"), source("empty")]
    )
    statuses = collect_sorted_rows(
        monitoring.check_freshness(sources_df, stars_df), "repo", "freshness"
    )
    assert statuses == [
        (name, name) for name in ("empty", "fresh", "stale", "untracked")
    ]


def test_total_breakdown_splits_at_calendar_start_and_end(stars):
    timestamps = [
        utc_timestamp("2012-12-31 23:59:59"),
        utc_timestamp("2013-01-01"),
        utc_timestamp("2024-01-09 23:59:59"),
        utc_timestamp("2024-01-10"),
        None,
    ]
    stars_df = stars(
        make_star(user_id, "a", ts)
        for user_id, ts in zip((1, 1, 2, None, None), timestamps)
    )
    assert collect_sorted_rows(
        monitoring.compute_total_breakdown(stars_df, date(2024, 1, 9))
    ) == [("a", 5, 2, 1, 1, 1, 2, 1, 2)]


def test_page_coverage_handles_page_cap_and_missing_page(spark):
    sources_df = make_input_df(
        spark, "tracked_repos", [source(name) for name in ("at", "holed", "over")]
    )
    responses = [
        make_api_response("at", 1, last_page=400),
        make_api_response("over", 1, last_page=401),
        make_api_response("over", 401),
    ]
    responses += [
        make_api_response("holed", 1, last_page=3),
        make_api_response("holed", 2, status=502),
        make_api_response("holed", 3),
        make_api_response("holed", 4),
    ]
    assert collect_sorted_rows(
        monitoring.compute_page_coverage(
            sources_df, make_input_df(spark, "api_responses", responses)
        )
    ) == [
        ("at", 400, False, 1, 2, 0),
        ("holed", 3, False, 2, 2, 1),
        ("over", 401, True, 1, 2, 1),
    ]


def test_budget_usage_groups_by_hour_and_estimate_rounds_up_to_full_pages(spark, stars):
    sources_df = make_input_df(
        spark, "tracked_repos", [source("a", "own"), source("b"), source("c")]
    )
    rate_limited = make_api_response(
        "a", 1, status=429, fetched_at=utc_timestamp("2025-07-05 00:59:59")
    )
    responses = [
        rate_limited,
        rate_limited,
        make_api_response(
            "a", 1, status=502, fetched_at=utc_timestamp("2025-07-05 01:00")
        ),
    ]
    assert collect_sorted_rows(
        monitoring.compute_budget_usage(
            sources_df,
            make_input_df(spark, "api_responses", responses),
            hourly_budget=4,
        )
    ) == [
        ("own", utc_timestamp("2025-07-05 00:00"), 1, 1, 0, 1, 0.25),
        ("own", utc_timestamp("2025-07-05 01:00"), 1, 0, 1, 1, 0.25),
    ]
    stars_df = stars(
        make_stars(100, "a", "2024-01-01"), make_stars(101, "b", "2024-01-01")
    )
    budget_df = monitoring.estimate_refresh_budget(
        sources_df, stars_df, hourly_budget=4
    )
    assert collect_sorted_rows(budget_df) == [
        ("own", 1, 0, 1, 0.25),
        (None, 2, 0, 3, 0.75),
    ]


def test_field_profile_counts_each_json_type_separately(spark):
    page = make_api_response(
        "a", 1, body='[{"user": {"id": 1}}, {"user": {"id": "1"}}, {"user": null}]'
    )
    profile_df = monitoring.profile_fields(
        make_input_df(spark, "api_responses", [page, page])
    )
    assert collect_sorted_rows(profile_df, "field", "json_type", "items") == [
        ("user", "null", 1),
        ("user", "object", 2),
        ("user.id", "number", 1),
        ("user.id", "string", 1),
    ]


def test_feed_drift_includes_changes_up_to_run_start(spark, stars):
    started_at = utc_timestamp("2025-07-02")
    changes = [
        make_change_event("starred", 3, "a", started_at),
        make_change_event("starred", 4, "a", utc_timestamp("2025-07-02", seconds=1)),
    ]
    drift_df = monitoring.detect_feed_drift(
        stars([make_star(1, "a"), make_star(2, "a")]),
        make_input_df(spark, "star_changes", changes),
        make_input_df(spark, "extract_runs", [make_extract_run(1, "a", started_at)]),
        make_input_df(
            spark,
            "star_snapshots",
            [make_star(user_id, "a", run_id=1) for user_id in (1, 3, 4)],
        ),
    )
    assert collect_sorted_rows(drift_df) == [("a", 1, 3, 3, 1, 1)]
