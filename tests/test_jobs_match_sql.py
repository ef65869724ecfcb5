"""Compare every job expressible in SQL with its reference query, on both sample and edge-case data."""

import pytest

from starloom.jobs import (
    audiences,
    audiences_sql,
    behaviour,
    behaviour_sql,
    dashboard,
    dashboard_sql,
    estimates,
    estimates_sql,
    growth,
    growth_sql,
    incremental,
    incremental_sql,
    ingestion,
    ingestion_sql,
    monitoring,
    monitoring_sql,
    pinned,
    publishing,
    publishing_sql,
    streams,
    streams_sql,
    tracing,
    tracing_sql,
)
from tests.comparison import assert_matches_sql

REFERENCE_QUERIES = {
    publishing.stars_per_repo: publishing_sql.REPO_TOTALS,
    publishing.star_facts: publishing_sql.STAR_FACTS,
    publishing.date_series: publishing_sql.CALENDAR,
    pinned.stars_over_time: publishing_sql.DAILY_SERIES,
    publishing.audience_overlap: publishing_sql.USERS_BY_REPO_COUNT,
    publishing.user_activity: publishing_sql.USER_ACTIVITY,
    pinned.build_models: publishing_sql.CONTROL_TOTALS,
    pinned.check_models: publishing_sql.CHECK_REPORT,
    pinned.build_and_check_models: publishing_sql.MODEL_STATUSES,
    pinned.daily_refresh: publishing_sql.REFRESH_TASKS,
    publishing.deduplicate_stars: publishing_sql.LATEST_STAR_ROWS,
    publishing.login_history: publishing_sql.LOGIN_VERSIONS,
    ingestion.fetch_paged_listing: ingestion_sql.PAGE_OUTCOMES,
    ingestion.fetch_load_with_retry: ingestion_sql.LOAD_ATTEMPTS,
    pinned.refresh_repo_on_demand: publishing_sql.REFRESHED_REPO_SERIES,
    ingestion.extract_load_all_repos: ingestion_sql.STARS_AFTER_LOADING_ALL,
    pinned.extract_load_one_repo: ingestion_sql.SIZES_AFTER_LOADING_ONE,
    ingestion.raw_full_refresh: ingestion_sql.STARS_AFTER_FULL_REFRESH,
    pinned.resume_stopped_refresh: ingestion_sql.OUTCOMES_AFTER_RESUMING,
    ingestion.quarantine_bad_items: ingestion_sql.REJECTED_ITEMS,
    pinned.dashboard_report: dashboard_sql.HEADLINE_METRICS,
    dashboard.gap_histogram: dashboard_sql.GAP_HISTOGRAM,
    dashboard.top_users_leaderboard: dashboard_sql.LEADERBOARD,
    dashboard.multi_repo_logins: dashboard_sql.LOGIN_CHOICES,
    dashboard.user_drilldown: dashboard_sql.DEFAULT_DRILLDOWN,
    dashboard.user_drilldown_all: dashboard_sql.ALL_DRILLDOWNS,
    tracing.extracted_stars: tracing_sql.EXTRACTED_STARS,
    tracing.daily_star_totals: tracing_sql.DAILY_STAR_TOTALS,
    tracing.first_star_dates: tracing_sql.FIRST_STAR_DATES,
    tracing.user_repo_counts: tracing_sql.USER_REPO_COUNTS,
    tracing.previous_star_times: tracing_sql.STAR_GAPS,
    tracing.gap_cohort_users: tracing_sql.GAP_COHORT,
    monitoring.listing_completeness: monitoring_sql.PAGE_COVERAGE,
    monitoring.token_hourly_usage: monitoring_sql.BUDGET_USAGE,
    monitoring.source_freshness: monitoring_sql.FRESHNESS,
    pinned.reconcile_published_totals: monitoring_sql.TOTAL_BREAKDOWN,
    monitoring.request_budget_plan: monitoring_sql.REFRESH_BUDGET,
    monitoring.listing_field_profile: monitoring_sql.FIELD_PROFILE,
    monitoring.feed_snapshot_drift: monitoring_sql.FEED_DRIFT,
    incremental.snapshot_diff: incremental_sql.REFRESH_DIFFERENCES,
    incremental.star_history: incremental_sql.STAR_PERIODS,
    incremental.incremental_append_load: incremental_sql.APPENDED_STARS,
    pinned.incremental_stars_over_time: incremental_sql.SERIES_CHANGES,
    incremental.merge_star_changes: incremental_sql.MERGED_STARS,
    incremental.incremental_user_activity: incremental_sql.UPDATED_USER_ACTIVITY,
    growth.stars_by_period: growth_sql.PERIOD_TOTALS,
    growth.local_weekday_profile: growth_sql.WEEKDAY_HOURS,
    pinned.trending_repos: growth_sql.WEEKLY_TOP_REPOS,
    growth.star_spike_days: growth_sql.SPIKES,
    growth.star_milestones: growth_sql.MILESTONES,
    growth.star_streaks: growth_sql.STREAKS,
    pinned.monthly_repo_ranks: growth_sql.MONTH_END_RANKS,
    pinned.launch_curves: growth_sql.LAUNCH_QUARTILES,
    audiences.owner_rollup: audiences_sql.OWNER_TOTALS,
    audiences.repo_pair_overlap: audiences_sql.PAIR_OVERLAP,
    audiences.similar_repos: audiences_sql.MOST_SIMILAR,
    audiences.repo_association_rules: audiences_sql.ASSOCIATION_RULES,
    behaviour.next_repo_transitions: behaviour_sql.TRANSITIONS,
    behaviour.repo_audience_profile: behaviour_sql.AUDIENCE_ORIGINS,
    behaviour.cohort_retention: behaviour_sql.MONTHLY_RETENTION,
    behaviour.binge_sessions: behaviour_sql.MULTI_REPO_SESSIONS,
    behaviour.star_survival: behaviour_sql.SURVIVAL_CURVE,
    behaviour.lockstep_user_pairs: behaviour_sql.LOCKSTEP_PAIRS,
    behaviour.lockstep_rings: behaviour_sql.LOCKSTEP_RINGS,
    behaviour.lockstep_ring_targets: behaviour_sql.RING_TARGETS,
    pinned.user_growth_accounting: behaviour_sql.GROWTH_ACCOUNTING,
    estimates.approx_similar_users: estimates_sql.LOOKALIKE_USERS,
    streams.stream_decode_pages: streams_sql.STREAMED_STARS,
    streams.stream_daily_star_counts: streams_sql.DAILY_STAR_COUNTS,
    streams.stream_live_repo_totals: streams_sql.LIVE_REPO_TOTALS,
    streams.stream_star_bursts: streams_sql.STAR_BURSTS,
    streams.stream_user_activity: streams_sql.LIVE_USER_ACTIVITY,
    streams.stream_binge_sessions: streams_sql.LIVE_BINGES,
    streams.stream_quick_unstars: streams_sql.QUICK_UNSTARS,
    streams.stream_quality_checks: streams_sql.FEED_CHECK_REPORT,
}


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_reference_query(spark, on_both_datasets, job):
    on_both_datasets(
        lambda data_dir: assert_matches_sql(
            job(spark, data_dir), data_dir, REFERENCE_QUERIES[job]
        )
    )
