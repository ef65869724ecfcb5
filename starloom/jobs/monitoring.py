"""Jobs that report on the health of the extraction and the raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.analytics import monitoring
from starloom.functions.dates import utc_today
from starloom.sources.fetching import read_responses, read_sources_and_responses
from starloom.sources.inputs import read_input, read_inputs
from starloom.sources.listing import HOURLY_RATE_LIMIT


def listing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify repos whose landed listing has missing pages or is truncated by the pagination limit."""
    return monitoring.compute_page_coverage(
        *read_sources_and_responses(spark, data_dir)
    )


def token_hourly_usage(
    spark: SparkSession, data_dir: str, hourly_budget: int = HOURLY_RATE_LIMIT
) -> DataFrame:
    """Report how much of each API token's hourly request budget the extraction uses."""
    sources_df, responses_df = read_sources_and_responses(spark, data_dir)
    return monitoring.compute_budget_usage(sources_df, responses_df, hourly_budget)


def source_freshness(
    spark: SparkSession, data_dir: str, stale_hours: float = 24
) -> DataFrame:
    """Flag stale, empty or untracked sources, which a single last-updated timestamp would hide."""
    sources_df, stars_df = read_inputs(spark, data_dir, "tracked_repos", "raw_stars")
    return monitoring.check_freshness(sources_df, stars_df, stale_hours)


def reconcile_published_totals(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Reconcile each repo's star total with its cumulative series and its distinct user count."""
    return monitoring.compute_total_breakdown(
        read_input(spark, data_dir, "raw_stars"), run_date or utc_today()
    )


def request_budget_plan(
    spark: SparkSession, data_dir: str, hourly_budget: int = HOURLY_RATE_LIMIT
) -> DataFrame:
    """Estimate how many hours of each API token's request budget a full nightly refresh will need."""
    return monitoring.estimate_refresh_budget(
        *read_inputs(spark, data_dir, "tracked_repos", "raw_stars"), hourly_budget
    )


def listing_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types of landed items to detect API schema drift."""
    return monitoring.profile_fields(read_responses(spark, data_dir))


def feed_snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stars and removals reflected in each repo's latest snapshot but missing from the change feed."""
    input_dfs = read_inputs(
        spark, data_dir, "raw_stars", "star_changes", "extract_runs", "star_snapshots"
    )
    return monitoring.detect_feed_drift(*input_dfs)
