"""Streaming jobs. Each resumes from its checkpoint in the warehouse and returns its output table.

By default, a job processes all available files and stops. With a trigger ``interval`` such as '1 minute', it
keeps running.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.inputs import read_input, stream_input
from starloom.sources.warehouse import Warehouse
from starloom.streaming import pages, quality, repos, users
from starloom.streaming.runner import Streams


def stream_decode_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Parse incoming API responses into star rows, processing each response exactly once."""
    runner = Streams(Warehouse(spark, output_dir), interval)
    pages.decode_responses(runner, stream_input(spark, data_dir, "api_responses"))
    return runner.wait().read(pages.STREAMED_STARS)


def stream_daily_star_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each repo's daily gained, lost and net star counts, excluding events past the lateness threshold."""
    runner = Streams(Warehouse(spark, output_dir), interval)
    repos.count_daily_changes(runner, stream_input(spark, data_dir, "star_changes"))
    return runner.wait().read(repos.DAILY_STAR_COUNTS)


def stream_live_repo_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each repo's audience size from star and unstar events between nightly loads."""
    runner = Streams(Warehouse(spark, output_dir), interval)
    changes_df = stream_input(spark, data_dir, "star_changes")
    repos.track_audiences(runner, read_input(spark, data_dir, "raw_stars"), changes_df)
    return runner.wait().read(repos.LIVE_REPO_TOTALS)


def stream_star_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Alert when a repo is starred by many users within an hour."""
    runner = Streams(Warehouse(spark, output_dir), interval)
    repos.alert_on_bursts(runner, stream_input(spark, data_dir, "star_changes"))
    return runner.wait().read(repos.STAR_BURSTS)


def stream_user_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each user's activity summary as raw star rows arrive."""
    runner = Streams(Warehouse(spark, output_dir), interval)
    users.summarize_users(runner, stream_input(spark, data_dir, "raw_stars"))
    return runner.wait().read(users.LIVE_USER_ACTIVITY)


def stream_binge_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Detect sessions in which a user stars multiple repos, merging sessions when a late event bridges the gap."""
    runner = Streams(Warehouse(spark, output_dir), interval)
    users.detect_binges(runner, stream_input(spark, data_dir, "star_changes"))
    return runner.wait().read(users.LIVE_BINGES)


def stream_quick_unstars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Match incoming star events with unstar events that follow within 24 hours."""
    runner = Streams(Warehouse(spark, output_dir), interval)
    users.match_quick_unstars(runner, stream_input(spark, data_dir, "star_changes"))
    return runner.wait().read(users.QUICK_UNSTARS)


def stream_quality_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Run not-null and uniqueness checks continuously on the change feed, and count late-arriving events."""
    runner = Streams(Warehouse(spark, output_dir), interval)
    quality.check_feed(runner, stream_input(spark, data_dir, "star_changes"))
    return runner.wait().read(quality.FEED_CHECK_REPORT)
