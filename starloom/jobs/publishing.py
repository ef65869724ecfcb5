"""Jobs that build and validate the published tables, individually or together."""

import logging
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starloom.functions.dates import utc_day, utc_today
from starloom.models.calendar import calendar
from starloom.models.catalog import AGGREGATES, sort_for_serving
from starloom.models.identity import build_login_history, get_latest_stars
from starloom.plans.building import (
    SUCCESS,
    ChecksFailedError,
    CurrentTables,
    build_and_check,
    build_tables,
    check_tables,
    finalize_check_report,
    publish_views,
    quarantine_incomplete,
)
from starloom.plans.downloading import DownloadRun, fetch_and_load
from starloom.plans.loading import LOAD_REPORT, extract, get_source
from starloom.plans.refresh import (
    MAX_RETRIES,
    build_after_loads,
    healthy_sources,
    refresh,
)
from starloom.session import run_with_retries, run_concurrently, create_small_df
from starloom.sources.fetching import choose_host, read_sources_and_responses
from starloom.sources.inputs import read_input, read_inputs
from starloom.sources.raw_store import RawStore, UnknownSourceError
from starloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_REFRESHED_SERIES_SCHEMA = "repo string, starred_date date, stars_on_day bigint, cumulative_stars bigint, refreshed boolean"

# Per-table aggregate expressions used to detect content changes between builds.
CONTROL_TOTALS = {
    "star_facts": "count(starred_at)",
    "date_series": "count_if(is_weekend)",
    "stars_per_repo": "sum(total_stars)",
    "stars_over_time": "sum(cumulative_stars)",
    "audience_overlap": "sum(user_count)",
    "user_activity": "sum(repos_starred_count)",
}


def star_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the union of all tracked repos' staged rows as the fact table of star events."""
    return Warehouse(spark, output_dir).publish(
        "star_facts", publish_views(*_read_stars_and_sources(spark, data_dir))
    )


def date_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Publish the date dimension from 2013 through the run date, which defaults to the latest extraction date."""
    if run_date is None:
        run_date = (
            read_input(spark, data_dir, "raw_stars")
            .agg(utc_day(F.max("extracted_at")))
            .first()[0]
        )
    calendar_df = calendar(spark, through=run_date or date.min)
    return (
        Warehouse(spark, output_dir)
        .publish("date_series", calendar_df)
        .orderBy("date_day")
    )


def stars_per_repo(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each repo's total star count and return the totals in descending order."""
    return _publish_aggregate(spark, data_dir, output_dir, "stars_per_repo")


def stars_over_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Publish gap-filled daily and cumulative star counts for each repo, from its first star to the run date."""
    return _publish_aggregate(spark, data_dir, output_dir, "stars_over_time", run_date)


def audience_overlap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish user counts grouped by the number of repos starred."""
    return _publish_aggregate(spark, data_dir, output_dir, "audience_overlap")


def user_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each user's repo count and list, first and last star timestamps, and mean days between stars."""
    return _publish_aggregate(spark, data_dir, output_dir, "user_activity")


def build_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Rebuild the views and all six tables without checks, and return each table's row count and control total."""
    stars_df = publish_views(*_read_stars_and_sources(spark, data_dir))
    tables = build_tables(
        Warehouse(spark, output_dir), stars_df, run_date or utc_today()
    )
    summary_dfs = (
        tables[name].selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"coalesce({total_expr}, 0) AS control_total",
        )
        for name, total_expr in CONTROL_TOTALS.items()
    )
    return reduce(DataFrame.unionByName, summary_dfs)


def check_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    run_date: date | None = None,
) -> DataFrame:
    """Run every declared not-null and uniqueness check and return one row per check.

    Does not write to the warehouse; missing tables are computed on the fly for validation. Check failures are
    logged as errors and also fail the job if ``strict`` is set.
    """
    raw_df, sources_df = _read_stars_and_sources(spark, data_dir)
    tables = CurrentTables(
        Warehouse(spark, output_dir),
        publish_views(raw_df, sources_df),
        run_date or utc_today(),
    )
    return finalize_check_report(check_tables(tables, raw_df, sources_df), strict)


def build_and_check_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Build and immediately validate each model, so that failed checks block downstream tables.

    The 'raw' run uses unfiltered rows. The 'quarantined' run first quarantines rows that would fail staging checks.
    Each run writes to its own warehouse section. Returns every model's status in both runs.
    """
    warehouse = Warehouse(spark, output_dir)
    run_date = run_date or utc_today()
    raw_df, sources_df = _read_stars_and_sources(spark, data_dir)
    raw_section = warehouse.section("raw")
    quarantined_section = warehouse.section("quarantined")
    return _union_runs(
        raw=build_and_check(raw_section, raw_df, sources_df, run_date),
        quarantined=build_and_check(
            quarantined_section,
            quarantine_incomplete(quarantined_section, raw_df, sources_df),
            sources_df,
            run_date,
        ),
    )


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Load every source from landed API responses, build and validate all tables, and return each task's status.

    In the 'all' run, any failing source blocks the build. The 'healthy' run publishes only from sources that
    loaded cleanly. Each run writes to its own warehouse section.
    """
    warehouse = Warehouse(spark, output_dir)
    sources_df, responses_df = read_sources_and_responses(spark, data_dir)
    extraction = run_with_retries(
        lambda: extract(sources_df, responses_df), MAX_RETRIES
    )
    end_date = run_date or utc_today()
    healthy_df = healthy_sources(sources_df, extraction)
    stores = {
        run: RawStore(warehouse.section(run)).start_from(data_dir)
        for run in ("all", "healthy")
    }
    runs = {
        "all": partial(refresh, stores["all"], sources_df, extraction, end_date),
        "healthy": partial(
            refresh, stores["healthy"], healthy_df, extraction.of(healthy_df), end_date
        ),
    }
    return _union_runs(**run_concurrently(spark, runs))


def nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    live: bool = False,
    resume: bool = False,
    run_date: date | None = None,
) -> DataFrame:
    """Run the nightly pipeline: fetch and load every source with retries, then build and validate the tables.

    Replays recorded API responses unless ``live`` is set. Writes each task's status to ``refresh_report``
    and raises ``ChecksFailedError`` if any task failed or was skipped.
    """
    store = RawStore(Warehouse(spark, output_dir)).start_from(data_dir)
    sources_df = read_input(spark, data_dir, "tracked_repos")
    fetch_and_load(
        store,
        sources_df,
        DownloadRun(store.warehouse, choose_host(spark, data_dir, live), resume),
    )
    loads_df = store.warehouse.read(LOAD_REPORT).join(sources_df, "repo", "left_semi")
    tasks_df = build_after_loads(store, sources_df, loads_df, run_date or utc_today())
    report_df = store.warehouse.publish("refresh_report", tasks_df)
    if unsuccessful_count := report_df.filter(col("status") != SUCCESS).count():
        raise ChecksFailedError(
            f"{unsuccessful_count} tasks failed or were skipped; see {output_dir}/refresh_report"
        )
    return report_df


def refresh_repo_on_demand(
    spark: SparkSession,
    data_dir: str,
    repo: str,
    output_dir: str | None = None,
    live: bool = False,
    run_date: date | None = None,
) -> DataFrame:
    """Fetch and load one repo, republish all six tables, and return that repo's daily time series.

    Replays recorded API responses unless ``live`` is set. If the load fails, tables are built from the repo's existing
    rows and ``refreshed`` is false. For an untracked repo, the job is a no-op and returns an empty DataFrame.
    """
    warehouse = Warehouse(spark, output_dir)
    sources_df = read_input(spark, data_dir, "tracked_repos")
    try:
        source_df = get_source(sources_df, repo)
    except UnknownSourceError:
        log.error("%s is not a tracked repo; nothing was refreshed", repo)
        return create_small_df(spark, [], _REFRESHED_SERIES_SCHEMA)
    store = RawStore(warehouse).start_from(data_dir)
    attempt = fetch_and_load(
        store,
        source_df,
        DownloadRun(warehouse, choose_host(spark, data_dir, live)),
        retries=0,
    ).first()
    series_df = build_tables(
        warehouse, publish_views(store.read(), sources_df), run_date or utc_today()
    )["stars_over_time"]
    return series_df.filter(col("repo") == repo).select(
        "repo",
        "starred_date",
        "stars_on_day",
        "cumulative_stars",
        lit(attempt.succeeded).alias("refreshed"),
    )


def deduplicate_stars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the latest extracted record for each user and repo. Rows with a null user ID are quarantined."""
    warehouse = Warehouse(spark, output_dir)
    stars_df = read_input(spark, data_dir, "raw_stars")
    outputs = {
        "deduplicated_stars": get_latest_stars(stars_df),
        "quarantine_anonymous_stars": stars_df.filter("user_id IS NULL"),
    }
    return warehouse.publish_all(outputs)["deduplicated_stars"]


def login_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each user ID's login names and their validity periods, from the raw rows and all snapshots."""
    snapshots_df = read_input(spark, data_dir, "star_snapshots").drop("run_id")
    observations_df = read_input(spark, data_dir, "raw_stars").unionByName(snapshots_df)
    return Warehouse(spark, output_dir).publish(
        "login_history", build_login_history(observations_df)
    )


def _read_stars_and_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "raw_stars", "tracked_repos")


def _publish_aggregate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    name: str,
    run_date: date | None = None,
) -> DataFrame:
    run_date = run_date or utc_today()
    aggregate_df = AGGREGATES[name].build(
        read_input(spark, data_dir, "raw_stars"), run_date
    )
    return sort_for_serving(
        name,
        Warehouse(spark, output_dir).publish(name, aggregate_df),
        whole_as_of=run_date,
    )


def _union_runs(**runs: DataFrame) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (df.select(lit(run).alias("run"), "*") for run, df in runs.items()),
    )
