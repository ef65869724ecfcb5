"""Jobs that fetch listings and load them into the raw tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.functions.dates import utc_today
from starloom.plans.downloading import DownloadRun, fetch_and_load
from starloom.plans.loading import (
    load_repo,
    load_snapshots,
    load_sources,
    get_source,
    preview_load,
    resume_nightly_refresh,
)
from starloom.sources.fetching import (
    LiveHost,
    choose_host,
    listing_outcomes,
    page_outcomes,
    read_responses,
    read_sources_and_responses,
)
from starloom.sources.host import LISTING_URL, Client, HttpTransport, RateLimitPolicy
from starloom.sources.inputs import STAR_COLUMNS, read_input, read_inputs
from starloom.sources.listing import (
    HOURLY_RATE_LIMIT,
    OK,
    decode_items,
    deduplicate_responses,
    with_reject_reason,
)
from starloom.sources.raw_store import RawStore, UnknownSourceError, with_repo_sizes
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def fetch_live_listing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    repo: str | None = None,
    resume: bool = False,
    listing_url: str = LISTING_URL,
    hourly_budget: int = HOURLY_RATE_LIMIT,
) -> DataFrame:
    """Fetch listings for one or all tracked repos from the live API, within each credential's hourly rate limit.

    Writes responses to the ``fetch_log`` table in batches and returns a request summary per repo.
    If ``resume`` is set, an interrupted run continues after the last batch written.
    """
    sources = read_input(spark, data_dir, "tracked_repos")
    host = LiveHost(
        HttpTransport(listing_url), Client(pacing=RateLimitPolicy(hourly_budget))
    )
    download = DownloadRun(Warehouse(spark, output_dir), host, resume)
    return listing_outcomes(
        download.land(sources if repo is None else get_source(sources, repo))
    )


def fetch_paged_listing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fetch every tracked repo's listing by replaying recorded API responses.

    Writes responses to the ``fetch_log`` table and returns each page's final status and wait time.
    """
    download = DownloadRun(
        Warehouse(spark, output_dir), choose_host(spark, data_dir, live=False)
    )
    return page_outcomes(download.land(read_input(spark, data_dir, "tracked_repos")))


def fetch_load_with_retry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    live: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Fetch and load every tracked repo, retrying each failed repo once after five minutes.

    Replays recorded API responses unless ``live`` is set. Returns one row per repo and attempt; the
    ``load_report`` table records the reason when a repo fails both attempts.
    """
    store = RawStore(Warehouse(spark, output_dir)).start_from(data_dir)
    download = DownloadRun(store.warehouse, choose_host(spark, data_dir, live), resume)
    return fetch_and_load(store, read_input(spark, data_dir, "tracked_repos"), download)


def load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load, reporting which pages it would use for each repo and how the row count would change."""
    return preview_load(
        *read_sources_and_responses(spark, data_dir),
        read_input(spark, data_dir, "raw_stars")
    )


def extract_load_all_repos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh every tracked repo's raw table from its landed pages, and return all stored rows.

    Repos with a missing or invalid page keep their existing rows. The ``load_report`` table lists those repos
    and the row count of every raw table.
    """
    store = RawStore(Warehouse(spark, output_dir)).start_from(data_dir)
    load_sources(store, *read_sources_and_responses(spark, data_dir))
    return store.read()


def extract_load_one_repo(
    spark: SparkSession, data_dir: str, repo: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh only the given repo's raw table and return the row count of every raw table."""
    store = RawStore(Warehouse(spark, output_dir)).start_from(data_dir)
    sources, responses = read_sources_and_responses(spark, data_dir)
    try:
        refreshed = load_repo(store, sources, responses, repo).first().failure is None
    except UnknownSourceError:
        log.error("%s is not a tracked repo; nothing was loaded", repo)
        refreshed = False
    return with_repo_sizes(sources, store.read(), how="full").select(
        "repo",
        ((col("repo") == repo) & refreshed).alias("refreshed"),
        "row_count",
        "last_extracted_at",
    )


def raw_full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite each repo's raw rows with its latest complete snapshot, and return all stored rows."""
    store = RawStore(Warehouse(spark, output_dir)).start_from(data_dir)
    load_snapshots(
        store, *read_inputs(spark, data_dir, "extract_runs", "star_snapshots")
    )
    return store.read()


def resume_stopped_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    night: date | None = None,
) -> DataFrame:
    """Resume a nightly refresh (today's by default) for incomplete repos only, and return every repo's outcome."""
    store = RawStore(Warehouse(spark, output_dir)).start_from(data_dir)
    inputs = read_inputs(
        spark, data_dir, "tracked_repos", "extract_runs", "star_snapshots"
    )
    return resume_nightly_refresh(
        store, *inputs, read_responses(spark, data_dir), night or utc_today()
    )


def quarantine_bad_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode all landed pages without failing on invalid data, and return rejected bodies and items with reasons.

    Valid items are written to the ``decoded_stars`` table and rejected records to ``quarantine_bad_items``.
    """
    warehouse = Warehouse(spark, output_dir)
    responses = deduplicate_responses(
        read_responses(spark, data_dir).filter(col("status") == OK)
    )
    key_columns = ["response_id", "item_position"]
    items = materialize(
        with_reject_reason(decode_items(responses)).select(
            *key_columns, "page", "reason", *STAR_COLUMNS
        )
    )
    outputs = {
        "decoded_stars": items.filter("reason IS NULL").select(
            *key_columns, *STAR_COLUMNS
        ),
        "quarantine_bad_items": items.filter("reason IS NOT NULL").select(
            *key_columns, "repo", "page", "reason"
        ),
    }
    return warehouse.publish_all(outputs)["quarantine_bad_items"]
