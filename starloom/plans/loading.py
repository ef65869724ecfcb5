"""Load fetched responses into raw tables. Each repo is loaded atomically."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, expr, lit

from starloom.functions.dates import utc_day
from starloom.models.snapshots import latest_runs, snapshots_for_runs
from starloom.operators.joins import lookup, filter_by_keys
from starloom.operators.ordering import first_per_group
from starloom.plans.building import IS_INCOMPLETE
from starloom.sources.inputs import STAR_COLUMNS
from starloom.sources.listing import (
    END_OF_DATA,
    OK,
    PAGE_CAP,
    RATE_LIMITED,
    UNAUTHORIZED,
    announced_pages,
    decode_items,
)
from starloom.sources.raw_store import RawStore, UnknownSourceError, with_repo_sizes
from starloom.sources.scratch import materialize, materialize_with_metrics
from starloom.sources.warehouse import TableSpec

log = logging.getLogger(__name__)

LOAD_REPORT = TableSpec(
    "load_report",
    "repo string, raw_table string, failure string, capped boolean, row_count bigint, last_extracted_at timestamp",
    key=("repo",),
)
NIGHTLY_OUTCOMES = TableSpec(
    "night_outcomes", "night date, repo string, outcome string", key=("night", "repo")
)

# The reason pagination stops at a page. Any reason other than 'end' fails the repo's load.
_STOP_REASON = f"""CASE
    WHEN status = {END_OF_DATA} THEN 'end'
    WHEN status = {UNAUTHORIZED} THEN 'credential rejected'
    WHEN status <> {OK} THEN concat('status ', status)
    WHEN NOT valid_body THEN 'bad body'
    WHEN item_position = 0 THEN 'end'
    WHEN NOT user_readable THEN 'bad user'
    WHEN has_time AND starred_at IS NULL THEN 'bad time'
END"""


class Extraction(NamedTuple):
    """Per-source extraction ``outcomes`` and the ``stars`` of the sources that succeeded.

    Each outcome has a ``failure`` reason (null on success) and a ``has_incomplete_stars`` flag, set if any of the
    source's rows would fail the staging checks.
    """

    outcomes: DataFrame
    stars: DataFrame
    failed_count: int

    @property
    def loaded(self) -> DataFrame:
        return self.outcomes.filter("failure IS NULL")

    @property
    def failed(self) -> DataFrame:
        return self.outcomes.filter("failure IS NOT NULL")

    def of(self, sources: DataFrame) -> "Extraction":
        """Filter the extraction to ``sources``, all of which must have succeeded."""
        outcomes, stars = (
            lookup(df, sources.select("repo"), "repo", "left_semi") for df in self[:2]
        )
        return Extraction(outcomes, stars, failed_count=0)


def get_latest_pages(sources: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the latest response per source and page, up to the page cap, ignoring rate-limited responses."""
    eligible_responses = replies.filter(
        f"page BETWEEN 1 AND {PAGE_CAP} AND status NOT IN {RATE_LIMITED}"
    )
    source_responses = lookup(
        eligible_responses, sources.select("repo"), "repo", "left_semi"
    )
    return first_per_group(
        source_responses, ["repo", "page"], [desc("fetched_at"), desc("response_id")]
    )


def extract(sources: DataFrame, replies: DataFrame) -> Extraction:
    """Read each source's listing from page 1 to the Link header's last page, an empty page or an end-of-data response.

    All pages are decoded independently and in parallel; where a listing ends or fails is determined afterwards.
    A repo fails if a page before the end of its listing is missing, is an error or contains a malformed item.
    """
    pages = get_latest_pages(sources, replies).withColumn(
        "announced", announced_pages("link")
    )
    decoded = decode_items(
        pages.select("repo", "page", "status", "announced", "fetched_at", "body")
    )
    validation_exprs = (
        f"{_STOP_REASON} AS stop_reason",
        f"{IS_INCOMPLETE} AS incomplete",
    )
    items = materialize(
        decoded.selectExpr(*STAR_COLUMNS, "page", "announced", *validation_exprs)
    )
    outcomes, metrics = materialize_with_metrics(
        _extraction_outcomes(sources, items), failed=count("failure")
    )
    page_counts = outcomes.filter("failure IS NULL").select("repo", "pages_read")
    stars = (
        lookup(items, page_counts, "repo")
        .filter("page <= pages_read")
        .select(*STAR_COLUMNS)
    )
    return Extraction(outcomes, stars, metrics["failed"])


def preview_load(sources: DataFrame, replies: DataFrame, stars: DataFrame) -> DataFrame:
    """Dry-run a load: return each source's readable page count, failure reason, and row counts before and after."""
    extraction = extract(sources, replies)
    counts_before = with_repo_sizes(extraction.outcomes, stars).selectExpr(
        "repo", "pages_read", "failure", "row_count AS rows_before"
    )
    return with_repo_sizes(counts_before, extraction.stars).selectExpr(
        *counts_before.columns,
        "IF(failure IS NULL, row_count, rows_before) AS rows_after",
    )


def load_sources(store: RawStore, sources: DataFrame, replies: DataFrame) -> DataFrame:
    """Extract the sources from the responses and write the result with ``store_extraction``."""
    return store_extraction(store, extract(sources, replies))


def store_extraction(store: RawStore, extraction: Extraction) -> DataFrame:
    """Replace the raw table of every successfully extracted source. Failed sources keep their existing rows.

    Returns the sources' rows from the stored load report: the failure reason, if any, whether the page cap
    truncated the listing, and the raw table's current row count and last extraction time.
    """
    previous_stars = store.read()
    store.replace(extraction.loaded, extraction.stars)
    current_stars = store.table.last_written()
    if extraction.failed_count:
        current_stars = current_stars.unionByName(
            filter_by_keys(previous_stars, extraction.failed, "repo")
        )
        log.warning(
            "%d repos failed to load and keep their old rows; see the load report",
            extraction.failed_count,
        )
    return report_loads(store, extraction.outcomes, current_stars)


def report_loads(
    store: RawStore, outcomes: DataFrame, current_stars: DataFrame
) -> DataFrame:
    """Upsert ``outcomes`` (``repo, raw_table, failure, capped``) into the load report and return the written rows.

    Each repo's row count is computed from ``current_stars``.
    """
    report = store.warehouse.table(LOAD_REPORT)
    report.upsert(
        with_repo_sizes(
            outcomes.select("repo", "raw_table", "failure", "capped"), current_stars
        )
    )
    return report.last_written()


def get_source(sources: DataFrame, repo: str) -> DataFrame:
    """Return the source that exactly matches ``repo``, or raise ``UnknownSourceError``."""
    source = sources.filter(col("repo") == repo)
    if source.isEmpty():
        raise UnknownSourceError(repo)
    return source


def load_repo(
    store: RawStore, sources: DataFrame, replies: DataFrame, repo: str
) -> DataFrame:
    """Load one source. A repo that isn't in ``sources`` is rejected before any page is read."""
    return load_sources(
        store, get_source(sources, repo), replies.filter(col("repo") == repo)
    )


def load_snapshots(store: RawStore, runs: DataFrame, snapshots: DataFrame) -> None:
    """For each repo with a successful run, replace its rows with its latest snapshot, even if that is empty."""
    latest = latest_runs(runs)
    store.replace(latest, snapshots_for_runs(snapshots, latest))


def resume_nightly_refresh(
    store: RawStore,
    sources: DataFrame,
    runs: DataFrame,
    snapshots: DataFrame,
    replies: DataFrame,
    night: date,
) -> DataFrame:
    """Resume a nightly refresh and return each source's ``outcome`` and raw table size.

    Repos with a successful run that night are loaded from that run's snapshot ('done_before'); the rest are
    extracted ('loaded' or 'failed'). Outcomes are written after the data, so another restart reprocesses only
    failed or unfinished repos.
    """
    outcomes_table = store.warehouse.table(NIGHTLY_OUTCOMES)
    is_target_night = col("night") == night
    completed = (
        outcomes_table.read().filter(is_target_night).filter("outcome <> 'failed'")
    )
    pending = sources.join(completed, "repo", "left_anti")

    reusable_runs = latest_runs(runs.filter(utc_day("started_at") == night)).join(
        pending, "repo", "left_semi"
    )
    extraction = extract(pending.join(reusable_runs, "repo", "left_anti"), replies)
    outcomes = reusable_runs.selectExpr("repo", "'done_before' AS outcome").unionByName(
        extraction.outcomes.selectExpr(
            "repo", "IF(failure IS NULL, 'loaded', 'failed') AS outcome"
        )
    )
    stars = (
        snapshots_for_runs(snapshots, reusable_runs)
        .select(*STAR_COLUMNS)
        .unionByName(extraction.stars)
    )
    store.replace(outcomes.filter("outcome <> 'failed'"), stars)
    outcomes_table.upsert(outcomes.withColumn("night", lit(night)))

    stored_outcomes = (
        outcomes_table.read().filter(is_target_night).join(sources, "repo", "left_semi")
    )
    return with_repo_sizes(stored_outcomes.select("repo", "outcome"), store.read())


def _extraction_outcomes(sources: DataFrame, items: DataFrame) -> DataFrame:
    listings = items.groupBy("repo").agg(
        expr("max(announced) FILTER (WHERE page = 1) AS announced"),
        expr("collect_set(page) AS answered"),
        expr(
            "min(struct(page, stop_reason AS reason)) FILTER (WHERE stop_reason IS NOT NULL) AS stop"
        ),
        expr("min(page) FILTER (WHERE incomplete) AS first_incomplete_page"),
    )
    return (
        sources.select("repo", "raw_table")
        .join(listings, "repo", "left")
        .selectExpr("*", f"least(greatest(announced, 1), {PAGE_CAP}) AS last_page")
        .selectExpr(
            "*",
            "array_min(array_except(sequence(1, last_page), coalesce(answered, array()))) AS hole",
        )
        .selectExpr("*", "least(last_page, hole - 1, stop.page - 1) AS pages_read")
        .selectExpr(
            "repo",
            "raw_table",
            "pages_read",
            f"pages_read = {PAGE_CAP} AND announced > {PAGE_CAP} AS capped",
            "coalesce(first_incomplete_page <= pages_read, false) AS has_incomplete_stars",
            """CASE
                WHEN pages_read = last_page THEN NULL
                WHEN pages_read + 1 = hole THEN concat('page ', hole, ': no reply')
                WHEN stop.reason <> 'end' THEN concat('page ', stop.page, ': ', stop.reason)
            END AS failure""",
        )
    )
