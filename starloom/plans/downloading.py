"""Download listings into the fetch log and load them, retrying the download for failed repos."""

import logging
import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, zeroifnull

from starloom.plans.loading import load_sources, report_loads
from starloom.session import STEP_ERRORS
from starloom.sources.fetching import (
    FETCH_LOG,
    Host,
    responses_from_fetch_log,
    listing_outcomes,
)
from starloom.sources.raw_store import RawStore
from starloom.sources.scratch import materialize_with_count, release
from starloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RETRY_DELAY_SECONDS = 300


class DownloadRun:
    """A numbered download run that writes responses to the warehouse's fetch log, one batch of repos at a time.

    With ``resume``, it continues the latest run and skips whatever that run has already fetched.
    """

    def __init__(self, warehouse: Warehouse, host: Host, resume: bool = False):
        self.host = host
        self._log = warehouse.table(FETCH_LOG)
        last_run = self._log.read().agg(zeroifnull(F.max("run"))).first()[0]
        self._run = last_run if resume else last_run + 1

    def land(self, sources: DataFrame, attempt: int = 1) -> DataFrame:
        """Fetch each source's listing once and return the fetch log rows for this attempt.

        The first attempt replaces the repo's rows from earlier runs; later attempts append.
        """
        is_current_attempt = (col("run") == self._run) & (col("attempt") == attempt)
        fetched_repos = (
            self._log.read().filter(is_current_attempt).select("repo").distinct()
        )
        pending, pending_count = materialize_with_count(
            sources.join(fetched_repos, "repo", "left_anti")
        )
        write = self._log.upsert if attempt == 1 else self._log.append
        num_batches = math.ceil(pending_count / self.host.group_size)
        for batch_id in range(num_batches):
            batch_sources = pending.filter(
                pmod(F.hash("repo"), lit(num_batches)) == batch_id
            )
            previous_fetches = self._log.read().withColumn(
                "same_run", col("run") == self._run
            )
            log_rows = self.host.fetch(batch_sources, previous_fetches).withColumns(
                {"run": lit(self._run), "attempt": lit(attempt)}
            )
            write(log_rows)
        release(pending)
        return self._log.read().filter(is_current_attempt)


def fetch_and_load(
    store: RawStore, sources: DataFrame, download: DownloadRun, retries: int = 1
) -> DataFrame:
    """Download and load every source. Sources that fail for any reason are downloaded again after a delay.

    Each attempt loads only its own responses. Returns one row per repo and ``attempt`` with a ``succeeded`` flag,
    request counts, wait time, and the raw table's row count and last extraction time after that attempt.
    """
    attempt_reports = []
    for attempt in range(1, retries + 2):
        delay_seconds = RETRY_DELAY_SECONDS if attempt_reports else 0
        download.host.client.clock.sleep(delay_seconds)
        log_rows = download.land(sources, attempt)
        report = _load_or_report_error(
            store, sources, responses_from_fetch_log(log_rows)
        )
        attempt_reports.append(
            report.join(listing_outcomes(log_rows), "repo").selectExpr(
                "repo",
                f"{attempt} AS attempt",
                "failure IS NULL AS succeeded",
                "pages",
                "refusals",
                f"wait_seconds + {delay_seconds} AS wait_seconds",
                "row_count",
                "last_extracted_at",
            )
        )
        sources, failed_count = materialize_with_count(
            sources.join(report.filter("failure IS NOT NULL"), "repo", "left_semi")
        )
        if not failed_count:
            break
    else:
        log.error(
            "%d repos failed in all %d attempts; the load report says why",
            failed_count,
            len(attempt_reports),
        )
    return reduce(DataFrame.unionByName, attempt_reports)


def _load_or_report_error(
    store: RawStore, sources: DataFrame, responses: DataFrame
) -> DataFrame:
    try:
        return load_sources(store, sources, responses)
    except STEP_ERRORS as error:
        log.exception("Loading failed")
        failure_cols = {
            "failure": lit(f"loading raised {type(error).__name__}"),
            "capped": lit(False),
        }
        return report_loads(store, sources.withColumns(failure_cols), store.read())
