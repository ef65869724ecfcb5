"""Paginated API source: executors fetch the listings, and each request is recorded as a row in the fetch log.

The fetch log has the ``api_responses`` columns, the wait after each request, and the token name and lane used for
it. Response columns are null for requests that got no response. Evaluating the log sends the requests, so write it
to storage before anything else reads it.
"""

import sys
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    pmod,
    timestamp_seconds,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.functions.dates import SECONDS_PER_HOUR
from starloom.operators.joins import lookup, repartition_by_keys
from starloom.operators.ordering import first_per_group
from starloom.session import get_shuffle_partitions
from starloom.sources import host
from starloom.sources.files import Folder
from starloom.sources.host import (
    DEFAULT_WAIT_SECONDS,
    WAIT_MARGIN_SECONDS,
    Client,
    HttpTransport,
    Transport,
)
from starloom.sources.inputs import SCHEMAS, read_input
from starloom.sources.listing import (
    ITEM_SCHEMA,
    OK,
    PAGE_CAP,
    RATE_LIMITED,
    announced_pages,
    with_parsed_body,
)
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import TableSpec, Warehouse

# Pickle the task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(host)

_LANE_KEY = ("token_name", "lane")
_REQUEST_SCHEMA = (
    f"{SCHEMAS['api_responses']}, wait_seconds bigint, token_name string, lane bigint"
)
FETCH_LOG = TableSpec(
    "fetch_log", f"{_REQUEST_SCHEMA}, run int, attempt int", key=("repo",)
)
_LOG_BATCH_ROWS = 256


class Host(Protocol):
    """A source of listings. ``client`` sets the request policy and clock; ``group_size`` is the repos per write."""

    client: Client
    group_size: int

    def fetch(self, sources: DataFrame, previous_log: DataFrame) -> DataFrame:
        """Fetch each source's listing once. ``previous_log`` is the existing fetch log plus a ``same_run`` column."""


class LiveHost(NamedTuple):
    """A host accessed through a transport. Requests from the last hour count toward each credential's rate limit.

    An interrupted run loses at most one group's requests.
    """

    transport: Transport
    client: Client
    group_size: int = 2_000

    def fetch(self, sources: DataFrame, previous_log: DataFrame) -> DataFrame:
        one_hour_ago = timestamp_seconds(
            lit(self.client.clock.now() - SECONDS_PER_HOUR)
        )
        return fetch(
            sources,
            self.transport,
            self.client,
            previous_log.where(col("fetched_at") >= one_hour_ago),
        )


class RecordedHost(NamedTuple):
    """A host that replays recorded responses, each at most once per run. Retries use no rate limit quota."""

    replies: DataFrame
    client: Client
    group_size: int = sys.maxsize

    def fetch(self, sources: DataFrame, previous_log: DataFrame) -> DataFrame:
        consumed_ids = previous_log.where("same_run").select("response_id")
        return replay(
            sources,
            lookup(self.replies, consumed_ids, "response_id", "left_anti"),
            self.client,
        )


def fetch(
    sources: DataFrame,
    transport: Transport,
    client: Client,
    recent_requests: DataFrame | None = None,
) -> DataFrame:
    """Return the fetch log for one pass over ``sources`` (``repo, token_name``). ``recent_requests`` count as used quota."""
    assignments = _assign_lanes(sources, client)
    if recent_requests is not None:
        assignments = lookup(
            assignments, recent_requests.groupBy(*_LANE_KEY).count(), _LANE_KEY, "left"
        ).withColumn("spent", zeroifnull("count"))
    return _run(assignments, transport, client)


def replay(sources: DataFrame, responses: DataFrame, client: Client) -> DataFrame:
    """Return the fetch log for one pass that replays each page's recorded responses in arrival order.

    No requests are sent. Pages are evaluated independently, then each listing is truncated at its last page.
    """
    source_responses = lookup(
        responses.where(f"page BETWEEN 1 AND {PAGE_CAP}"),
        sources.select("repo"),
        "repo",
        "left_semi",
    )
    page_responses = materialize(_page_responses(source_responses))
    listings = lookup(
        _assign_lanes(sources, client), _last_pages(page_responses), "repo", "left"
    ).fillna({"last_page": 1})
    answered = lookup(page_responses, listings, "repo").where("page <= last_page")
    last_requests = listings.selectExpr("*", "last_page AS page", "0L AS wait_seconds")
    unanswered = lookup(
        last_requests,
        page_responses.where("ends_page").select("repo", "page"),
        ["repo", "page"],
        "left_anti",
    )
    return answered.unionByName(unanswered, allowMissingColumns=True).select(
        StructType.fromDDL(_REQUEST_SCHEMA).names
    )


def choose_host(spark: SparkSession, data_dir: str, live: bool) -> Host:
    """Return the live host if ``live`` is set, otherwise one that replays ``api_responses`` from ``data_dir``."""
    if live:
        return LiveHost(HttpTransport(), Client())
    return RecordedHost(
        read_input(spark, data_dir, "api_responses"), Client.for_replay()
    )


def responses_from_fetch_log(fetch_log: DataFrame) -> DataFrame:
    """Return the responses in a fetch log with the ``api_responses`` schema."""
    return fetch_log.where("response_id IS NOT NULL").select(
        StructType.fromDDL(SCHEMAS["api_responses"]).names
    )


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored responses from the fetch log, falling back to ``api_responses`` for repos not in the log."""
    fetch_log = Warehouse(spark, data_dir).table(FETCH_LOG)
    if not fetch_log.exists():
        return read_input(spark, data_dir, "api_responses")
    logged_responses = responses_from_fetch_log(fetch_log.read())
    if not Folder(spark, f"{data_dir}/api_responses.parquet").exists():
        return logged_responses
    logged_repos = fetch_log.read().select("repo").distinct()
    return logged_responses.unionByName(
        lookup(
            read_input(spark, data_dir, "api_responses"),
            logged_repos,
            "repo",
            "left_anti",
        )
    )


def read_sources_and_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the tracked repos and stored responses from ``data_dir``."""
    return read_input(spark, data_dir, "tracked_repos"), read_responses(spark, data_dir)


def page_outcomes(fetch_log: DataFrame) -> DataFrame:
    """Summarize each requested page: its final response (if any), rate-limited request count and total wait."""
    final_response_filter = f"FILTER (WHERE status NOT IN {RATE_LIMITED})"
    return fetch_log.groupBy("repo", "page").agg(
        expr(f"max(response_id) {final_response_filter} AS response_id"),
        expr(f"max(status) {final_response_filter} AS status"),
        expr(f"count_if(status IN {RATE_LIMITED}) AS refusals"),
        expr("sum(wait_seconds) AS wait_seconds"),
    )


def listing_outcomes(fetch_log: DataFrame) -> DataFrame:
    """Summarize each repo: pages requested, last page status, rate-limited request count and total wait."""
    return (
        page_outcomes(fetch_log)
        .groupBy("repo")
        .agg(
            expr("count(*) AS pages"),
            expr("max_by(status, page) AS last_status"),
            expr("sum(refusals) AS refusals"),
            expr("sum(wait_seconds) AS wait_seconds"),
        )
    )


def _page_responses(responses: DataFrame) -> DataFrame:
    """Return each page's responses through the first ``ends_page`` row, adding ``wait_seconds`` and ``has_items``."""
    arrival_order = ["fetched_at", "response_id"]
    # A pass uses each of a page's rate-limited responses at most once, and only the first of its other responses.
    flagged = responses.withColumn("ends_page", ~col("status").isin(*RATE_LIMITED))
    flagged = flagged.selectExpr("*", "IF(ends_page, NULL, response_id) AS refusal_id")
    preceding_window = (
        Window.partitionBy("repo", "page")
        .orderBy(*arrival_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seconds_until_reset = (
        f"coalesce(rate_limit_reset - unix_seconds(fetched_at), {DEFAULT_WAIT_SECONDS})"
    )
    return (
        first_per_group(flagged, ["repo", "page", "refusal_id"], arrival_order)
        .withColumn("earlier_endings", count_if("ends_page").over(preceding_window))
        .where("earlier_endings = 0")
        .withColumn("recorded_body", col("body"))
        .transform(with_parsed_body, ITEM_SCHEMA)
        .withColumnRenamed("recorded_body", "body")
        .selectExpr(
            *responses.columns,
            "ends_page",
            f"IF(ends_page, 0, greatest({seconds_until_reset}, 0) + {WAIT_MARGIN_SECONDS}) AS wait_seconds",
            f"status = {OK} AND size(items) > 0 AS has_items",
        )
    )


def _last_pages(page_responses: DataFrame) -> DataFrame:
    """Compute ``last_page`` per repo with items: the lowest of its first page without items, last linked page and the cap."""
    first_without_items = expr(
        f"array_min(array_except(sequence(1, {PAGE_CAP}), collect_set(page)))"
    )
    header_last_page = greatest(
        F.max(when(col("page") == 1, announced_pages("link"))), lit(1)
    )
    last_page = least(first_without_items, header_last_page, lit(PAGE_CAP))
    return (
        page_responses.where("has_items")
        .groupBy("repo")
        .agg(last_page.alias("last_page"))
    )


def _assign_lanes(sources: DataFrame, client: Client) -> DataFrame:
    initial_spent = lit(0).alias("spent")
    if client.pacing is None:
        return sources.select(
            "repo", "token_name", xxhash64("repo").alias("lane"), initial_spent
        )

    # Repos whose own credential is missing fall back to the shared one, so they must share its rate limit too.
    @arrow_udf("string")
    def resolve_token_names(names: pa.Array) -> pa.Array:
        return pa.array(
            [name if client.credentials(name) else None for name in names.to_pylist()],
            pa.string(),
        )

    lane = pmod(xxhash64("repo"), lit(client.pacing.lanes))
    return sources.select(
        "repo",
        resolve_token_names("token_name").alias("token_name"),
        lane.alias("lane"),
        initial_spent,
    )


def _run(assignments: DataFrame, transport: Transport, client: Client) -> DataFrame:
    schema = StructType.fromDDL(_REQUEST_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = (row for batch in batches for row in batch.to_pylist())
        log_rows = client.work_through(
            queue, lambda _: transport, repeated=TaskContext.get().attemptNumber() > 0
        )
        while chunk := list(islice(log_rows, _LOG_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    # Throttled lanes are few and block while sleeping. Range partitioning gives each its own task; hashes could collide.
    partitioned = (
        assignments.repartitionByRange(
            get_shuffle_partitions(assignments.sparkSession), *_LANE_KEY
        )
        if client.pacing
        else repartition_by_keys(assignments, *_LANE_KEY)
    )
    return partitioned.sortWithinPartitions(*_LANE_KEY, "repo").mapInArrow(
        fetch_partition, schema
    )
