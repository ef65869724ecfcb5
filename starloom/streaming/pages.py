"""Streaming decoding of paginated API responses into star records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.sources.inputs import STAR_COLUMNS, STAR_SCHEMA
from starloom.sources.listing import OK, decode_items
from starloom.sources.warehouse import TableSpec
from starloom.streaming.runner import Streams

STREAMED_STARS = TableSpec(
    "streamed_stars", f"response_id bigint, item_position int, {STAR_SCHEMA}"
)
STREAMED_REJECTS = TableSpec(
    "quarantine_streamed_items",
    "response_id bigint, item_position int, repo string, page int, reason string",
)


def decode_responses(runner: Streams, responses_df: DataFrame) -> None:
    """Deduplicate successful responses and append their items. Quarantine malformed bodies and items with no user id."""
    successful_df = responses_df.filter(col("status") == OK).select(
        "response_id", "repo", "page", "fetched_at", "body"
    )
    items_df = decode_items(successful_df.dropDuplicates(["response_id"]))

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        stars_df = batch_df.filter("user_id IS NOT NULL").select(
            "response_id", "item_position", *STAR_COLUMNS
        )
        rejected_df = batch_df.filter(
            "user_id IS NULL AND (item_position > 0 OR NOT valid_body)"
        ).selectExpr(
            "response_id",
            "item_position",
            "repo",
            "page",
            "IF(valid_body, 'no_id', 'bad_body') AS reason",
        )
        runner.warehouse.table(STREAMED_STARS).append(stars_df, tag)
        runner.warehouse.table(STREAMED_REJECTS).append(rejected_df, tag)

    runner.for_each_batch(STREAMED_STARS.name, items_df, write_batch)
