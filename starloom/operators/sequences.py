"""Skew-resistant lag/lead and sessionization that avoid sending all of a key's events to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    spark_partition_id,
    struct,
    when,
)

from starloom.functions.dates import MICROS_PER_SECOND, elapsed_micros, time_slot
from starloom.operators.joins import lookup


def with_neighbours(
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
    chunk: Column | None = None,
) -> DataFrame:
    """Add ``previous`` and ``next`` structs with the ``value_cols`` of the adjacent events per key, or null.

    ``order_by`` must be unique within a key. Events are range-partitioned into evenly sized chunks, unless the
    caller supplies a cheaper ``chunk`` expression, whose chunks must be bounded in size and follow the sort order.
    Most neighbours are found within a chunk. Only the first and last event of each chunk are compared across
    chunks, so neither window grows with the number of events per key.
    """
    if chunk is None:
        events = events.repartitionByRange(*keys, *order_by)
        chunk = spark_partition_id()
    chunked = events.withColumn("_chunk", chunk)
    event = struct(*value_cols)
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(*order_by)
    with_lag_lead = chunked.withColumns(
        {
            "_before": lag(event).over(chunk_window),
            "_after": lead(event).over(chunk_window),
        }
    )
    interior_chunk_id = expr("IF(_before IS NULL OR _after IS NULL, NULL, _chunk)")
    boundary_window = Window.partitionBy(*keys, interior_chunk_id).orderBy(*order_by)
    neighbours = {
        "previous": coalesce("_before", lag(event).over(boundary_window)),
        "next": coalesce("_after", lead(event).over(boundary_window)),
    }
    return with_lag_lead.withColumns(neighbours).drop("_chunk", "_before", "_after")


def sessionize(
    events: DataFrame,
    key: str,
    timestamp_col: str,
    gap_seconds: int,
    min_events: int = 1,
) -> DataFrame:
    """Add ``session_start`` to each event, keeping only sessions with at least ``min_events`` events.

    A session continues while a key's consecutive events are at most ``gap_seconds`` apart. Events in the same
    time bucket of that length always share a session, so sessions are computed from per-bucket aggregates
    instead of individual events.
    """
    bucketed = events.withColumn("_slot", time_slot(timestamp_col, gap_seconds))
    bucket_stats = bucketed.groupBy(key, "_slot").agg(
        F.min(timestamp_col).alias("_first"),
        F.max(timestamp_col).alias("_last"),
        count("*").alias("_events"),
    )
    bucket_window = Window.partitionBy(key).orderBy("_slot")
    gap_micros = elapsed_micros(lag("_last").over(bucket_window), "_first")
    is_session_start = gap_micros.isNull() | (
        gap_micros > gap_seconds * MICROS_PER_SECOND
    )
    sessions = (
        bucket_stats.withColumn("_opening", when(is_session_start, col("_first")))
        .withColumn("session_start", F.max("_opening").over(bucket_window))
        .withColumn(
            "_events", F.sum("_events").over(Window.partitionBy(key, "session_start"))
        )
        .filter(f"_events >= {min_events}")
        .select(key, "_slot", "session_start")
    )
    return lookup(bucketed, sessions, [key, "_slot"]).drop("_slot")
