"""Continuous not-null, uniqueness and lateness checks on the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from starloom.functions.dates import utc_day
from starloom.models.changes import IS_KNOWN_TYPE, IS_LATE
from starloom.sources.warehouse import TableSpec
from starloom.streaming.runner import Streams

# Failure predicate for each report column. Failures are counted over deduplicated change events.
FAILURE_CONDITIONS = {
    "null_logins": "user_login IS NULL",
    "null_user_ids": "user_id IS NULL",
    "null_times": "changed_at IS NULL",
    "unknown_types": f"NOT {IS_KNOWN_TYPE}",
    "late_changes": IS_LATE,
}
_COUNT_COLUMNS = ("deliveries", "changes", "repeated_ids", *FAILURE_CONDITIONS)

DELIVERY_LOG = TableSpec(
    "delivery_log", "change_id bigint, received_date date, deliveries bigint"
)
FEED_CHECK_REPORT = TableSpec(
    "feed_check_report",
    ", ".join(["received_date date", *(f"{name} bigint" for name in _COUNT_COLUMNS)]),
)


def check_feed(runner: Streams, changes_df: DataFrame) -> None:
    """Maintain one row of data quality metrics per UTC arrival date.

    A log of delivery counts distinguishes an event's first delivery from its duplicates. Duplicates
    share the same arrival date, so each batch reads only the log files in its own date range.
    """
    delivery_log = runner.warehouse.table(DELIVERY_LOG)
    report_table = runner.warehouse.table(FEED_CHECK_REPORT)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        if report_table.last_tag() == tag:
            return
        batch_counts_df = batch_df.groupBy(*batch_df.columns).agg(
            count("*").alias("deliveries")
        )
        min_date, max_date = batch_df.agg(
            F.min("received_date"), F.max("received_date")
        ).first()
        delivery_log.append(
            batch_counts_df.select("change_id", "received_date", "deliveries"), tag
        )
        cumulative_counts_df = (
            delivery_log.read()
            .filter(col("received_date").between(lit(min_date), lit(max_date)))
            .groupBy("change_id")
            .agg(F.sum("deliveries").alias("so_far"))
        )
        deltas_df = batch_counts_df.join(cumulative_counts_df, "change_id").selectExpr(
            "received_date",
            "deliveries",
            "IF(so_far = deliveries, 1, 0) AS changes",
            "IF(so_far > 1 AND so_far - deliveries <= 1, 1, 0) AS repeated_ids",
            *(
                f"IF(so_far = deliveries AND {name}, 1, 0) AS {name}"
                for name in FAILURE_CONDITIONS
            ),
        )
        grouped_by_date = deltas_df.unionByName(report_table.read()).groupBy(
            "received_date"
        )
        report_table.overwrite(
            grouped_by_date.agg(
                *(expr(f"sum({name}) AS {name}") for name in _COUNT_COLUMNS)
            ),
            tag,
        )

    failure_flags = (
        expr(f"{condition} AS {name}") for name, condition in FAILURE_CONDITIONS.items()
    )
    flagged_df = changes_df.select(
        "change_id", utc_day("received_at").alias("received_date"), *failure_flags
    )
    runner.for_each_batch(FEED_CHECK_REPORT.name, flagged_df, write_batch)
