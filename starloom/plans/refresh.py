"""The scheduled refresh: load every source and, if all loads succeed, build and check the published tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.models.catalog import PUBLISHED_TABLES
from starloom.plans.building import FAILED, SKIPPED, SUCCESS, build_and_check
from starloom.plans.loading import Extraction, store_extraction
from starloom.session import run_with_retries, create_small_df
from starloom.sources.raw_store import RawStore
from starloom.sources.scratch import materialize

# Maximum number of retries for a task that raises.
MAX_RETRIES = 1


def refresh(
    store: RawStore, sources: DataFrame, extraction: Extraction, run_date: date
) -> DataFrame:
    """Store the extraction of all ``sources``, then run ``build_after_loads``. Rerunning a date is idempotent.

    A load that raises is retried. A load with bad responses would fail the same way again, so it is retried at
    the fetch stage instead: see ``plans.downloading``.
    """
    report = run_with_retries(lambda: store_extraction(store, extraction), MAX_RETRIES)
    # The build runs only if every source was replaced, in which case the last write contains all their rows.
    return build_after_loads(
        store, sources, report, run_date, raw=store.table.last_written()
    )


def build_after_loads(
    store: RawStore,
    sources: DataFrame,
    report: DataFrame,
    run_date: date,
    raw: DataFrame | None = None,
) -> DataFrame:
    """Build and check the six tables unless the load ``report`` contains a failure.

    Reads the whole store unless given ``raw``, a subset that must contain all of the sources' rows.
    Returns ``task, status, row_count`` for each source load and each table.
    """
    load_statuses = report.selectExpr(
        "concat('load:', repo) AS task",
        f"IF(failure IS NULL, '{SUCCESS}', '{FAILED}') AS status",
        "row_count",
    )
    if report.filter("failure IS NOT NULL").isEmpty():
        model_statuses = build_and_check(
            store.warehouse,
            store.read() if raw is None else raw,
            sources,
            run_date,
            MAX_RETRIES,
        )
        table_statuses = model_statuses.filter(
            col("model").isin(*PUBLISHED_TABLES)
        ).selectExpr("model AS task", "status", "row_count")
    else:
        skipped = [(name, SKIPPED, None) for name in PUBLISHED_TABLES]
        table_statuses = create_small_df(
            store.warehouse.spark,
            skipped,
            "task string, status string, row_count bigint",
        )
    return load_statuses.unionByName(table_statuses)


def healthy_sources(sources: DataFrame, extraction: Extraction) -> DataFrame:
    """Return the successfully extracted sources whose rows all pass the staging checks."""
    return materialize(
        sources.join(
            extraction.loaded.filter("NOT has_incomplete_stars"), "repo", "left_semi"
        )
    )
