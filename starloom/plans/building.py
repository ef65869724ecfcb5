"""Build the published tables from raw data and run data quality checks on them."""

import logging
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, zeroifnull

from starloom.models.calendar import calendar
from starloom.models.catalog import AGGREGATES, CHECKS, STAR_CHECKS, STAR_FACTS
from starloom.models.stars import stage_stars, star_union
from starloom.operators.checks import (
    Checks,
    count_failures,
    build_check_report,
    observe_nulls,
    observed_failures,
)
from starloom.session import run_with_retries, run_concurrently, create_small_df
from starloom.sources.scratch import materialize, materialize_with_metrics
from starloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SUCCESS = "success"
FAILED = "failed"
SKIPPED = "skipped"
CHECK_REPORT = "check_report"
INCOMPLETE_STARS = "quarantine_incomplete_stars"

# Matches rows that would fail the staging checks.
IS_INCOMPLETE = " OR ".join(f"{column} IS NULL" for column in STAR_CHECKS.not_null)

_COUNTS_SCHEMA = "relation string, failures array<bigint>, row_count bigint"


class ChecksFailedError(RuntimeError):
    """Raised when checks fail in strict mode, so that a scheduler marks the job as failed."""


class BuildResult(NamedTuple):
    """A model's failure counts, in test order, and its row count. Both are None if the model was skipped."""

    failures: list[int] | None = None
    row_count: int | None = None

    @property
    def passed(self) -> bool:
        return self.failures is not None and not any(self.failures)


class CurrentTables(NamedTuple):
    """Read-only access to the six warehouse tables, whether or not they have been published.

    Unpublished tables are computed on demand: the fact table falls back to ``stars``, and the calendar ends on
    ``run_date``.
    """

    warehouse: Warehouse
    stars: DataFrame
    run_date: date

    def read(self, name: str, repeatedly: bool = False) -> DataFrame:
        """Read or compute a table. With ``repeatedly``, a computed aggregate is materialized to scratch space."""
        table = self.warehouse.table(name)
        if table.exists():
            return table.read()
        if name == "star_facts":
            return self.stars
        if name == "date_series":
            return calendar(self.warehouse.spark, self.run_date)
        df = AGGREGATES[name].build(self.read("star_facts"), self.run_date)
        return materialize(df) if repeatedly else df


def publish_views(raw: DataFrame, sources: DataFrame) -> DataFrame:
    """Register the ``staging`` and ``star_union`` temp views and return the union.

    To get a single source's staging view, filter ``staging`` on its ``raw_table``.
    """
    staged = stage_stars(raw, sources)
    staged.createOrReplaceTempView("staging")
    union = star_union(staged)
    union.createOrReplaceTempView("star_union")
    return union


def build_tables(
    warehouse: Warehouse, stars: DataFrame, run_date: date
) -> dict[str, DataFrame]:
    """Publish ``stars`` as the fact table, then the calendar and aggregates. Return all six, read from storage."""
    facts = warehouse.publish(STAR_FACTS, stars)
    builders = {"date_series": partial(calendar, warehouse.spark, run_date)}
    builders |= {
        name: partial(aggregate.build, facts, run_date)
        for name, aggregate in AGGREGATES.items()
    }
    steps = {
        name: partial(_publish, warehouse, name, build)
        for name, build in builders.items()
    }
    return {"star_facts": facts} | run_concurrently(warehouse.spark, steps)


def check_tables(
    tables: CurrentTables,
    raw: DataFrame,
    sources: DataFrame,
    checks: Mapping[str, Checks] = CHECKS,
) -> DataFrame:
    """Run the checks for every staged source and every relation in ``checks`` without modifying any table."""
    staging_counts = materialize(_staging_counts(raw, sources))
    reports = [build_check_report(staging_counts, STAR_CHECKS)]
    for name, table_checks in checks.items():
        if name != "star_union":
            failure_counts = count_failures(tables.read(name), table_checks)
        elif table_checks == STAR_CHECKS:
            sums = (
                zeroifnull(F.sum(col("failures")[index]))
                for index in range(len(table_checks.tests()))
            )
            failure_counts = staging_counts.agg(array(*sums).alias("failures"))
        else:
            failure_counts = count_failures(
                star_union(stage_stars(raw, sources)), table_checks
            )
        reports.append(
            build_check_report(
                failure_counts.withColumn("relation", lit(name)), table_checks
            )
        )
    return reduce(DataFrame.unionByName, reports)


def finalize_check_report(report: DataFrame, strict: bool) -> DataFrame:
    """Materialize a check report and log a summary. With ``strict``, raise if any check failed."""
    materialized_report, metrics = materialize_with_metrics(
        report, checks=count("*"), failed=expr("count_if(NOT passed)")
    )
    summary = "{failed} of {checks} checks failed".format(**metrics)
    if metrics["failed"] and strict:
        raise ChecksFailedError(summary)
    log.log(logging.ERROR if metrics["failed"] else logging.INFO, summary)
    return materialized_report


def quarantine_incomplete(
    warehouse: Warehouse, raw: DataFrame, sources: DataFrame
) -> DataFrame:
    """Quarantine the sources' rows that would fail the staging checks, and return the valid raw rows."""
    warehouse.table(INCOMPLETE_STARS).overwrite(
        star_union(stage_stars(raw, sources)).filter(IS_INCOMPLETE)
    )
    return raw.filter(f"NOT ({IS_INCOMPLETE})")


def build_and_check(
    warehouse: Warehouse,
    raw: DataFrame,
    sources: DataFrame,
    run_date: date,
    retries: int = 0,
) -> DataFrame:
    """Build and check the models in dependency order, then write the check report.

    If an upstream dependency failed or was skipped, the model is skipped and keeps its previous version. A build
    that raises is retried up to ``retries`` times. Returns ``model, status, failed_checks, row_count``.
    """
    spark = warehouse.spark
    union = publish_views(raw, sources)

    def build_with_retries(name: str, build: Callable[[], DataFrame]) -> BuildResult:
        return run_with_retries(
            partial(_publish_checked, warehouse, name, build), retries
        )

    staging_counts, staging_metrics = materialize_with_metrics(
        _staging_counts(raw, sources),
        failed_sources=expr("count_if(array_max(failures) > 0)"),
        row_count=expr("coalesce(sum(row_count), 0)"),
    )
    results = dict.fromkeys(CHECKS, BuildResult())

    base_steps = {
        "date_series": partial(
            build_with_retries, "date_series", partial(calendar, spark, run_date)
        )
    }
    if not staging_metrics["failed_sources"]:
        # The union has the same rows and checks as staging, so it needs no separate scan.
        results["star_union"] = BuildResult(
            [0] * len(STAR_CHECKS.tests()), staging_metrics["row_count"]
        )
        base_steps["star_facts"] = partial(
            build_with_retries, "star_facts", lambda: union
        )
    results |= run_concurrently(spark, base_steps)

    aggregate_steps = {
        name: partial(
            build_with_retries,
            name,
            partial(aggregate.build, warehouse.read(STAR_FACTS), run_date),
        )
        for name, aggregate in AGGREGATES.items()
        if all(results[dependency].passed for dependency in aggregate.needs)
    }
    results |= run_concurrently(spark, aggregate_steps)

    model_counts = create_small_df(
        spark, [(name, *result) for name, result in results.items()], _COUNTS_SCHEMA
    )
    built_models = (
        name for name, result in results.items() if result.failures is not None
    )
    reports = (
        build_check_report(model_counts.filter(col("relation") == name), CHECKS[name])
        for name in built_models
    )
    warehouse.table(CHECK_REPORT).overwrite(
        reduce(
            DataFrame.unionByName,
            reports,
            build_check_report(staging_counts, STAR_CHECKS),
        )
    )
    return _model_statuses(staging_counts.unionByName(model_counts))


def _model_statuses(counts: DataFrame) -> DataFrame:
    return counts.selectExpr(
        "relation AS model",
        f"""CASE
            WHEN failures IS NULL THEN '{SKIPPED}'
            WHEN array_max(failures) > 0 THEN '{FAILED}'
            ELSE '{SUCCESS}'
        END AS status""",
        "CAST(array_size(array_remove(failures, 0L)) AS bigint) AS failed_checks",
        "row_count",
    )


def _staging_counts(raw: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``relation, failures, row_count`` per source, including empty ones. Aggregates before the join."""
    failure_counts = count_failures(raw, STAR_CHECKS, by=["repo"])
    source_counts = sources.join(failure_counts, "repo", "left")
    return source_counts.selectExpr(
        "concat('staging:', repo) AS relation",
        f"coalesce(failures, array_repeat(0L, {len(STAR_CHECKS.tests())})) AS failures",
        "coalesce(row_count, 0) AS row_count",
    )


def _publish(
    warehouse: Warehouse, name: str, build: Callable[[], DataFrame]
) -> DataFrame:
    return warehouse.publish(name, build())


def _publish_checked(
    warehouse: Warehouse, name: str, build: Callable[[], DataFrame]
) -> BuildResult:
    checks, observation = CHECKS[name], Observation()
    published = _publish(
        warehouse, name, lambda: observe_nulls(build(), checks, observation)
    )
    return BuildResult(*observed_failures(published, checks, observation))
