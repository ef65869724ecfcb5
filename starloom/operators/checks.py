"""Not-null and uniqueness checks evaluated in a single pass over a relation."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, expr


class Checks(NamedTuple):
    """Data quality constraints for one relation: not-null columns and an optional unique column."""

    not_null: tuple[str, ...]
    unique: str | None = None

    def tests(self) -> list[tuple[str, str]]:
        """Return all (column, test) pairs."""
        unique_tests = [(self.unique, "unique")] if self.unique else []
        return [(column, "not_null") for column in self.not_null] + unique_tests


def count_failures(df: DataFrame, checks: Checks, by: Sequence[str] = ()) -> DataFrame:
    """Return ``row_count`` and ``failures``, an array of counts in test order, for each ``by`` group.

    A not-null test counts null rows. A uniqueness test counts the non-null values that occur more than once.
    """
    agg_exprs = {"row_count": "count(*)"}
    agg_exprs |= {
        f"_null_{column}": f"count_if({column} IS NULL)" for column in checks.not_null
    }
    if checks.unique:
        df = df.groupBy(*by, checks.unique).agg(
            *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
        )
        agg_exprs = {name: f"coalesce(sum({name}), 0)" for name in agg_exprs}
        agg_exprs["_repeated"] = (
            f"count_if({checks.unique} IS NOT NULL AND row_count > 1)"
        )
    row_count = agg_exprs.pop("row_count")
    failures = ", ".join(agg_exprs.values())
    return df.groupBy(*by).agg(
        expr(f"array({failures}) AS failures"), expr(f"{row_count} AS row_count")
    )


def observe_nulls(df: DataFrame, checks: Checks, observation: Observation) -> DataFrame:
    """Attach row and null count metrics to ``df``, collected during the write for ``observed_failures``."""
    null_counts = (
        (count("*") - count(column)).alias(f"_null_{column}")
        for column in checks.not_null
    )
    return df.observe(observation, count("*").alias("row_count"), *null_counts)


def observed_failures(
    written_df: DataFrame, checks: Checks, observation: Observation
) -> tuple[list[int], int]:
    """Return the ``failures`` and ``row_count`` of data written with ``observe_nulls``.

    Only a uniqueness test scans ``written_df``, and it reads only the unique column.
    """
    metrics = observation.get
    failures = [metrics[f"_null_{column}"] for column in checks.not_null]
    if checks.unique:
        failures += (
            count_failures(written_df, checks._replace(not_null=())).first().failures
        )
    return failures, metrics["row_count"]


def build_check_report(failure_counts: DataFrame, checks: Checks) -> DataFrame:
    """Unpivot the ``failures`` of each ``relation`` into a report with one row per test."""
    results = ", ".join(
        f"struct('{column}' AS column_name, '{test}' AS test, failures[{index}] AS failures)"
        for index, (column, test) in enumerate(checks.tests())
    )
    return failure_counts.selectExpr(
        "relation", f"inline(array({results}))"
    ).selectExpr("*", "failures = 0 AS passed")
