"""Forecasts of each repo's monthly stars by exponential smoothing."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, expr, lit

from starloom.analytics.growth import count_monthly_stars
from starloom.functions.dates import month_number
from starloom.sources.scratch import materialize

# Candidate decay factors (fraction of weight retained per month). Ties go to the first one listed.
DECAYS = (0.8, 0.9, 0.7, 0.5, 0.3)


def monthly_forecasts(stars: DataFrame, cutoff: date, months: int = 3) -> DataFrame:
    """Return forecast and actual stars per repo for ``months`` months, starting with the month of ``cutoff``.

    Only repos starred before that month are included. Smoothing uses the square roots of the monthly counts to
    limit the effect of one viral month. The decay is selected by backtesting on the last months before the cutoff.
    """
    first_month = cutoff.replace(day=1)
    counts = materialize(
        count_monthly_stars(stars).withColumn(
            "month", month_number("date_month") - month_number(lit(first_month))
        )
    )
    return _compute_forecasts(
        counts, [_select_best_decay(counts, months)], months
    ).select(
        "repo",
        add_months(lit(first_month), "ahead").alias("date_month"),
        "actual_stars",
        expr("round(levels[0], 6) AS forecast_stars"),
    )


def _select_best_decay(counts: DataFrame, months: int) -> float:
    """Return the decay with the lowest absolute error in a backtest with the cutoff moved back by ``months``."""
    history = counts.filter("month < 0").withColumn("month", col("month") + months)
    error_exprs = (
        f"round(coalesce(sum(abs(levels[{index}] - actual_stars)), 0), 3)"
        for index in range(len(DECAYS))
    )
    errors = (
        _compute_forecasts(history, DECAYS, months).selectExpr(*error_exprs).first()
    )
    return DECAYS[errors.index(min(errors))]


def _compute_forecasts(
    counts: DataFrame, decays: Sequence[float], months: int
) -> DataFrame:
    """Return actual stars per repo and month ``ahead``, with one level per decay fitted on data before month 0."""
    # Months without stars have no row but still count towards the total weight, which is a geometric series.
    levels = ", ".join(
        f"pow(sum(sqrt(stars) * pow({decay}, -month - 1)) FILTER (WHERE month < 0)"
        f" * (1 - {decay}) / nullif(1 - pow({decay}, -min(month)), 0), 2)"
        for decay in decays
    )
    actuals = ", ".join(
        f"sum(IF(month = {offset}, stars, 0))" for offset in range(months)
    )
    return (
        counts.groupBy("repo")
        .agg(
            expr("min(month) < 0 AS known"),
            expr(f"array({levels}) AS levels"),
            expr(f"array({actuals}) AS actuals"),
        )
        .filter("known")
        .selectExpr("repo", "levels", "posexplode(actuals) AS (ahead, actual_stars)")
    )
