"""Detection of sustained changes in a repo's weekly star rate, ignoring transient spikes."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    collect_list,
    datediff,
    inline,
    lit,
    pandas_udf,
    struct,
)

from starloom.functions.dates import utc_day
from starloom.learning import rate_changes
from starloom.operators.joins import repartition_by_keys

# Pickle the module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(rate_changes)


def detect_change_points(
    stars: DataFrame, end_date: date, min_weeks: int = 13, min_factor: float = 1.5
) -> DataFrame:
    """Return one row per repo and change point, with its start date (a Monday) and the weekly rates before and after.

    Only weeks that are complete by ``end_date`` are included. Stars are aggregated to weekly counts in Spark, so
    the UDF receives only a few hundred values even for the most popular repo.
    """
    cutoff = end_date + timedelta(days=1 - (end_date.weekday() + 1) % 7)
    find_changes = rate_changes.rate_changes

    @pandas_udf(
        "array<struct<weeks_ago: int, rate_before: double, rate_after: double>>"
    )
    def change_points_udf(weeks_ago: pd.Series, counts: pd.Series) -> pd.Series:
        def detect_repo_changes(
            week_offsets: np.ndarray, star_counts: np.ndarray
        ) -> list[dict]:
            series = np.bincount(week_offsets, star_counts)[:0:-1]
            return [
                {
                    "weeks_ago": len(series) - index,
                    "rate_before": rate_before,
                    "rate_after": rate_after,
                }
                for index, rate_before, rate_after in find_changes(
                    series, min_weeks, min_factor
                )
            ]

        return pd.Series(map(detect_repo_changes, weeks_ago, counts), dtype=object)

    weekly_counts = (
        stars.select(
            "repo",
            ceil(datediff(lit(cutoff), utc_day("starred_at")) / 7).alias("weeks_ago"),
        )
        .where("weeks_ago > 0")
        .groupBy("repo", "weeks_ago")
        .count()
    )
    return (
        repartition_by_keys(weekly_counts, "repo")
        .groupBy("repo")
        .agg(collect_list(struct("weeks_ago", "count")).alias("weeks"))
        .select("repo", inline(change_points_udf("weeks.weeks_ago", "weeks.count")))
        .selectExpr(
            "repo",
            f"date_sub(DATE '{cutoff}', 7 * weeks_ago) AS turning_date",
            "IF(rate_after > rate_before, 'up', 'down') AS direction",
            "rate_before AS weekly_stars_before",
            "rate_after AS weekly_stars_after",
        )
    )
