"""Star events: staging of the raw rows, and the coarser grains used by downstream analyses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starloom.functions.dates import local_day
from starloom.operators.joins import lookup
from starloom.operators.sequences import with_neighbours
from starloom.sources.inputs import STAR_COLUMNS

_TIMESTAMP_COLUMNS = ("starred_at", "extracted_at")


def stage_stars(raw: DataFrame, sources: DataFrame) -> DataFrame:
    """Select the source repos' raw rows, cast both time columns to timestamps and add each row's ``raw_table``.

    Nothing else is filtered or deduplicated. A single join stages all sources, regardless of their number.
    """
    columns = [
        f"CAST({name} AS timestamp) AS {name}" if name in _TIMESTAMP_COLUMNS else name
        for name in STAR_COLUMNS
    ]
    return lookup(raw.selectExpr(*columns), sources.select("repo", "raw_table"), "repo")


def star_union(staged: DataFrame) -> DataFrame:
    """Return all staged sources as one relation of star events, including duplicates."""
    return staged.select(*STAR_COLUMNS)


def daily_counts(stars: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Count rows per repo and day in ``time_zone``, omitting empty days: ``repo, starred_date, stars_on_day``.

    Even a popular repo has at most one output row per day, so window partitions over the result stay small.
    """
    return (
        stars.filter("starred_at IS NOT NULL")
        .groupBy("repo", local_day("starred_at", time_zone).alias("starred_date"))
        .agg(count("*").alias("stars_on_day"))
    )


def distinct_user_repo_pairs(stars: DataFrame) -> DataFrame:
    """Return the distinct ``user_id, repo`` pairs, excluding null user ids."""
    return stars.filter("user_id IS NOT NULL").select("user_id", "repo").distinct()


def deduplicate_stars(stars: DataFrame) -> DataFrame:
    """Return the earliest ``starred_at`` per ``user_id, repo``, excluding null user ids and timestamps."""
    return (
        stars.filter("user_id IS NOT NULL AND starred_at IS NOT NULL")
        .groupBy("user_id", "repo")
        .agg(F.min("starred_at").alias("starred_at"))
    )


def star_transitions(stars: DataFrame) -> DataFrame:
    """Return deduplicated stars with the user's ``previous_repo`` and ``previous_at`` (null for their first star)."""
    sequenced = with_neighbours(
        deduplicate_stars(stars),
        ["user_id"],
        ["starred_at", "repo"],
        ["repo", "starred_at"],
    )
    return sequenced.selectExpr(
        "user_id",
        "repo",
        "starred_at",
        "previous.repo AS previous_repo",
        "previous.starred_at AS previous_at",
    )
