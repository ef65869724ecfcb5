"""Find users who starred nearly the same repos, using a set-similarity join with prefix filtering.

With each user's repos sorted by ascending popularity, two similar users must share a repo in their prefixes
(Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection"). Users are therefore joined
only on their rarest repos, which avoids pairing everyone in a popular repo's audience.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, least

from starloom.functions.bitmaps import intersection_upper_bound, bitmap_agg
from starloom.models.baskets import user_repo_pairs_with_min_repos, build_user_baskets
from starloom.operators.cooccurrence import TILE_SIZE
from starloom.operators.joins import lookup, tiled_join
from starloom.operators.ordering import with_position
from starloom.sources.scratch import materialize

_PAIR_COLUMNS = ("user_id", "other_user_id", "size", "other_size")


def lookalike_users(
    stars: DataFrame,
    min_jaccard: float = 0.6,
    min_repos: int = 5,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return all pairs of users with at least ``min_repos`` repos whose Jaccard similarity reaches ``min_jaccard``.

    There are no false negatives, and every candidate pair's shared repos are counted exactly.
    """
    threshold = Fraction(min_jaccard).limit_denominator(10_000)
    user_repos = materialize(
        user_repo_pairs_with_min_repos(
            build_user_baskets(stars), min_repos
        ).withColumnRenamed("user_repos", "size")
    )
    return (
        _generate_candidate_pairs(_rank_by_rarity(user_repos), threshold, tile_size)
        .transform(
            lookup,
            user_repos.selectExpr("user_id AS other_user_id", "repo"),
            "other_user_id",
        )
        .transform(
            lookup,
            user_repos.select("user_id", "repo"),
            ["user_id", "repo"],
            "left_semi",
        )
        .groupBy(*_PAIR_COLUMNS)
        .count()
        .filter(_meets_threshold(threshold, "count", "size", "other_size"))
        .selectExpr(
            "least(user_id, other_user_id) AS user_a",
            "greatest(user_id, other_user_id) AS user_b",
            "count AS shared_repos",
            "count / (size + other_size - count) AS jaccard",
        )
    )


def _rank_by_rarity(user_repos: DataFrame) -> DataFrame:
    """Add the repo's ``audience``, the user's repo bitmap, and the inclusive suffix length in rarest-first order."""
    audiences = user_repos.groupBy("repo").agg(count("*").alias("audience"))
    bitmaps = user_repos.groupBy("user_id").agg(bitmap_agg("repo").alias("bits"))
    enriched = lookup(user_repos, bitmaps, "user_id").transform(
        lookup, audiences, "repo"
    )
    ranked = with_position(enriched, ["user_id"], ["audience", "repo"])
    return ranked.selectExpr(*enriched.columns, "size - position + 1 AS remaining")


def _generate_candidate_pairs(
    ranked: DataFrame, threshold: Fraction, tile_size: int
) -> DataFrame:
    """Return user pairs that pass the prefix, positional and bitmap filters, with ``size >= other_size``."""
    larger = ranked.filter(
        _meets_threshold(threshold, "remaining", "size", "remaining")
    )
    smaller = ranked.filter(
        _meets_threshold(threshold, "remaining", "size", "size")
    ).withColumnsRenamed(
        {name: f"other_{name}" for name in ("user_id", "size", "bits", "remaining")}
    )
    bitmap_bound = intersection_upper_bound("size", "bits", "other_size", "other_bits")
    return (
        tiled_join(larger, smaller, ["repo"], "audience", tile_size)
        .filter("size > other_size OR (size = other_size AND user_id > other_user_id)")
        .withColumn("at_most", least("remaining", "other_remaining", bitmap_bound))
        .filter(_meets_threshold(threshold, "at_most", "size", "other_size"))
        .select(*_PAIR_COLUMNS)
        .distinct()
    )


def _meets_threshold(
    threshold: Fraction, overlap: str, size: str, other_size: str
) -> Column:
    """Check whether the Jaccard similarity reaches ``threshold``, using exact integer arithmetic."""
    return expr(
        f"{overlap} * {threshold.denominator} >= {threshold.numerator} * ({size} + {other_size} - {overlap})"
    )
