"""Per-user baskets of distinct repos, computed once and reused across analyses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from starloom.operators.cooccurrence import TILE_SIZE, split_into_tiles
from starloom.operators.joins import lookup
from starloom.sources.scratch import materialize


def build_user_baskets(stars: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Return each non-null user's repos as ``user_id, tile, tiles, items``, splitting large baskets across rows."""
    return materialize(
        split_into_tiles(
            stars.filter("user_id IS NOT NULL"), ["user_id"], "repo", tile_size
        )
    )


def with_basket_sizes(baskets: DataFrame) -> DataFrame:
    """Add ``user_repos``, the user's repo count across all tiles. Only multi-tile baskets are shuffled."""
    single_tile = baskets.filter("tiles = 1").selectExpr(
        "*", "bigint(size(items)) AS user_repos"
    )
    multi_tile = baskets.filter("tiles > 1")
    sizes = multi_tile.groupBy("user_id").agg(expr("sum(size(items)) AS user_repos"))
    return single_tile.unionByName(lookup(multi_tile, sizes, "user_id"))


def user_repo_pairs_with_min_repos(baskets: DataFrame, min_repos: int) -> DataFrame:
    """Return ``user_id, user_repos, repo`` for every repo of the users with at least ``min_repos`` repos."""
    eligible_baskets = with_basket_sizes(baskets).filter(f"user_repos >= {min_repos}")
    return eligible_baskets.selectExpr(
        "user_id", "user_repos", "explode(items) AS repo"
    )


def audience_sizes(baskets: DataFrame) -> DataFrame:
    """Count the distinct non-null ``users`` of each repo."""
    return (
        baskets.selectExpr("explode(items) AS repo")
        .groupBy("repo")
        .agg(count("*").alias("users"))
    )


def user_count(baskets: DataFrame) -> DataFrame:
    """Return the number of distinct users as a single-row DataFrame."""
    single_tile = baskets.filter("tiles = 1").select("user_id")
    multi_tile = baskets.filter("tiles > 1").select("user_id")
    return single_tile.union(multi_tile.distinct()).agg(count("*").alias("users"))
