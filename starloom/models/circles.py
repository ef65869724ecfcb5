"""Summarize heavy users (those with very many repos) to avoid generating all pairs of their repos.

Repos with exactly the same heavy users form a cluster (the ``circle`` column). Two repos share the same heavy users
as their clusters do, so only clusters are paired, regardless of the number of heavy users or the cluster sizes.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from starloom.operators.cooccurrence import count_pairs, split_into_tiles, pack_pairs
from starloom.operators.joins import lookup
from starloom.sources.scratch import materialize, materialize_with_metrics, materialized


class RepoClusters(NamedTuple):
    """Non-heavy users' baskets (``ordinary``), ``repos`` (``repo, users, heavy, circle``) and cluster ``overlaps``.

    The cluster id, ``circle``, is the smallest repo name in the cluster, or null for a repo without ``heavy`` users.
    ``overlaps`` has ``circle_a, circle_b, heavy_users`` in both directions, including self-pairs; it is None if
    there are no heavy users.
    """

    ordinary: DataFrame
    repos: DataFrame
    overlaps: DataFrame | None

    def with_heavy_users(self, pairs: DataFrame) -> DataFrame:
        """Add ``heavy_users``, the number of heavy users shared by ``circle_a`` and ``circle_b``."""
        if self.overlaps is None:
            return pairs.withColumn("heavy_users", lit(0))
        return lookup(pairs, self.overlaps, ["circle_a", "circle_b"], "left").fillna(
            {"heavy_users": 0}
        )


def cluster_repos(baskets: DataFrame, tile_size: int) -> RepoClusters:
    """Cluster repos by their set of heavy users, i.e. users whose basket spans multiple tiles."""
    # An order-independent 128-bit hash of the set of heavy users.
    high, low = (
        f"lpad(hex(bit_xor(xxhash64({seed}, user_id)) FILTER (WHERE tiles > 1)), 16, '0')"
        for seed in (0, 1)
    )
    repos, metrics = materialize_with_metrics(
        baskets.selectExpr("user_id", "tiles", "explode(items) AS repo")
        .groupBy("repo")
        .agg(
            *map(
                expr,
                [
                    "count(*) AS users",
                    "count_if(tiles > 1) AS heavy",
                    f"unhex({high} || {low}) AS digest",
                ],
            )
        ),
        in_circles=count("digest"),
    )
    single_tile = baskets.filter("tiles = 1")
    if not metrics["in_circles"]:
        return RepoClusters(
            single_tile, repos.withColumnRenamed("digest", "circle"), None
        )

    cluster_ids = (
        repos.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("repo").alias("circle"))
    )
    repos = materialize(lookup(repos, cluster_ids, "digest", "left").drop("digest"))
    heavy_user_repos = lookup(
        baskets.filter("tiles > 1").selectExpr("user_id", "explode(items) AS repo"),
        repos,
        "repo",
    )
    with materialized(
        split_into_tiles(heavy_user_repos, ["user_id"], "circle", tile_size)
    ) as tiles:
        self_pairs = tiles.selectExpr("explode(items) AS a").withColumn("b", col("a"))
        pair_counts = count_pairs(pack_pairs(tiles, ["user_id"])).unionByName(
            self_pairs.groupBy("a", "b").count()
        )
        both_directions = "inline(array_distinct(array(struct(a, b), struct(b AS a, a AS b)))) AS (circle_a, circle_b)"
        return RepoClusters(
            single_tile,
            repos,
            materialize(
                pair_counts.selectExpr(both_directions, "count AS heavy_users")
            ),
        )
