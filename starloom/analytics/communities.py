"""Community detection for repos with overlapping audiences.

A user with k repos adds 1 / (k - 1) to the edge between each pair of them, so every user contributes a total
weight of 1 to each of their repos. Detection follows the Louvain method (Blondel et al., "Fast unfolding of
communities in large networks"): nodes are grouped, and the groups become the nodes of the next level.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, xxhash64

from starloom.models.baskets import user_repo_pairs_with_min_repos, build_user_baskets
from starloom.operators.cooccurrence import (
    TILE_SIZE,
    cooccurring_pairs,
    split_into_tiles,
)
from starloom.operators.graphs import connected_components, canonicalize_labels
from starloom.operators.joins import lookup
from starloom.operators.modularity import detect_communities
from starloom.sources.scratch import (
    materialize,
    materialize_with_count,
    materialized,
    release,
    shuffles_freed,
)

_USER_COLUMNS = ["user_id", "user_repos"]


def find_communities(
    stars: DataFrame, tolerance: float = 0.03, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the ``community`` (labelled by its minimum repo name) and community size for each repo with an audience.

    Iteration stops when the relative modularity gain falls below ``tolerance``. Every community is a
    connected subgraph, and an isolated repo forms a singleton community.
    """
    with shuffles_freed(stars.sparkSession):
        baskets = build_user_baskets(stars)
        user_repos, row_count = materialize_with_count(
            user_repo_pairs_with_min_repos(baskets, 2)
        )

        # Integer join keys are cheaper than names. A hash collision would only make two repos act as one node.
        assignments = user_repos.withColumn("node", xxhash64("repo"))
        if row_count:
            assignments = _relabel_nodes(
                assignments,
                _partition_graph(
                    build_weighted_edges(assignments, tile_size), tolerance
                ),
                "node",
            )
        components = _split_disconnected_communities(assignments)

    all_repos = baskets.selectExpr("explode(items) AS node").distinct()
    labels = all_repos.join(components, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )
    return canonicalize_labels(labels).toDF("repo", "community", "community_size")


def build_weighted_edges(
    user_nodes: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Build and materialize the exact weighted repo graph from one row per user and ``node``.

    Edges are emitted in both directions, and every node has a zero-weight self-loop. Pair generation is split
    across tasks for users with more than ``tile_size`` nodes.
    """
    self_loops = (
        user_nodes.select("node")
        .distinct()
        .selectExpr("node", "node AS target", "0D AS weight")
    )
    with materialized(
        split_into_tiles(user_nodes, _USER_COLUMNS, "node", tile_size)
    ) as tiled:
        edges = (
            cooccurring_pairs(tiled, _USER_COLUMNS)
            .groupBy("a", "b")
            .agg(expr("sum(1 / (user_repos - 1)) AS weight"))
            .selectExpr("stack(2, a, b, b, a) AS (node, target)", "weight")
        )
        return materialize(edges.unionByName(self_loops))


def _partition_graph(edges: DataFrame, tolerance: float) -> DataFrame:
    """Return each ``node`` with its community ``label`` from the final Louvain level. Releases ``edges``."""
    assignments = None
    while edges is not None:
        labels, coarsened_edges = detect_communities(edges, tolerance)
        release(edges)
        edges = coarsened_edges
        if assignments is None:
            assignments = labels.toDF("original", "node")
        else:
            assignments = _relabel_nodes(assignments, labels, "node")
    return assignments.selectExpr("original AS node", "node AS label")


def _relabel_nodes(df: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Replace each node in ``column`` with its ``label``."""
    labelled = lookup(df, labels.withColumnRenamed("node", column), column)
    return labelled.drop(column).withColumnRenamed("label", column)


def _split_disconnected_communities(assignments: DataFrame) -> DataFrame:
    """Label the connected components of each community. Splitting them can only increase modularity.

    Linking each user's repos within a community to the first by name gives the same connectivity as all pairwise edges.
    """
    min_repo_per_group = assignments.groupBy("user_id", "node").agg(
        F.min("repo").alias("target")
    )
    edges = lookup(assignments, min_repo_per_group, ["user_id", "node"]).selectExpr(
        "repo AS node", "target"
    )
    return connected_components(edges.filter("node <> target").distinct())
