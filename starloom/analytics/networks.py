"""Graph analytics on repos and users: PageRank, personalized PageRank and the bipartite core."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, monotonically_increasing_id

from starloom.models.baskets import (
    audience_sizes,
    user_repo_pairs_with_min_repos,
    build_user_baskets,
)
from starloom.models.stars import star_transitions
from starloom.operators.graphs import FlowGraph, iterate
from starloom.operators.joins import lookup
from starloom.session import create_small_df
from starloom.sources.scratch import materialize, materialize_with_count, release

log = logging.getLogger(__name__)

# Virtual node that accumulates the scores of all dangling nodes. Repo IDs start at 0, so this ID cannot collide.
_DANGLING_NODE_ID = -1


def compute_pagerank(
    stars: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over repos, with an edge from each repo a user starred to the next one they starred.

    Dangling nodes distribute their score evenly across all repos. A virtual node tracks their total by receiving
    a copy of every contribution to a dangling node, so each iteration is one join and one aggregation, with no
    second pass to compute that total.
    """
    transitions = materialize(
        star_transitions(stars).groupBy("previous_repo", "repo").count()
    )
    repos, repo_count = _assign_node_ids(
        transitions.selectExpr(
            "stack(2, previous_repo, count, repo, 0L) AS (repo, departures)"
        )
        .filter("repo IS NOT NULL")
        .groupBy("repo")
        .agg(F.sum("departures").alias("departures"))
    )
    uniform_weight = 1 / max(repo_count, 1)

    transition_edges = lookup(
        transitions, repos.withColumnRenamed("repo", "previous_repo"), "previous_repo"
    )
    dangling_edges = repos.select(
        lit(_DANGLING_NODE_ID), "repo", lit(damping * uniform_weight)
    )
    weights = transition_edges.selectExpr(
        "node", "repo", f"{damping}D * count / departures AS share"
    ).union(dangling_edges)

    target_ids_expr = (
        f"IF(departures = 0, array(node, {_DANGLING_NODE_ID}), array(node))"
    )
    targets = repos.selectExpr("repo", f"explode({target_ids_expr}) AS target")
    edges, edge_count = materialize_with_count(
        lookup(weights, targets, "repo").drop("repo")
    )
    graph = FlowGraph(edges, edge_count, max_sources=repo_count + 1)

    uniform = targets.select(
        col("target").alias("node"), lit(uniform_weight).alias("score")
    )
    initial = uniform.groupBy("node").agg(F.sum("score").alias("score"))
    restart = uniform.withColumn("score", lit(uniform_weight * (1 - damping)))
    scores = iterate(
        initial, lambda scores: graph.pass_on(scores, restart), iterations, cut_every=5
    )
    return repos.join(scores, "node").select("repo", "score")


def compute_personalized_pagerank(
    stars: DataFrame, origin: str, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score each repo's proximity to ``origin`` using a random walk with restart on the user-repo graph.

    Scores propagate along user-repo edges, so no repo pairs are generated. Returns no rows if the origin has no users.
    """
    baskets = build_user_baskets(stars)
    repos, repo_count = _assign_node_ids(audience_sizes(baskets))
    origin_row = repos.filter(col("repo") == origin).first()
    if origin_row is None:
        return repos.limit(0).selectExpr("repo", "0D AS score")

    edges, edge_count = materialize_with_count(
        lookup(_collapse_single_repo_users(baskets), repos, "repo").drop("repo")
    )
    repo_user_edges = edges.selectExpr(
        "node", "user_id AS target", "stands_for / users AS share"
    )
    user_repo_edges = edges.selectExpr(
        "user_id AS node", "node AS target", f"{damping}D / user_repos AS share"
    )
    to_users = FlowGraph(repo_user_edges, edge_count, max_sources=repo_count)
    to_repos = FlowGraph(user_repo_edges, edge_count, max_sources=edge_count)

    initial = create_small_df(
        stars.sparkSession, [(origin_row.node, 1.0)], "node bigint, score double"
    )
    restart = initial.withColumn("score", lit(1 - damping))
    scores = iterate(
        initial,
        lambda scores: to_repos.pass_on(to_users.pass_on(scores), restart),
        iterations,
        cut_every=3,
    )
    return repos.join(scores, "node", "left").selectExpr(
        "repo", "coalesce(score, 0) AS score"
    )


def find_bipartite_core(
    stars: DataFrame, min_repos: int = 3, min_users: int = 10
) -> DataFrame:
    """Return the largest subgraph in which every user has at least ``min_repos`` edges and every repo ``min_users``.

    Nodes below their minimum degree are pruned until convergence. Each iteration reads only the previous one's output.
    """
    edges = user_repo_pairs_with_min_repos(build_user_baskets(stars), min_repos)
    edge_count = None
    while True:
        repo_filtered = _filter_by_min_degree(
            edges.select("user_id", "repo"), "repo", "repo_core_users", min_users
        )
        core_edges, core_edge_count = materialize_with_count(
            _filter_by_min_degree(
                repo_filtered, "user_id", "user_core_repos", min_repos
            )
        )
        release(edges)
        log.info("%d links left in the core", core_edge_count)
        if core_edge_count in (edge_count, 0):
            return core_edges.select(
                "user_id", "repo", "user_core_repos", "repo_core_users"
            )
        edges, edge_count = core_edges, core_edge_count


def _assign_node_ids(repos: DataFrame) -> tuple[DataFrame, int]:
    """Return the repos with a numeric ``node`` ID, a cheaper join key than the name, and the repo count."""
    return materialize_with_count(
        repos.withColumn("node", monotonically_increasing_id())
    )


def _collapse_single_repo_users(baskets: DataFrame) -> DataFrame:
    """Return user-repo edges, merging each repo's equivalent single-repo users into one weighted by ``stands_for``."""
    representatives = (
        user_repo_pairs_with_min_repos(baskets, 1)
        .filter("user_repos = 1")
        .groupBy("repo", "user_repos")
        .agg(expr("min(user_id) AS user_id"), expr("count(*) AS stands_for"))
    )
    return (
        user_repo_pairs_with_min_repos(baskets, 2)
        .withColumn("stands_for", lit(1))
        .unionByName(representatives)
    )


def _filter_by_min_degree(
    edges: DataFrame, key: str, degree_column: str, min_degree: int
) -> DataFrame:
    degrees = edges.groupBy(key).agg(count("*").alias(degree_column))
    return lookup(edges, degrees.filter(f"{degree_column} >= {min_degree}"), key)
