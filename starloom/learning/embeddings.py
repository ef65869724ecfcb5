"""Repo embeddings, where repos starred by similar users have similar vectors.

Each repo is initialized with random signs, then iteratively set to the mean vector of its users' other repos.
This is a random projection of the repo's random walk distribution (Chen et al., "Fast and accurate network
embeddings via very sparse random projection"), with cost linear in the number of user-repo edges. Each
dimension is stored as a separate column during aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from starloom.models.baskets import (
    audience_sizes,
    user_repo_pairs_with_min_repos,
    build_user_baskets,
)
from starloom.operators.joins import lookup
from starloom.sources.scratch import materialize

_BITS_PER_HASH = 64


def compute_repo_embeddings(
    stars: DataFrame, dimensions: int = 32, hops: int = 2
) -> DataFrame:
    """Return the number of ``users`` and an L2-normalized ``embedding`` for each repo with at least one user.

    A repo that shares no users with other repos gets a zero vector, so it has no similarity to any repo.
    """
    dim_cols = [f"x{index}" for index in range(dimensions)]
    baskets = build_user_baskets(stars)
    edges = materialize(user_repo_pairs_with_min_repos(baskets, 2))

    vectors = _propagate_vectors(_with_random_signs(edges, dim_cols), dim_cols)
    for _ in range(hops - 1):
        vectors = _propagate_vectors(lookup(edges, vectors, "repo"), dim_cols)

    normalized = "transform(vector, x -> round(x / length, 6))"
    return (
        audience_sizes(baskets)
        .join(_center_vectors(vectors, dim_cols), "repo", "left")
        .withColumn(
            "length", expr("sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))")
        )
        .selectExpr(
            "repo",
            "users",
            f"IF(length > 1e-9, {normalized}, array_repeat(0D, {dimensions})) AS embedding",
        )
    )


def _with_random_signs(edges: DataFrame, dim_cols: Sequence[str]) -> DataFrame:
    """Add a column of 1 or -1 for each dimension, derived from the bits of the repo's hashes."""
    seed_bits = [divmod(index, _BITS_PER_HASH) for index in range(len(dim_cols))]
    hashes = (
        f"xxhash64(repo, {seed}) AS hash{seed}" for seed, bit in seed_bits if bit == 0
    )
    signs = (
        f"2D * getbit(hash{seed}, {bit}) - 1 AS {dim}"
        for (seed, bit), dim in zip(seed_bits, dim_cols)
    )
    return edges.selectExpr("*", *hashes).selectExpr(*edges.columns, *signs)


def _propagate_vectors(edges: DataFrame, dim_cols: Sequence[str]) -> DataFrame:
    """Propagate the repo vectors on ``edges`` one hop: average each user's other repos, then average per repo."""
    user_totals = edges.groupBy("user_id").agg(
        *(expr(f"sum({dim}) AS total_{dim}") for dim in dim_cols)
    )
    means = (
        expr(f"sum((total_{dim} - {dim}) / (user_repos - 1)) / count(*) AS {dim}")
        for dim in dim_cols
    )
    return materialize(
        lookup(edges, user_totals, "user_id")
        .groupBy("repo")
        .agg(count("*").alias("weight"), *means)
    )


def _center_vectors(vectors: DataFrame, dim_cols: Sequence[str]) -> DataFrame:
    """Return ``repo, vector`` minus the weighted mean, a shared component that would make all repos look similar."""
    centroid = vectors.selectExpr(
        *(f"coalesce(sum({dim} * weight) / sum(weight), 0)" for dim in dim_cols)
    ).first()
    offsets = ", ".join(f"{dim} - {mean!r}D" for dim, mean in zip(dim_cols, centroid))
    return vectors.selectExpr("repo", f"array({offsets}) AS vector")
