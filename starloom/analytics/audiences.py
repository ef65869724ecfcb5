"""Audience overlap between repos. A repo's audience is its set of distinct, non-null users."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, expr, lit

from starloom.models.baskets import (
    audience_sizes,
    user_repo_pairs_with_min_repos,
    build_user_baskets,
    user_count,
)
from starloom.models.circles import RepoClusters, cluster_repos
from starloom.operators.cooccurrence import (
    TILE_SIZE,
    cooccurring_pairs,
    count_pairs,
    split_into_tiles,
    pack_pairs,
)
from starloom.operators.joins import lookup, repartition_by_keys
from starloom.operators.ordering import top_per_group, with_position
from starloom.sources.scratch import materialize, materialized, shuffles_freed


def compute_owner_totals(stars: DataFrame) -> DataFrame:
    """Count stars, exact distinct users and repos at the repo, owner and overall levels."""
    pairs = (
        stars.groupBy("repo", "user_id")
        .count()
        .selectExpr("*", "substring_index(repo, '/', 1) AS owner")
    )
    per_repo = pairs.groupBy("owner", "repo").agg(
        expr("sum(count) AS stars"),
        expr("count(user_id) AS users"),
        expr("1L AS repos"),
    )

    sum_exprs = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("stars", "users", "repos")
    ]

    def roll_up(*keys: str) -> DataFrame:
        additive = per_repo.select(*keys, "stars", "repos")
        users = (
            pairs.filter("user_id IS NOT NULL")
            .select(*keys, "user_id")
            .distinct()
            .selectExpr(*keys, "1L AS users")
        )
        return (
            additive.unionByName(users, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(*sum_exprs)
        )

    levels = {"repo": per_repo, "owner": roll_up("owner"), "all": roll_up()}
    labelled = (
        totals.withColumn("level", lit(level)) for level, totals in levels.items()
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )
    return combined.select("level", "owner", "repo", "stars", "users", "repos")


def compute_pair_overlap(stars: DataFrame) -> DataFrame:
    """Compute the shared user count, Jaccard similarity and lift for each repo pair with a user in common.

    The output grows quadratically with the number of repos per user. Use ``most_similar`` to avoid this when
    only the top matches are needed.
    """
    baskets = build_user_baskets(stars)
    return (
        _join_pair_attributes(
            _count_shared_users(baskets), materialize(audience_sizes(baskets))
        )
        .withColumn("all_users", user_count(baskets).scalar())
        .selectExpr(
            "repo_a",
            "repo_b",
            "count AS shared_users",
            "users_a",
            "users_b",
            "count / (users_a + users_b - count) AS jaccard",
            "double(count) * all_users / (double(users_a) * users_b) AS lift",
        )
    )


def most_similar(
    stars: DataFrame, size: int = 10, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each repo's exact top ``size`` neighbours by Jaccard similarity of their audiences.

    Heavy users' baskets are not expanded into pairs. Among neighbours that share the same number of heavy users with
    a repo and no other users, those with the smallest audiences are the most similar, so only they are candidates.
    """
    baskets = build_user_baskets(stars, tile_size)
    repos = _index_repos(audience_sizes(baskets), ["repo"])
    clusters = cluster_repos(_encode_baskets(baskets, repos, 1, tile_size), tile_size)
    scored = _count_candidate_shared_users(
        clusters,
        (
            None
            if clusters.overlaps is None
            else _generate_heavy_user_candidates(clusters, size)
        ),
    ).selectExpr(
        "stack(2, repo_a, repo_b, repo_b, repo_a) AS (number, partner)",
        "shared_users",
        "shared_users / (users_a + users_b - shared_users) AS jaccard",
    )
    top_matches = (
        top_per_group(
            scored, ["number"], [desc("jaccard"), desc("shared_users"), "partner"], size
        )
        .transform(lookup, repos, "number")
        .transform(
            lookup,
            repos.selectExpr("number AS partner", "repo AS similar_repo"),
            "partner",
        )
    )
    return top_matches.select(
        "repo", "position", "similar_repo", "shared_users", "jaccard"
    )


def association_rules(
    stars: DataFrame, min_users: int = 10, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Mine association rules ``{A, B} -> C`` from all repo triples with at least ``min_users`` shared users.

    Repos below this minimum support are pruned before pairing, and triples are generated only from frequent pairs.
    """
    with shuffles_freed(stars.sparkSession):
        baskets = build_user_baskets(stars, tile_size)
        repos = _index_repos(
            audience_sizes(baskets).filter(f"users >= {min_users}"), ["users", "repo"]
        )
        encoded_baskets = _encode_baskets(baskets, repos, 2, tile_size)
        frequent_pairs = _find_frequent_pairs(encoded_baskets, min_users, tile_size)
        triples = _find_frequent_triples(
            encoded_baskets, frequent_pairs, min_users, tile_size
        )
    rules = triples.selectExpr(
        "users", "stack(3, x, y, z, x, z, y, y, z, x) AS (a, b, c)"
    )
    return (
        lookup(rules, frequent_pairs, ["a", "b"])
        .transform(lookup, repos.selectExpr("number AS a", "repo AS one"), "a")
        .transform(lookup, repos.selectExpr("number AS b", "repo AS other"), "b")
        .transform(
            lookup,
            repos.selectExpr("number AS c", "repo AS then_repo", "users AS audience"),
            "c",
        )
        .withColumn("all_users", user_count(baskets).scalar())
        .selectExpr(
            "least(one, other) AS repo_a",
            "greatest(one, other) AS repo_b",
            "then_repo",
            "users",
            "users / pair_users AS confidence",
            "(users / pair_users) / (audience / all_users) AS lift",
        )
    )


def _index_repos(repos: DataFrame, order_by: list[str]) -> DataFrame:
    """Index ``repo, users`` rows with a ``number`` in sort order. Integer pairs are much smaller than name pairs."""
    return materialize(
        with_position(repos, [], order_by).selectExpr(
            "repo", "users", "int(position) AS number"
        )
    )


def _encode_baskets(
    baskets: DataFrame, repos: DataFrame, min_repos: int, tile_size: int
) -> DataFrame:
    """Encode baskets with at least ``min_repos`` repos as repo indices, dropping items missing from ``repos``."""
    user_repos = lookup(
        user_repo_pairs_with_min_repos(baskets, min_repos), repos, "repo"
    )
    with materialized(user_repos.selectExpr("user_id", "number AS repo")) as encoded:
        return build_user_baskets(encoded, tile_size)


def _count_candidate_shared_users(
    clusters: RepoClusters, extra_pairs: DataFrame | None, min_users: int = 1
) -> DataFrame:
    """Compute exact ``shared_users`` counts for ``extra_pairs`` and for all pairs that share a non-heavy user.

    Only pairs with at least ``min_users`` are returned. Most others miss the threshold even after adding all heavy
    users of their first repo, so they are pruned in the task that counts them, before the next shuffle.
    """
    pairs = count_pairs(pack_pairs(clusters.ordinary, ["user_id"]))
    # Use a plain join to reuse the partitioning from the pair count.
    with_bounds = pairs.join(
        clusters.repos.selectExpr("repo AS a", "heavy").hint("shuffle_hash"), "a"
    )
    pair_counts = with_bounds.filter(f"count + heavy >= {min_users}").selectExpr(
        "a AS repo_a", "b AS repo_b", "count"
    )
    if extra_pairs is not None:
        candidates = pair_counts.unionByName(extra_pairs.withColumn("count", lit(0)))
        pair_counts = candidates.groupBy("repo_a", "repo_b").agg(
            F.sum("count").alias("count")
        )
    enriched = clusters.with_heavy_users(
        _join_pair_attributes(pair_counts, clusters.repos)
    )
    return enriched.withColumn("shared_users", expr("count + heavy_users")).filter(
        f"shared_users >= {min_users}"
    )


def _generate_heavy_user_candidates(clusters: RepoClusters, size: int) -> DataFrame:
    """For each repo and shared heavy-user count, select the ``size`` neighbours with the smallest audiences."""
    members = clusters.repos.filter("circle IS NOT NULL").drop("heavy")
    by_size = ["users", "other"]
    smallest = top_per_group(
        members.toDF("other", "users", "circle_b"), ["circle_b"], by_size, size + 1
    )
    candidates = top_per_group(
        lookup(clusters.overlaps, smallest, "circle_b"),
        ["circle_a", "heavy_users"],
        by_size,
        size + 1,
    )
    return (
        lookup(members.selectExpr("repo", "circle AS circle_a"), candidates, "circle_a")
        .filter("repo <> other")
        .selectExpr("least(repo, other) AS repo_a", "greatest(repo, other) AS repo_b")
    )


def _find_frequent_pairs(
    baskets: DataFrame, min_users: int, tile_size: int
) -> DataFrame:
    """Find repo pairs ``a < b`` whose support count (``pair_users``) is at least ``min_users``."""
    clusters = cluster_repos(baskets, tile_size)
    heavy_user_pairs = None
    if clusters.overlaps is not None:
        pairs = clusters.overlaps.filter(f"heavy_users >= {min_users}")
        for side in "ab":
            members = clusters.repos.selectExpr(
                f"repo AS repo_{side}", f"circle AS circle_{side}"
            )
            pairs = lookup(
                repartition_by_keys(pairs, *pairs.columns), members, f"circle_{side}"
            )
        heavy_user_pairs = pairs.filter("repo_a < repo_b").select("repo_a", "repo_b")
    pair_counts = _count_candidate_shared_users(clusters, heavy_user_pairs, min_users)
    return materialize(
        pair_counts.selectExpr(
            "repo_a AS a", "repo_b AS b", "shared_users AS pair_users"
        )
    )


def _find_frequent_triples(
    baskets: DataFrame, frequent_pairs: DataFrame, min_users: int, tile_size: int
) -> DataFrame:
    """Find repo triples ``x < y < z`` whose support count (``users``) is at least ``min_users``.

    Repos are indexed by ascending frequency. A candidate triple combines two of a user's frequent pairs that share
    their rarer repo. Extending from the rarest repo, which has the fewest frequent neighbours, limits the number of
    candidates. Single-tile baskets are intersected with those neighbours; only multi-tile baskets need a per-item join.
    """
    group_keys = ["user_id", "x"]
    pairs = frequent_pairs.selectExpr("a AS x", "b AS repo")
    single_tile_neighbours = (
        baskets.filter("tiles = 1")
        .selectExpr("*", "posexplode(items) AS (place, x)")
        .filter("size(items) - place > 2")
        .selectExpr(
            *group_keys,
            "tile",
            "tiles",
            "slice(items, place + 2, size(items)) AS later",
        )
        .transform(
            lookup, pairs.groupBy("x").agg(collect_list("repo").alias("partners")), "x"
        )
        .selectExpr(
            *group_keys,
            "tile",
            "tiles",
            "sort_array(array_intersect(partners, later)) AS items",
        )
    )
    user_repos = baskets.filter("tiles > 1").selectExpr(
        "user_id", "explode(items) AS repo"
    )
    candidates = lookup(user_repos.withColumnRenamed("repo", "x"), pairs, "x")
    with materialized(
        lookup(candidates, user_repos, ["user_id", "repo"], "left_semi")
    ) as matched:
        neighbours = single_tile_neighbours.unionByName(
            split_into_tiles(matched, group_keys, "repo", tile_size)
        )
        with materialized(
            neighbours.filter("size(items) > 1 OR tiles > 1")
        ) as conditional_baskets:
            triple_counts = count_pairs(
                pack_pairs(conditional_baskets, group_keys), ["x"]
            )
            return materialize(
                triple_counts.filter(f"count >= {min_users}").toDF(
                    "x", "y", "z", "users"
                )
            )


def _generate_repo_pairs(baskets: DataFrame) -> DataFrame:
    return cooccurring_pairs(baskets, ["user_id"]).toDF("user_id", "repo_a", "repo_b")


def _count_shared_users(baskets: DataFrame) -> DataFrame:
    return _generate_repo_pairs(baskets).groupBy("repo_a", "repo_b").count()


def _join_pair_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join repo ``attributes`` to both sides of each pair, suffixing the columns with ``_a`` and ``_b``."""
    for side in "ab":
        pairs = lookup(
            pairs,
            attributes.toDF(*(f"{name}_{side}" for name in attributes.columns)),
            f"repo_{side}",
        )
    return pairs
