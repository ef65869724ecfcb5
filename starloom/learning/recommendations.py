"""Item-based repo recommendations, learned from transitions between users' consecutive stars."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    zeroifnull,
)

from starloom.functions.dates import elapsed_days, utc_midnight
from starloom.models.stars import star_transitions
from starloom.operators.cooccurrence import split_into_tiles
from starloom.operators.joins import lookup, repartition_by_keys
from starloom.operators.ordering import top_per_group, with_position
from starloom.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    materialized,
    release,
    shuffles_freed,
)

# Half-life of a star's recency weight (the heat column).
_HALF_LIFE_DAYS = 180

# Recency weights and votes are fixed-point integers, so that their sums don't depend on row order.
_RECENCY_WEIGHT_SCALE = 10_000
_VOTE_SCALE = 1_000_000_000

# Number of transitions at which a repo's votes for its neighbours reach half their full weight.
_SHRINKAGE = 20
# Weight of global popularity, relative to a weight of up to 1 for each repo that the user has starred.
_POPULARITY_WEIGHT = 0.25


class Model(NamedTuple):
    """A trained recommender: ``starred`` (``user_id, repo``), ``repos`` (``repo, candidate, bonus``) and ``votes``.

    A repo's ``candidate`` id is its rank by recency weight, which is compact and acts as a tiebreaker. The
    votes (``repo, candidate, vote``) are item-to-item weights stored as positive integers.
    """

    starred: DataFrame
    repos: DataFrame
    repo_count: int
    votes: DataFrame


def recommendations(stars: DataFrame, cutoff: date, size: int = 10) -> DataFrame:
    """Return the top ``size`` unstarred repos per user, considering only users and repos seen before ``cutoff``.

    A candidate's score is the sum of its votes from the user's repos, plus a popularity bonus. The results are
    identical to scoring every repo, but only shortlisted candidates are scored, and only once for all users
    with the same set of repos.
    """
    with shuffles_freed(stars.sparkSession):
        model = learn(stars, cutoff)
        user_baskets, basket_items = _deduplicate_baskets(
            _encode_repos(model.starred, model)
        )
        bonuses = model.repos.selectExpr("candidate", "int(bonus) AS bonus")
        votes = materialize(
            lookup(_encode_repos(model.votes, model), bonuses, "candidate")
        )
        thresholds = _compute_pruning_thresholds(model, basket_items, votes, size)
        shortlist = _shortlist_candidates(
            model, lookup(basket_items, thresholds, "basket"), votes, size
        )
        top_k = top_per_group(
            _compute_final_scores(shortlist, votes),
            ["basket"],
            [desc("points"), "candidate"],
            size,
        )
        basket_recs = materialize(
            lookup(top_k, model.repos, "candidate").select(
                "basket", "position", "repo", "points"
            )
        )
        release(model.votes, basket_items, votes, thresholds, shortlist)
    user_recs = lookup(user_baskets, basket_recs, "basket")
    return user_recs.select(
        "user_id", "position", "repo", (col("points") / _VOTE_SCALE).alias("score")
    )


def learn(stars: DataFrame, cutoff: date) -> Model:
    """Train item-to-item weights between consecutively starred repos, in both directions, boosting trending repos.

    Using only consecutive stars keeps the cost linear: there is no self-join across users or a user's repos.
    """
    weight = 1 + floor(
        _RECENCY_WEIGHT_SCALE
        * F.pow(0.5, elapsed_days("starred_at", utc_midnight(cutoff)) / _HALF_LIFE_DAYS)
    )
    history, totals = materialize_with_metrics(
        star_transitions(stars.filter(col("starred_at") < utc_midnight(cutoff))).select(
            "user_id", "repo", "previous_repo", weight.alias("heat")
        ),
        stars=count("*"),
        heat=expr("coalesce(sum(heat), 1)"),
    )
    repos, repo_count = materialize_with_count(
        _rank_repos(history, totals["stars"], totals["heat"])
    )
    return Model(
        history.select("user_id", "repo"),
        repos,
        repo_count,
        materialize(_compute_votes(history, repos)),
    )


def _rank_repos(history: DataFrame, total_stars: int, total_weight: int) -> DataFrame:
    """Rank repos by recency weight, with ``bonus`` (scaled weight share) and ``momentum`` (weight share / star share)."""
    totals = history.groupBy("repo").agg(
        count("*").alias("stars"), F.sum("heat").alias("heat")
    )
    return with_position(totals, [], [desc("heat"), "repo"]).selectExpr(
        "repo",
        "position AS candidate",
        f"floor(heat / {total_weight} * {_POPULARITY_WEIGHT * _VOTE_SCALE}) AS bonus",
        f"heat / {total_weight} * {total_stars} / stars AS momentum",
    )


def _compute_votes(history: DataFrame, repos: DataFrame) -> DataFrame:
    transition_counts = (
        history.filter("previous_repo IS NOT NULL")
        .selectExpr(
            "stack(2, previous_repo, repo, repo, previous_repo) AS (origin, repo)"
        )
        .groupBy("origin", "repo")
        .count()
    )
    origin_totals = transition_counts.groupBy("origin").agg(
        F.sum("count").alias("all_steps")
    )
    return lookup(
        lookup(transition_counts, origin_totals, "origin"), repos, "repo"
    ).selectExpr(
        "origin AS repo",
        "candidate",
        f"ceil({_VOTE_SCALE} * momentum * count / (all_steps + {_SHRINKAGE})) AS vote",
    )


def _encode_repos(df: DataFrame, model: Model) -> DataFrame:
    """Replace the ``repo`` column with ``voter``, the repo's integer candidate id."""
    return lookup(
        df, model.repos.selectExpr("repo", "int(candidate) AS voter"), "repo"
    ).drop("repo")


def _deduplicate_baskets(starred: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``user_id, basket`` mapping and one row per basket item: ``basket, repos, voter, is_first``.

    A basket's id is its lowest user id. Baskets that span multiple tiles are not deduplicated.
    """
    with materialized(starred) as pairs, materialized(
        split_into_tiles(pairs, ["user_id"], "voter")
    ) as tiled:
        single_tile = tiled.filter("tiles = 1")
        multi_tile = tiled.filter("tiles > 1")
        with materialized(
            single_tile.groupBy("items").agg(F.min("user_id").alias("basket"))
        ) as deduplicated:
            large_baskets = multi_tile.groupBy("user_id").agg(
                expr("sum(size(items)) AS repos"), expr("min(items[0]) AS first")
            )
            user_baskets = lookup(single_tile, deduplicated, "items").select(
                "user_id", "basket"
            )
            baskets = deduplicated.selectExpr(
                "basket", "size(items) AS repos", "items[0] AS first", "items"
            ).union(
                lookup(multi_tile, large_baskets, "user_id").select(
                    "user_id", "repos", "first", "items"
                )
            )
            basket_items = baskets.selectExpr("*", "explode(items) AS voter")
            return (
                materialize(
                    user_baskets.union(large_baskets.select("user_id", "user_id"))
                ),
                materialize(
                    basket_items.selectExpr(
                        "basket", "repos", "voter", "voter = first AS is_first"
                    )
                ),
            )


def _compute_pruning_thresholds(
    model: Model, basket_items: DataFrame, votes: DataFrame, size: int
) -> DataFrame:
    """Return each basket's minimum vote to read (``floor``) and minimum partial score for a candidate (``need``).

    The top votes of each repo give a lower bound (``bar``) on the score of the basket's last recommendation. Votes
    are skipped when they are so small that one from every repo in the basket would sum to less than ``slack``. A
    candidate qualifies only if the remaining votes bring it within ``slack`` of the bound, which rules out those
    that have no such votes and are not among the most popular. Floors are rounded down to powers of two, so that
    many baskets share the same subset of a repo's votes.
    """
    top_votes = top_per_group(votes, ["voter"], [desc("vote"), "candidate"], size)
    basket_items = basket_items.withColumn("need", lit(0))
    basket_votes = lookup(
        basket_items, _collect_vote_arrays(top_votes, "voter"), "voter", "left"
    )
    max_tail_bonus = (
        model.repos.filter(col("candidate") > size)
        .agg(zeroifnull(F.max("bonus")))
        .scalar()
    )
    return materialize(
        _compute_partial_scores(model, basket_items, basket_votes, size)
        .withColumn("slack", greatest(floor((col("bar") - max_tail_bonus) / 2), lit(0)))
        .selectExpr(
            "basket",
            "shiftleft(1L, length(bin(slack DIV repos)) - 1) AS floor",
            "bar - slack AS need",
        )
    )


def _shortlist_candidates(
    model: Model, basket_items: DataFrame, votes: DataFrame, size: int
) -> DataFrame:
    """Return each basket's repos with skipped votes (``pending``) and possible top candidates (``leaders``)."""
    with materialized(basket_items) as items:
        vote_floors = items.groupBy("voter").agg(collect_set("floor").alias("floors"))
        votes_by_floor = repartition_by_keys(
            lookup(votes, vote_floors, "voter"), "voter"
        ).withColumn("floor", explode("floors"))
        basket_votes = lookup(
            items,
            _collect_vote_arrays(
                votes_by_floor, "voter", "floor", is_read="vote >= floor"
            ),
            ["voter", "floor"],
            "left",
        )
        prune_expr = (
            "filter(leaders, leader -> leader.points + unread >= bar) AS leaders"
        )
        return materialize(
            _compute_partial_scores(model, items, basket_votes, size).selectExpr(
                "basket", "pending", prune_expr
            )
        )


def _collect_vote_arrays(
    votes: DataFrame, *keys: str, is_read: str = "true"
) -> DataFrame:
    """Collect votes matching ``is_read`` into three parallel arrays per key. ``unread`` is the largest skipped vote."""
    array_expr = f"sort_array(collect_list(struct(int(candidate) AS candidate, vote, bonus)) FILTER (WHERE {is_read}))"
    return (
        votes.groupBy(*keys)
        .agg(
            expr(f"{array_expr} AS read"),
            expr(f"max(vote) FILTER (WHERE NOT {is_read}) AS unread"),
        )
        .selectExpr(
            *keys,
            "read.candidate AS candidates",
            "read.vote AS votes",
            "read.bonus AS bonuses",
            "unread",
        )
    )


def _compute_partial_scores(
    model: Model, basket_items: DataFrame, basket_votes: DataFrame, size: int
) -> DataFrame:
    """Compute each basket's partial scores from ``basket_votes`` and the bonuses of the most popular repos.

    ``leaders`` holds the unstarred candidates scoring at least ``need``, and ``bar`` is the lowest score among the
    top ``size``. Skipped votes from the ``pending`` repos can add at most ``unread`` to any candidate. Votes are
    shuffled as arrays and exploded only in the task that aggregates them.
    """
    # Taking the top (basket size + size) repos leaves enough candidates after excluding the basket's own.
    top_ranks_expr = (
        f"explode(sequence(1L, least(repos + {size}, {model.repo_count}))) AS candidate"
    )
    baskets = basket_items.filter("is_first").drop("voter")
    top_repos = lookup(
        baskets.select("repos").distinct().selectExpr("repos", top_ranks_expr),
        model.repos,
        "candidate",
    )
    popular = _collect_vote_arrays(
        top_repos.selectExpr("repos", "candidate", "0L AS vote", "int(bonus) AS bonus"),
        "repos",
    )

    vote_arrays = repartition_by_keys(
        basket_votes.unionByName(
            lookup(baskets, popular, "repos"), allowMissingColumns=True
        ),
        "basket",
    )
    # Index -1 is a sentinel for the starred repo itself, which excludes it from the candidates.
    exploded_votes = vote_arrays.selectExpr(
        "*",
        "explode(sequence(IF(voter IS NULL, 0, -1), coalesce(array_size(votes), 0) - 1)) AS place",
    ).selectExpr(
        "basket",
        "coalesce(get(candidates, place), voter) AS candidate",
        "get(votes, place) AS vote",
        "get(bonuses, place) AS bonus",
        "IF(place < 0, coalesce(unread, 0), NULL) AS unread",
        "need",
    )
    scores = exploded_votes.groupBy("basket", "candidate", "need").agg(
        expr("sum(vote) + max(bonus) AS points"), expr("max(unread) AS unread")
    )
    return (
        scores.filter("unread IS NOT NULL OR points >= need")
        .groupBy("basket")
        .agg(
            expr(
                "sort_array(collect_list(struct(points, candidate)) FILTER (WHERE unread IS NULL), false) leaders"
            ),
            expr(
                "collect_list(struct(candidate AS voter, unread)) FILTER (WHERE unread > 0) AS pending"
            ),
            expr("sum(unread) AS unread"),
            expr("count(unread) AS repos"),
        )
        .withColumn(
            "bar", expr(f"get(leaders, least({size}, size(leaders)) - 1).points")
        )
    )


def _compute_final_scores(shortlist: DataFrame, votes: DataFrame) -> DataFrame:
    """Add the skipped votes to get the exact score (``points``) per ``basket`` and shortlisted ``candidate``."""
    pending_pairs = shortlist.selectExpr(
        "basket", "leaders.candidate AS candidates", "inline(pending)"
    ).selectExpr("basket", "voter", "unread", "explode(candidates) AS candidate")
    skipped_votes = lookup(
        pending_pairs, votes.hint("shuffle_hash"), ["voter", "candidate"]
    ).filter("vote <= unread")
    scores = shortlist.selectExpr("basket", "inline(leaders)").union(
        skipped_votes.select("basket", "vote", "candidate")
    )
    return (
        repartition_by_keys(scores, "basket")
        .groupBy("basket", "candidate")
        .agg(F.sum("points").alias("points"))
    )
