"""Detect accounts that repeatedly star the same repos at nearly the same time, a sign of purchased stars."""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, lit, xxhash64

from starloom.functions.bitmaps import intersection_upper_bound, bitmap_agg
from starloom.functions.dates import MICROS_PER_SECOND, elapsed_micros, time_slot
from starloom.models.stars import deduplicate_stars
from starloom.operators.cooccurrence import TILE_SIZE
from starloom.operators.graphs import connected_components, canonicalize_labels
from starloom.operators.joins import lookup, tiled_join
from starloom.operators.ordering import top_per_group
from starloom.sources.scratch import materialize, materialize_with_metrics

_CELL_KEY = ["repo", "centre"]
# The number of stars sampled per dense cell to pick an iteration's probe users, and the maximum fraction of
# comparisons that may remain for sampling to continue. Neither affects the result.
_PROBE_COUNT = 6
_SHARE_THRESHOLD = 0.8


def lockstep_pairs(
    stars: DataFrame,
    within_seconds: int = 300,
    min_repos: int = 3,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return exactly the user pairs whose stars are at most ``within_seconds`` apart on at least ``min_repos`` repos.

    A full self-join is infeasible for viral repos, so this uses prefix filtering: excluding each user's
    ``min_repos - 1`` stars in the densest cells still leaves at least one match for every qualifying pair.
    The excluded stars are then looked up only for the candidate pairs.
    """
    sides = _SearchSides(stars, within_seconds, min_repos, tile_size)
    return sides.pairs(sides.searching, sides.searched, _CELL_KEY, "user_a < user_b")


def rings(
    stars: DataFrame,
    within_seconds: int = 300,
    min_repos: int = 3,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Assign each user in ``lockstep_pairs`` to a connected component, identified by its smallest user ID.

    Avoids enumerating every pair in a ring. Within each cell (a repo's stars around one time slot), users in the
    largest known component are not compared with each other. While many comparisons remain, a few sampled users
    per cell are probed first, which connects most of a large ring at a cost linear in its size. A final
    iteration runs all remaining comparisons.
    """
    sides = _SearchSides(stars, within_seconds, min_repos, tile_size)
    labels = sides.searched.selectExpr("user_b AS node", "user_b AS label").limit(0)
    prev_comparisons = math.inf
    for iteration in count():
        probe, build, comparisons, probe_rows = _build_cross_component_keys(
            sides, labels
        )
        is_last = (
            comparisons <= tile_size * probe_rows
            or comparisons > _SHARE_THRESHOLD * prev_comparisons
        )
        if not is_last:
            sort_key = xxhash64("user_a", lit(iteration))
            sample = top_per_group(
                probe.filter(f"outside AND crowd > {tile_size}"),
                _CELL_KEY,
                [sort_key],
                _PROBE_COUNT,
            )
            probe = lookup(
                probe, sample.select("user_a").distinct(), "user_a", "left_semi"
            )
        predicate = (
            "label_a <> label_b AND user_a < user_b"
            if is_last
            else "label_a <> label_b"
        )
        edges = sides.pairs(probe, build, [*_CELL_KEY, "to_outside"], predicate).select(
            "user_a", "user_b"
        )
        labels = materialize(
            connected_components(edges.union(labels).toDF("node", "target"))
        )
        prev_comparisons = comparisons
        if is_last:
            return canonicalize_labels(labels).toDF("user_id", "ring_id", "ring_size")


def find_ring_targets(stars: DataFrame, members: DataFrame) -> DataFrame:
    """Return repos starred by over half of a ring's ``members``, with the time range and the ring's share of stars."""
    deduplicated = deduplicate_stars(stars)
    targets = (
        lookup(deduplicated, members, "user_id")
        .groupBy("ring_id", "ring_size", "repo")
        .agg(
            expr("count(*) AS ring_stars"),
            expr("min(starred_at) AS first_at"),
            expr("max(starred_at) AS last_at"),
        )
        .filter("2 * ring_stars > ring_size")
    )
    totals = deduplicated.groupBy("repo").agg(F.count("starred_at").alias("stars"))
    return lookup(targets, totals, "repo").selectExpr(
        *targets.columns, "ring_stars / stars AS share_of_repo"
    )


class _SearchSides:
    """The probe side (``searching``, for ``user_a``) and build side (``searched``, for ``user_b``) of the self-join."""

    def __init__(
        self, stars: DataFrame, within_seconds: int, min_repos: int, tile_size: int
    ):
        if min_repos < 2:
            raise ValueError("Lockstep takes at least two repos")
        bucketed = _filter_candidate_users(
            _bucket_candidate_stars(stars, within_seconds, min_repos), min_repos
        )
        unique_stars = bucketed.filter("slot = centre").drop("slot")
        partner_columns = ["user_id AS user_b", "repo", "starred_at AS partner_at"]
        bitmap_columns = ["size AS partner_size", "bits AS partner_bits"]
        self.searching = _apply_prefix_filter(
            unique_stars, min_repos - 1
        ).withColumnRenamed("user_id", "user_a")
        self.searched = bucketed.selectExpr(
            *partner_columns, "centre", "crowd", *bitmap_columns
        )
        self._partner_stars = unique_stars.selectExpr(*partner_columns)
        self._coincide = (
            F.abs(elapsed_micros("starred_at", "partner_at"))
            <= within_seconds * MICROS_PER_SECOND
        )
        self._min_repos = min_repos
        self._tile_size = tile_size

    def pairs(
        self, probe: DataFrame, build: DataFrame, join_keys: list[str], predicate: str
    ) -> DataFrame:
        """Join both sides on ``join_keys`` and return the lockstep pairs that satisfy ``predicate``."""
        candidates = (
            tiled_join(probe, build, join_keys, "crowd", self._tile_size)
            .filter(self._coincide & expr(predicate))
            .filter(
                intersection_upper_bound("size", "bits", "partner_size", "partner_bits")
                >= self._min_repos
            )
            .groupBy("user_a", "user_b", "held_back")
            .agg(
                expr("count(*) AS repos"),
                expr("min(least(starred_at, partner_at)) AS first_at"),
                expr("max(greatest(starred_at, partner_at)) AS last_at"),
            )
        )
        return (
            candidates.selectExpr("*", "inline(held_back)")
            .transform(lookup, self._partner_stars, ["user_b", "repo"], "left")
            .withColumn("hit", self._coincide)
            .groupBy("user_a", "user_b")
            .agg(
                expr("max(repos) + count_if(hit) AS repos"),
                expr(
                    "min(IF(hit, least(first_at, starred_at, partner_at), first_at)) AS first_at"
                ),
                expr(
                    "max(IF(hit, greatest(last_at, starred_at, partner_at), last_at)) AS last_at"
                ),
            )
            .filter(f"repos >= {self._min_repos}")
        )


def _build_cross_component_keys(
    sides: _SearchSides, labels: DataFrame
) -> tuple[DataFrame, DataFrame, float, int]:
    """Add a join key to both sides that excludes pairs within a cell's largest component.

    Build rows are keyed by whether they are outside that component (``to_outside``). Probe rows inside it match
    only build rows outside it. Returns both sides, the number of remaining comparisons and the probe row count.
    """

    def with_component_label(stars: DataFrame, side: str) -> DataFrame:
        joined = lookup(
            stars.drop("crowd"),
            labels.toDF(f"user_{side}", "label"),
            f"user_{side}",
            "left",
        )
        return joined.withColumn(
            f"label_{side}", coalesce("label", f"user_{side}")
        ).drop("label")

    build = with_component_label(sides.searched, "b")
    cell_stats = materialize(
        build.groupBy(*_CELL_KEY, "label_b")
        .count()
        .groupBy(_CELL_KEY)
        .agg(
            expr("max(struct(count, label_b AS label)) AS largest"),
            expr("sum(count) - max(count) AS others"),
        )
    )
    rows_per_key = expr("IF(to_outside, others, largest.count)")
    build = lookup(build, cell_stats, _CELL_KEY).withColumn(
        "to_outside", expr("label_b <> largest.label")
    )
    probe, metrics = materialize_with_metrics(
        lookup(with_component_label(sides.searching, "a"), cell_stats, _CELL_KEY)
        .selectExpr(
            "*",
            "label_a <> largest.label AS outside",
            "explode(array(true, false)) AS to_outside",
        )
        .withColumn("crowd", rows_per_key)
        .filter("(outside OR to_outside) AND crowd > 0")
        .drop("largest", "others"),
        meetings=expr("coalesce(sum(double(crowd)), 0)"),
        searchers=F.count("*"),
    )
    build = build.withColumn("crowd", rows_per_key).drop("largest", "others")
    return probe, build, metrics["meetings"], metrics["searchers"]


def _bucket_candidate_stars(
    stars: DataFrame, within_seconds: int, min_repos: int
) -> DataFrame:
    """Replicate each candidate star to its own time slot and any non-empty adjacent slot (``centre``).

    ``crowd`` counts the repo's stars in and adjacent to that slot. Isolated stars and users with fewer than
    ``min_repos`` stars are dropped.
    """
    deduplicated = deduplicate_stars(stars)
    eligible_users = (
        deduplicated.groupBy("user_id")
        .agg(F.count("starred_at").alias("repos"))
        .filter(f"repos >= {min_repos}")
    )
    replicated = (
        lookup(deduplicated, eligible_users, "user_id", "left_semi")
        .withColumn("slot", time_slot("starred_at", within_seconds))
        .withColumn("centre", expr("explode(array(slot - 1, slot, slot + 1))"))
    )
    cell_sizes = (
        replicated.groupBy("repo", "centre")
        .agg(expr("count(*) AS crowd"), expr("bool_or(slot = centre) AS occupied"))
        .filter("occupied AND crowd > 1")
        .drop("occupied")
    )
    return materialize(lookup(replicated, cell_sizes, ["repo", "centre"]))


def _filter_candidate_users(bucketed: DataFrame, min_repos: int) -> DataFrame:
    """Keep users with at least ``min_repos`` remaining stars, and add their repo count (``size``) and bitmap."""
    user_stats = (
        bucketed.filter("slot = centre")
        .groupBy("user_id")
        .agg(F.count("*").alias("size"), bitmap_agg("repo").alias("bits"))
    )
    return materialize(
        lookup(bucketed, user_stats.filter(f"size >= {min_repos}"), "user_id")
    )


def _apply_prefix_filter(stars: DataFrame, suffix_length: int) -> DataFrame:
    """Move each user's ``suffix_length`` stars in the densest cells to a ``held_back`` array on the remaining rows."""
    suffixes = (
        top_per_group(stars, ["user_id"], [desc("crowd"), "repo"], suffix_length)
        .groupBy("user_id")
        .agg(expr("sort_array(collect_list(struct(repo, starred_at))) AS held_back"))
    )
    return lookup(stars, suffixes, "user_id").filter(
        "NOT array_contains(held_back.repo, repo)"
    )
