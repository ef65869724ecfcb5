"""Iterative graph operators built from joins and aggregates."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    least,
    lit,
    struct,
    xxhash64,
)

from starloom.operators.joins import lookup
from starloom.sources.scratch import materialize, materialize_with_count, release

log = logging.getLogger(__name__)

# Maximum rows to broadcast per iteration. Each row has two or three numeric columns.
MAX_BROADCAST_EDGES = 150_000
MAX_BROADCAST_SCORES = 1_000_000


def iterate(
    initial: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    iterations: int,
    cut_every: int,
) -> DataFrame:
    """Apply ``step`` repeatedly, truncating lineage to bound planning time and recomputation after executor loss."""
    state, checkpoints = initial, []
    for iteration in range(iterations):
        if iteration and iteration % cut_every == 0:
            state = materialize(state)
            release(*checkpoints)
            checkpoints = [state]
        state = step(state)
    return state


class FlowGraph(NamedTuple):
    """Edges (``node, target, share``) between numeric node ids, with upper bounds on the edge and source counts."""

    edges: DataFrame
    max_edges: int
    max_sources: int

    def pass_on(
        self, scores: DataFrame, extra_scores: DataFrame | None = None
    ) -> DataFrame:
        """Propagate ``scores`` (``node, score``) along the edges and sum them per target, plus any ``extra_scores``.

        The join strategy is chosen from the bounds, since the planner's size estimates are unreliable inside a
        loop. Nodes with no contributions are omitted.
        """
        if self.max_edges <= MAX_BROADCAST_EDGES:
            joined = scores.join(broadcast(self.edges), "node")
        elif self.max_sources <= MAX_BROADCAST_SCORES:
            joined = self.edges.join(broadcast(scores), "node")
        else:
            joined = lookup(self.edges, scores.hint("merge"), "node")
        contributions = joined.selectExpr("target AS node", "score * share AS score")
        if extra_scores is not None:
            contributions = contributions.unionByName(extra_scores)
        return contributions.groupBy("node").agg(expr("sum(score) AS score"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` of the undirected ``edges`` (``node, target``) its component's representative as ``label``.

    Each pass labels every node with the minimum of itself and its neighbours, then contracts nodes sharing a label.
    Once a pass fails to halve the edge count, as on an ordered chain, each later pass ranks nodes by a new hash,
    which shrinks any graph by a constant factor on average (Bögeholz, Brand and Todor, "In-database connected
    component analysis"). The number of passes is therefore logarithmic.
    """
    pass_labels: list[DataFrame] = []
    edges, edge_count = materialize_with_count(edges.select("node", "target"))
    halved = True
    while edge_count or not pass_labels:
        labels = materialize(
            _label_by_min_neighbour(edges, seed=None if halved else len(pass_labels))
        )
        pass_labels.append(labels)
        contracted, contracted_count = materialize_with_count(
            _contract_edges(edges, labels)
        )
        release(edges)
        halved = halved and 2 * contracted_count <= edge_count
        edges, edge_count = contracted, contracted_count
        log.info("Components, pass %d: %d edges left", len(pass_labels), edge_count)

    labels = pass_labels.pop()
    for previous in reversed(pass_labels):
        resolved = labels.selectExpr("node AS label", "label AS final_label")
        labels = lookup(previous, resolved, "label", "left").selectExpr(
            "node", "coalesce(final_label, label) AS label"
        )
    return labels


def canonicalize_labels(labels: DataFrame) -> DataFrame:
    """Replace each node's ``label`` with the ``smallest`` node in its group and the group's ``size``."""
    groups = labels.groupBy("label").agg(
        expr("min(node) AS smallest"), expr("count(*) AS size")
    )
    return lookup(labels, groups, "label").select("node", "smallest", "size")


def _label_by_min_neighbour(edges: DataFrame, seed: int | None) -> DataFrame:
    """Label each node with the minimum of itself and its neighbours, ranked by seeded hash, or by id if unseeded."""
    ranks = (
        struct(
            (lit(0) if seed is None else xxhash64(column, lit(seed))).alias("lot"),
            col(column).alias("id"),
        )
        for column in ("node", "target")
    )
    endpoints = edges.select(
        least(*ranks).alias("rank"), explode(array("node", "target")).alias("node")
    )
    return endpoints.groupBy("node").agg(expr("min(rank).id AS label"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Contract nodes that share a label and return the distinct edges, excluding self-loops."""
    for endpoint in ("node", "target"):
        edges = lookup(
            edges,
            labels.selectExpr(f"node AS {endpoint}", f"label AS {endpoint}_label"),
            endpoint,
        )
    return (
        edges.filter("node_label <> target_label")
        .selectExpr(
            "least(node_label, target_label) AS node",
            "greatest(node_label, target_label) AS target",
        )
        .distinct()
    )
