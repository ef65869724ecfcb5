"""Modularity-based community detection on a weighted graph, optimizing all blocks of nodes in parallel.

Edges are partitioned into blocks once and never reshuffled. A sweep sends each block only the communities of its edge
endpoints. Sums are rounded to single precision so that distributed summation order doesn't affect tie-breaking.
"""

import logging
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from typing import NamedTuple

from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starloom.operators import local_moves
from starloom.operators.joins import lookup, repartition_by_keys
from starloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialized,
    release,
)

log = logging.getLogger(__name__)

# Serialize the task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(local_moves)

# A greedy search can end in a poor local optimum, so each block runs its first sweep in this many random
# orders, regardless of graph size, and keeps the best result.
_MAX_TRIALS = 24

# Fraction of nodes that may move in one sweep. It is halved after each sweep with insufficient improvement.
_INITIAL_MOVE_FRACTION = 0.75
_MIN_MOVE_FRACTION = 0.15

# Use the target block count unless the average number of edges per block would fall outside these bounds.
_TARGET_BLOCKS = 32
_MIN_BLOCK_EDGES = 20_000
_MAX_BLOCK_EDGES = 1_000_000

_EDGE_SCHEMA = "node bigint, target bigint, weight double"
_PROPOSED_MOVE_SCHEMA = "node bigint, degree double, label bigint, modularity double, wish bigint, gain double"


class Communities(NamedTuple):
    """The ``label`` of each ``node``, and the materialized community graph.

    The graph is None unless modularity is notably higher than with singleton communities.
    """

    labels: DataFrame
    merged: DataFrame | None


class _PartitionedGraph(NamedTuple):
    """The ``edges``, partitioned by source node ``block``, and the ``nodes`` with their degree and ``readers``."""

    edges: DataFrame
    nodes: DataFrame
    block_count: int

    def apply(
        self, func: Callable, labels: DataFrame, schema: str, **options: float
    ) -> DataFrame:
        """Apply ``func`` to each block's edges and their endpoints' community ``label``, ``volume`` and ``size``."""
        communities = labels.groupBy("label").agg(
            expr("float(sum(degree)) AS volume"), expr("count(*) AS size")
        )
        members = lookup(labels, communities, "label").join(
            self.nodes.select("node", "readers"), "node"
        )
        endpoints = members.selectExpr(
            "explode(readers) AS block", "node", "label", "volume", "size"
        )
        cogrouped = self.edges.groupBy("block").cogroup(
            repartition_by_keys(endpoints, "block").groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda edges, endpoints: func(edges, endpoints, **options), schema
        )


def detect_communities(edges: DataFrame, tolerance: float) -> Communities:
    """Move nodes to their best neighbouring community until the remaining gain is below the relative ``tolerance``.

    ``edges`` must have ``node, target, weight`` in both directions, with a self-loop at every node. It is read twice.
    """
    with _partition_graph(edges) as graph:
        labels, improved = _optimize_labels(graph, tolerance)
        if not improved:
            return Communities(labels.select("node", "label"), None)
        partial_edges = graph.apply(local_moves.merge_edges, labels, _EDGE_SCHEMA)
        merged = materialize(
            partial_edges.groupBy("node", "target").agg(expr("sum(weight) AS weight"))
        )
        return Communities(labels.select("node", "label"), merged)


@contextmanager
def _partition_graph(edges: DataFrame) -> Iterator[_PartitionedGraph]:
    """Persist the edges to executor disk, partitioned by block and with weights normalized to sum to 1."""
    edge_count, total_weight = edges.selectExpr("count(*)", "sum(weight)").first()
    preferred_count = min(_TARGET_BLOCKS, math.ceil(edge_count / _MIN_BLOCK_EDGES))
    block_count = max(preferred_count, math.ceil(edge_count / _MAX_BLOCK_EDGES))
    normalized = edges.selectExpr(
        f"int(pmod(xxhash64(node), {block_count})) AS block",
        "node",
        "target",
        f"float(weight / {total_weight}D) AS weight",
    )
    persisted = (
        repartition_by_keys(normalized, "block")
        .sortWithinPartitions("block")
        .persist(StorageLevel.DISK_ONLY)
    )
    # The graph is symmetric, so a node's incoming edges give both its degree and the blocks that read it.
    incoming_weights = persisted.groupBy("block", "target").agg(
        expr("sum(weight) AS weight")
    )
    agg_exprs = expr("sum(weight) AS degree"), expr("collect_list(block) AS readers")
    try:
        with materialized(
            incoming_weights.groupBy(col("target").alias("node")).agg(*agg_exprs)
        ) as nodes:
            yield _PartitionedGraph(persisted, nodes, block_count)
    finally:
        persisted.unpersist()


def _optimize_labels(
    graph: _PartitionedGraph, tolerance: float
) -> tuple[DataFrame, bool]:
    """Return ``node, degree, label`` and whether it improves on singleton communities by more than the tolerance.

    Concurrent moves can lower modularity, so each sweep scores its input assignment and the best one is returned.
    """
    labels = graph.nodes.selectExpr("node", "degree", "node AS label")
    sweep_results = []
    history = []
    move_fraction = _INITIAL_MOVE_FRACTION

    for sweep in count():
        options = {
            "trials": 1 if sweep else _MAX_TRIALS,
            "move_share": move_fraction,
            "tolerance": tolerance,
            "seed": sweep,
        }
        proposed_moves, metrics = materialize_with_metrics(
            graph.apply(
                local_moves.sweep,
                labels,
                _PROPOSED_MOVE_SCHEMA,
                blocks=graph.block_count,
                **options,
            ),
            modularity=F.round(F.sum("modularity"), 9),
            left_to_gain=F.sum("gain") / move_fraction,
        )
        modularity = metrics["modularity"]
        log.info("Sweep %d: modularity %.4f", sweep, modularity)
        if not _improves(max(history, default=-math.inf), modularity, tolerance):
            move_fraction /= 2
        sweep_results.append(proposed_moves)
        history.append(modularity)
        # Always try the first sweep's moves, so small, closely connected communities merge even if the gain is tiny.
        min_gain = tolerance * max(modularity, 0) if sweep else 0
        if metrics["left_to_gain"] <= min_gain or move_fraction < _MIN_MOVE_FRACTION:
            break
        labels = proposed_moves.selectExpr("node", "degree", "wish AS label")

    best = sweep_results.pop(history.index(max(history)))
    release(*sweep_results)
    return best.select("node", "degree", "label"), _improves(
        history[0], max(history), tolerance
    )


def _improves(before: float, after: float, tolerance: float) -> bool:
    return after - before > tolerance * abs(after) + 1e-12
