"""Connected components: reduce edges to a spanning forest in each task, then merge components across tasks."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from starloom.llm.salting import salt_column, salted_join, collect_salts
from starloom.operators.graphs import connected_components


class UnionFind:
    """Disjoint sets over a task's nodes. Reduces any number of input edges to at most one edge per node."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing the nodes at indices ``left[i]`` and ``right[i]``."""
        while True:
            left, right = self.roots[left], self.roots[right]
            roots_differ = left != right
            if not roots_differ.any():
                return
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def with_component_minimum(
    nodes: DataFrame, edges: DataFrame, value_col: str
) -> DataFrame:
    """Set each ``node``'s ``value_col`` to the minimum in its connected component of ``edges`` (``node, target``)."""
    labels = connected_components(edges).select("node", "label", salt_column("node"))
    component_minima = (
        labels.join(nodes.select("node", value_col), "node")
        .groupBy("label")
        .agg(F.min(value_col), collect_salts())
    )
    node_minima = salted_join(
        labels, component_minima.toDF("label", "minimum", "salts"), ["label"]
    ).drop("label")
    return (
        nodes.join(node_minima, "node", "left")
        .withColumn(value_col, coalesce("minimum", value_col))
        .drop("minimum")
    )
