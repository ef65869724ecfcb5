"""A Burkhard-Keller tree (BK-tree) for Hamming distance search over 64-bit fingerprints, stored in two arrays."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from starloom.llm.batches import concat_ranges

# Distances range from 0 to 64, so each node reserves this many edge keys for its children.
_FANOUT = 65
# Number of probes searched per batch. Each step holds at most this many entries per node of the current level.
_PROBE_BATCH_SIZE = 256


class BkTree(NamedTuple):
    """``values`` holds the nodes in level order. ``edges[i]`` is ``65 * parent + distance`` for node i, ascending."""

    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> Self:
        """Build a tree level by level from one or more distinct fingerprints."""
        values, edges = fingerprints[:1], np.array([-1])
        remaining = fingerprints[1:]
        parents = np.zeros(len(fingerprints) - 1, np.int64)
        while remaining.size:
            edge_keys = _FANOUT * parents + hamming(remaining, values[parents])
            new_edges, first_indices, child_offsets = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parents = np.delete(len(values) + child_offsets, first_indices)
            values = np.append(values, remaining[first_indices])
            edges = np.append(edges, new_edges)
            remaining = np.delete(remaining, first_indices)
        return cls(values, edges)

    def search(
        self, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices into ``probes`` and ``values`` for all pairs that differ in at most ``radius`` bits.

        By the triangle inequality, a probe at distance d from a node can match only in subtrees whose edge
        distance is between d - radius and d + radius.
        """
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            probe_indices = np.arange(
                start, min(start + _PROBE_BATCH_SIZE, len(probes))
            )
            nodes = np.zeros_like(probe_indices)
            while probe_indices.size:
                distances = hamming(probes[probe_indices], self.values[nodes])
                is_match = distances <= radius
                yield probe_indices[is_match], nodes[is_match]
                first = self.edges.searchsorted(
                    _FANOUT * nodes + np.maximum(distances - radius, 0)
                )
                counts = (
                    self.edges.searchsorted(
                        _FANOUT * nodes + np.minimum(distances + radius + 1, _FANOUT)
                    )
                    - first
                )
                probe_indices = np.repeat(probe_indices, counts)
                nodes = concat_ranges(first, counts)


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
