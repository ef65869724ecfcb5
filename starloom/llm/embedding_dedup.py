"""Exact near-duplicate vector search using an epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel).

Unit vectors have cosine similarity >= t if and only if their distance is at most epsilon = sqrt(2 - 2t). Vectors
are sorted by their cell in a grid of width epsilon over the leading principal axes. The sorted sequence is then
self-joined recursively: a pair of intervals is pruned if their bounding boxes are more than epsilon apart, and
split otherwise. Projection never increases distances, so no match is missed. Spark joins recurse down to block
pairs, and each pair's task continues down to short runs. There, the leading axes give an upper bound on each
cosine similarity, and only the remaining candidates are compared in all dimensions.

Pruning effectiveness depends on the data. The join is close to linear when vectors span several cells along
their leading axes, and quadratic when they are uniformly distributed in many dimensions.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from starloom.llm.batches import concat_ranges, slice_batches
from starloom.llm.components import UnionFind, with_component_minimum
from starloom.llm.corpus import DIGEST_COLUMNS, digest
from starloom.llm.salting import salt_column, salted_join, collect_salts
from starloom.operators.joins import lookup, repartition_by_keys
from starloom.operators.ordering import with_position
from starloom.session import create_small_df
from starloom.sources.scratch import materialize, materialize_with_count, release

# Number of subintervals per split in Spark, and the run length at which a task stops splitting.
_FANOUT = 8
_RUN_LENGTH = 256
# Added to epsilon so that rounding errors in the projection cannot prune a matching pair.
_TOLERANCE = 1e-6
# Number of axes used for the cosine similarity upper bound, and that bound's tolerance for float32 rounding.
_BOUNDING_AXES = 31
_BOUND_TOLERANCE = 1e-4
# Approximate maximum elements per block, and minimum vectors per block when shrinking blocks for parallelism.
_MAX_BLOCK_ELEMENTS = 4 << 20
_SMALL_BLOCK_SIZE = 8192

_IS_FINITE_NONZERO = (
    "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
)


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    grid_axes: int = 12,
    block_size: int | None = None,
) -> DataFrame:
    """Group ``vectors`` (``vec_id, embedding``) whose double-precision cosine similarity is at least ``threshold``.

    For each row, returns ``vec_id``, ``n_links`` (the number of other rows it matches directly), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether that id is its own). Each task holds two
    blocks of ``block_size`` vectors, set by ``choose_block_size`` by default; this does not affect the result.
    Vectors are deduplicated before the join, and matching pairs are counted within each task, never materialized.

    Vectors that are null, empty, zero or contain a null or non-finite value have no matches, and only vectors of
    the same dimension are compared. Duplicate rows and rows with duplicate or null ids are each counted and
    returned; a component with only null ids has a null ``component_id``. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    hashed_vectors = (
        vectors.select("vec_id", col("embedding").alias("vector"))
        .withColumn("vector", expr(f"if({_IS_FINITE_NONZERO}, vector, NULL)"))
        .select("vec_id", "vector", *digest("vector"), salt_column("vec_id"))
    )
    deduplicated = (
        hashed_vectors.filter("vector IS NOT NULL")
        .groupBy(*DIGEST_COLUMNS, "vector")
        .agg(
            F.count("*").alias("copies"),
            F.min("vec_id").alias("smallest_id"),
            collect_salts(),
        )
    )
    epsilon = math.sqrt(2 - 2 * threshold) + _TOLERANCE
    distinct_vectors, count = materialize_with_count(deduplicated)
    axes = compute_principal_axes(
        distinct_vectors.select("vector"), max(grid_axes, _BOUNDING_AXES)
    )
    block_size = block_size or choose_block_size(
        count, len(axes), hashed_vectors.sparkSession.sparkContext.defaultParallelism
    )
    nodes = materialize(
        _assign_grid_order(distinct_vectors, epsilon, axes[:, :grid_axes])
    )
    nodes = nodes.withColumn("block", expr(f"node DIV {block_size}"))
    release(distinct_vectors)

    block_pairs = find_candidate_block_pairs(
        nodes, math.ceil(count / block_size), epsilon
    )
    matches = materialize(_join_blocks(nodes, block_pairs, axes, threshold, epsilon))
    degrees = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    components = with_component_minimum(
        nodes, matches.filter("node <> target"), "smallest_id"
    ).join(degrees, "node", "left")
    components = components.select(
        *DIGEST_COLUMNS,
        "salts",
        "smallest_id",
        expr("copies - 1 + zeroifnull(partners) AS n_links"),
    )
    return (
        salted_join(hashed_vectors.drop("vector"), components, DIGEST_COLUMNS, "left")
        .selectExpr(
            "vec_id",
            "zeroifnull(n_links) AS n_links",
            "coalesce(smallest_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def choose_block_size(count: int, width: int, cores: int) -> int:
    """Return the largest block size for ``count`` vectors that fits in a task and gives two block pairs per core.

    Each block is shuffled once per nearby block, so larger blocks reduce shuffle volume.
    """
    size_for_parallelism = max(
        math.ceil(count / math.ceil(2 * math.sqrt(cores))), _SMALL_BLOCK_SIZE
    )
    return min(
        size_for_parallelism, math.ceil(_MAX_BLOCK_ELEMENTS / (width + _BOUNDING_AXES))
    )


def find_candidate_block_pairs(
    nodes: DataFrame, blocks: int, epsilon: float
) -> DataFrame:
    """Return the pairs of ``block`` ids (``left <= right``) whose ``coordinates`` may be within ``epsilon``."""
    extents = materialize(
        nodes.select("block", posexplode("coordinates").alias("axis", "value"))
        .groupBy("block", "axis")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
    )
    gaps_sql = "zip_with(left_box, right_box, (a, b) -> greatest(a.low - b.high, b.low - a.high, 0d))"
    within_epsilon = (
        expr(f"aggregate({gaps_sql}, 0d, (total, gap) -> total + gap * gap)")
        <= epsilon**2
    )

    span = 1
    while span < blocks:
        span *= _FANOUT
    pairs = create_small_df(nodes.sparkSession, [(0, 0)], "left bigint, right bigint")
    while span := span // _FANOUT:
        bounding_boxes = (
            extents.groupBy(expr(f"block DIV {span} AS number"), "axis")
            .agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .groupBy("number")
            .agg(sort_array(collect_list(struct("axis", "low", "high"))))
        )
        for side in ("left", "right"):
            subintervals = expr(
                f"explode(sequence({_FANOUT} * `{side}`, {_FANOUT} * `{side}` + {_FANOUT - 1}))"
            )
            pairs = pairs.withColumn(side, subintervals).join(
                bounding_boxes.toDF(side, f"{side}_box"), side
            )
        pairs = materialize(
            pairs.filter((col("left") <= col("right")) & within_epsilon).select(
                "left", "right"
            )
        )
    return pairs


def _assign_grid_order(
    distinct_vectors: DataFrame, epsilon: float, axes: np.ndarray
) -> DataFrame:
    """Add ``coordinates`` (the projection onto ``axes``) and ``node`` (the zero-based index in grid cell order)."""

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        coordinates = _normalize_vectors(vectors, len(axes)) @ axes
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * axes.shape[1], coordinates.ravel()
        )

    cells = transform("coordinates", lambda value: floor(value / epsilon))
    projected = distinct_vectors.withColumn(
        "coordinates", project("vector")
    ).withColumn("cells", cells)
    ordered = with_position(projected, [], ["cells", *DIGEST_COLUMNS])
    return ordered.withColumn("node", col("position") - 1).drop(
        "cells", "position", "group_size"
    )


def compute_principal_axes(vectors: DataFrame, count: int) -> np.ndarray:
    """Return the leading principal axes as matrix columns, using the most common vector dimension.

    All vectors contribute, but the scatter matrix is accumulated through a random projection to keep its size
    linear in the dimension. The axes are approximate when the dimension exceeds that of the projection. They
    remain orthonormal, which is all the join needs to be exact.
    """
    most_common = (
        vectors.groupBy(size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    if most_common is None:
        return np.ones((1, 1))
    width = most_common["length"]
    projection = np.linalg.qr(
        np.random.default_rng(0).normal(size=(width, 2 * count + 2))
    ).Q
    shape = (width + 1, projection.shape[1] + 1)

    def sum_products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in slice_batches(batches, "vector"):
            unit_vectors = _normalize_vectors(batch["vector"], width)
            ones = np.ones(batch.num_rows)
            sums += np.column_stack([unit_vectors, ones]).T @ np.column_stack(
                [unit_vectors @ projection, ones]
            )
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    matrix_entries = (
        vectors.mapInArrow(sum_products, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    sums = matrix_entries.sort_by("cell").column(1).to_numpy().reshape(shape)
    scatter = sums[:-1, :-1] - np.outer(sums[:-1, -1], sums[-1, :-1]) / sums[-1, -1]
    return np.linalg.svd(scatter, full_matrices=False).U[:, :count].copy()


def _normalize_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad them to ``width``. Resizing never increases distances."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    starts = np.cumsum(lengths) - lengths
    values /= np.repeat(np.hypot.reduceat(np.abs(values), starts), lengths)
    if (lengths == width).all():
        return values.reshape(-1, width)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    columns = concat_ranges(np.zeros_like(starts), lengths)
    in_bounds = columns < width
    unit_vectors = np.zeros((len(lengths), width))
    unit_vectors[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return unit_vectors


def _join_blocks(
    nodes: DataFrame,
    block_pairs: DataFrame,
    axes: np.ndarray,
    threshold: float,
    epsilon: float,
) -> DataFrame:
    """Return each matched ``node`` per block pair, with its match count (``partners``) and local root (``target``)."""
    exploded_pairs = block_pairs.withColumn(
        "block", explode(array_distinct(array("left", "right")))
    )
    pair_vectors = lookup(
        nodes.select("block", "node", "copies", "vector"), exploded_pairs, "block"
    )

    def join_by_dimension(pair: pa.Table) -> pa.Table:
        lengths = pc.list_value_length(pair["vector"])
        dimension_groups = (
            pair.filter(pc.equal(lengths, length)).sort_by("node")
            for length in pc.unique(lengths)
        )
        return pa.concat_tables(
            _join_block_pair(group, axes, threshold, epsilon)
            for group in dimension_groups
        )

    by_pair = repartition_by_keys(pair_vectors, "left", "right").groupBy(
        "left", "right"
    )
    return by_pair.applyInArrow(
        join_by_dimension, "node bigint, partners bigint, target bigint"
    )


def _join_block_pair(
    pair: pa.Table, axes: np.ndarray, threshold: float, epsilon: float
) -> pa.Table:
    vectors = pair["vector"].combine_chunks()
    unit_vectors = _normalize_vectors(vectors, len(vectors[0]))
    coordinates = unit_vectors[:, : len(axes)] @ axes[: unit_vectors.shape[1]]
    augmented_coords = _append_residual_norm(coordinates)
    nodes, row_counts, blocks = (
        pair[name].to_numpy() for name in ("node", "copies", "block")
    )
    left, right = (
        _Interval(*blocks.searchsorted(pair[side][0].as_py() + np.arange(2)))
        for side in ("left", "right")
    )

    match_counts = np.zeros(len(nodes), np.int64)
    union_find = UnionFind(len(nodes))
    for left_run, right_run in _iter_candidate_run_pairs(
        coordinates, left, right, epsilon
    ):
        is_candidate = (
            augmented_coords[left_run.rows] @ augmented_coords[right_run.rows].T
            >= threshold - _BOUND_TOLERANCE
        )
        if left_run == right_run:
            is_candidate = np.triu(is_candidate, 1)
        if not is_candidate.any():
            continue
        left_indices = left_run.start + np.flatnonzero(is_candidate.any(axis=1))
        right_indices = right_run.start + np.flatnonzero(is_candidate.any(axis=0))
        is_match = (
            unit_vectors[left_indices] @ unit_vectors[right_indices].T >= threshold
        ) & (left_indices[:, None] < right_indices)
        match_counts[left_indices] += is_match @ row_counts[right_indices]
        match_counts[right_indices] += row_counts[left_indices] @ is_match
        edge_rows, edge_cols = np.nonzero(
            is_match
            & (union_find.roots[left_indices, None] != union_find.roots[right_indices])
        )
        union_find.link(left_indices[edge_rows], right_indices[edge_cols])
    return pa.table(
        {"node": nodes, "partners": match_counts, "target": nodes[union_find.roots]}
    ).filter(match_counts > 0)


def _append_residual_norm(coordinates: np.ndarray) -> np.ndarray:
    """Append the norm of the projection residual to each unit vector's projected coordinates.

    By the Cauchy-Schwarz inequality, the dot product of two augmented vectors is an upper bound on the cosine
    similarity of the originals.
    """
    residual_norms = np.sqrt((1 - np.square(coordinates).sum(axis=1)).clip(min=0))
    return np.column_stack([coordinates, residual_norms]).astype(np.float32)


class _Interval(NamedTuple):
    start: int
    end: int

    @property
    def rows(self) -> slice:
        return slice(self.start, self.end)

    def halves(self) -> list["_Interval"]:
        """Split the interval in half, or return it unsplit if it has at most ``_RUN_LENGTH`` rows."""
        middle = (self.start + self.end) // 2
        return (
            [self]
            if self.end - self.start <= _RUN_LENGTH
            else [_Interval(self.start, middle), _Interval(middle, self.end)]
        )


def _iter_candidate_run_pairs(
    coordinates: np.ndarray, left: _Interval, right: _Interval, epsilon: float
) -> Iterator[tuple[_Interval, _Interval]]:
    """Yield pairs of short runs that may have points within ``epsilon``. The intervals must be equal or disjoint."""
    boxes: dict[_Interval, tuple[np.ndarray, np.ndarray]] = {}
    stack = [(left, right)] if left.start < left.end and right.start < right.end else []
    while stack:
        left_run, right_run = stack.pop()
        for run in {left_run, right_run} - boxes.keys():
            boxes[run] = coordinates[run.rows].min(axis=0), coordinates[run.rows].max(
                axis=0
            )
        gaps = np.maximum(
            boxes[left_run][0] - boxes[right_run][1],
            boxes[right_run][0] - boxes[left_run][1],
        ).clip(min=0)
        if gaps @ gaps > epsilon**2:
            continue
        child_pairs = [
            (first, second)
            for first in left_run.halves()
            for second in right_run.halves()
            if first <= second
        ]
        if len(child_pairs) == 1:
            yield left_run, right_run
        else:
            stack += child_pairs
