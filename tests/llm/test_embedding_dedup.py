import math
from itertools import combinations

import numpy as np
import pytest

from starloom.llm.embedding_dedup import (
    find_candidate_block_pairs,
    group_similar_embeddings,
    choose_block_size,
    compute_principal_axes,
)
from starloom.session import create_small_df
from tests.llm.texts import (
    find_connected_components,
    sort_rows,
    collect_sorted_rows,
    with_clashing_columns,
)

EDGE_CASE_VECTORS = [
    (-1, None),
    (-2, []),
    *((vec_id, [0.0, -0.0, 0.0]) for vec_id in (-3, -4)),
    *((vec_id, [1.0, None, 1.0]) for vec_id in (-5, -6)),
    *((vec_id, [1.0, math.nan, 1.0]) for vec_id in (-7, -8)),
    *((vec_id, [1.0, -math.inf, 1.0]) for vec_id in (-9, -10)),
    *[(-11, [1.0, 2.0])] * 2,
    (None, [2e200, 4e200]),
    (-12, [1e-200, 2e-200]),
    (-13, [1.0, 2.0] + [0.0] * 500),
    (None, [-3.0]),
]


def brute_force_dedup(rows: list[tuple], threshold: float) -> list[tuple]:
    unit_vectors = {
        index: np.array(vector) / math.hypot(*vector)
        for index, (_, vector) in enumerate(rows)
        if vector
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    }
    pairs = combinations(unit_vectors.items(), 2)
    edges = [
        (i, j)
        for (i, left), (j, right) in pairs
        if len(left) == len(right) and left @ right >= threshold
    ]
    degrees = np.bincount(np.ravel(edges), minlength=len(rows)).tolist()
    components = find_connected_components(len(rows), edges)
    min_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return sort_rows(
        (row[0], degree, min_id, row[0] == min_id)
        for row, degree, min_id in zip(rows, degrees, min_ids)
    )


@pytest.mark.parametrize(
    ("dimensions", "threshold", "block_size"),
    [(3, 0.998, 11), (4, 0.99, 600), (64, 0.95, 8192)],
)
def test_edge_counts_and_components_match_brute_force(
    spark, dimensions, threshold, block_size
):
    rng = np.random.default_rng(dimensions)
    random_vectors = rng.normal(size=(600, dimensions))
    clustered_vectors = random_vectors[0] + rng.normal(
        scale=0.2, size=(300, dimensions)
    )
    rows = [
        *enumerate(
            np.vstack(
                [random_vectors, clustered_vectors, random_vectors[[1] * 50]]
            ).tolist()
        ),
        *EDGE_CASE_VECTORS,
    ]
    vectors_df = create_small_df(spark, rows, "vec_id bigint, embedding array<double>")
    result_df = group_similar_embeddings(
        with_clashing_columns(vectors_df, "vector", "kept"),
        threshold,
        block_size=block_size,
    )
    assert collect_sorted_rows(
        result_df, "vec_id", "n_links", "component_id", "kept"
    ) == brute_force_dedup(rows, threshold)


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0]), (2, [3.0, 4.0]), (3, [3.0, -4.001])]
    result_df = group_similar_embeddings(
        create_small_df(spark, rows, "vec_id bigint, embedding array<float>"),
        threshold=0.6,
    )
    assert collect_sorted_rows(result_df, "vec_id", "n_links", "component_id") == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 0, 3),
    ]


def test_prunes_distant_block_pairs(spark):
    collinear_df = spark.range(2000).selectExpr(
        "id DIV 10 AS block", "array(id / 10d, 0d) AS coordinates"
    )
    pairs_df = find_candidate_block_pairs(collinear_df, blocks=200, epsilon=0.5)
    assert collect_sorted_rows(pairs_df, "left", "right") == sort_rows(
        (i, j) for i in range(200) for j in (i, i + 1) if j < 200
    )


def test_cosine_threshold_is_accurate_beyond_single_precision(spark):
    rng = np.random.default_rng(0)
    rows = []
    for pair_index in range(200):
        base, orthogonal = np.linalg.qr(rng.normal(size=(96, 2))).Q.T
        cosine = 0.95 + (1e-12 if pair_index % 2 else -1e-12)
        rotated = cosine * base + math.sqrt(1 - cosine**2) * orthogonal
        rows += [
            (2 * pair_index, base.tolist()),
            (2 * pair_index + 1, rotated.tolist()),
        ]
    result_df = group_similar_embeddings(
        create_small_df(spark, rows, "vec_id bigint, embedding array<double>")
    )
    assert collect_sorted_rows(result_df, "vec_id", "n_links") == sort_rows(
        (vec_id, vec_id // 2 % 2) for vec_id in range(400)
    )


def test_block_size_scales_with_row_count_up_to_task_limit():
    block_counts = [
        math.ceil(count / choose_block_size(count, width=64, cores=9))
        for count in (100, 60_000, 240_000)
    ]
    assert block_counts == [1, 6, 6]
    for width in (2, 64, 4096):
        assert 0 < width * choose_block_size(10**10, width, cores=9) <= 4 << 20


def test_high_dimensional_principal_axes_are_orthonormal_and_capture_variance(spark):
    rng = np.random.default_rng(0)
    plane_basis = np.linalg.qr(rng.normal(size=(20_000, 2))).Q
    points = rng.normal(size=(30, 2)) @ plane_basis.T + rng.normal(
        scale=1e-5, size=(30, 20_000)
    )
    vectors_df = create_small_df(
        spark, [(point,) for point in points.tolist()], "vector array<double>"
    )
    axes = compute_principal_axes(vectors_df.coalesce(2), count=3)
    assert axes.T @ axes == pytest.approx(np.eye(3), abs=1e-9)
    assert np.linalg.norm(plane_basis.T @ axes[:, :2], axis=0) == pytest.approx(
        [1, 1], abs=0.01
    )
