"""Test the generic operators against plain Python, using groups that span many partitions."""

import statistics
from collections import defaultdict
from itertools import accumulate, combinations, pairwise
from random import Random

import pytest
from pyspark.sql.functions import expr, lit

from starloom.functions.dates import time_slot
from starloom.operators.checks import Checks, count_failures, build_check_report
from starloom.operators.cooccurrence import cooccurring_pairs, split_into_tiles
from starloom.operators.graphs import (
    MAX_BROADCAST_EDGES,
    MAX_BROADCAST_SCORES,
    FlowGraph,
    connected_components,
    canonicalize_labels,
)
from starloom.operators.joins import lookup, tiled_join
from starloom.operators.ordering import exact_median, top_per_group, with_running_total
from starloom.operators.sequences import sessionize, with_neighbours
from starloom.session import create_small_df
from tests.builders import utc_timestamp, collect_sorted_rows


@pytest.fixture(autouse=True)
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def skewed_groups(generate_value, count=300) -> dict:
    """Generate values grouped by key, with most of them under the null key."""
    rng, groups = Random(3), defaultdict(list)
    for _ in range(count):
        groups[rng.choice([None] * 12 + ["warm"] * 6 + list("abcd"))].append(
            generate_value(rng)
        )
    return groups


def test_running_totals_continue_across_range_partitions(spark):
    groups = skewed_groups(lambda rng: rng.randrange(1, 5))
    rows = [
        (key, position, weight)
        for key, weights in groups.items()
        for position, weight in enumerate(weights)
    ]
    totals_df = with_running_total(
        create_small_df(spark, rows, "key string, place int, weight int"),
        ["key"],
        ["place"],
        "weight",
    )
    assert set(
        collect_sorted_rows(totals_df, "key", "place", "running_total", "group_total")
    ) == {
        (key, position, total, sum(weights))
        for key, weights in groups.items()
        for position, total in enumerate(accumulate(weights))
    }


def test_exact_median_interpolates_and_ignores_nulls(spark):
    groups = skewed_groups(lambda rng: rng.randrange(40)) | {"one": [3], "two": [1, 4]}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = exact_median(
        create_small_df(spark, rows, "key string, value int"), ["key"], "value"
    )
    assert set(collect_sorted_rows(medians_df)) == {
        (key, statistics.median(values), len(values)) for key, values in groups.items()
    }


@pytest.mark.parametrize("by_hour", [False, True])
def test_neighbours_are_found_within_and_across_chunks(spark, configure, by_hour):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    groups = skewed_groups(
        lambda rng: (
            utc_timestamp("1969-12-31 20:00", minutes=20 * rng.randrange(30)),
            rng.random(),
        )
    )
    rows = [(key, *event) for key, events in groups.items() for event in events]
    events_df = create_small_df(spark, rows, "key string, time timestamp, id double")
    expected = set()
    for group in groups.values():
        ids = [None, *(event_id for _, event_id in sorted(group)), None]
        expected.update(zip(ids, ids[1:], ids[2:]))
    chunk = time_slot("time", 3600) if by_hour else None
    neighbours_df = with_neighbours(
        events_df, ["key"], ["time", "id"], ["id"], chunk
    ).selectExpr("previous.id AS a", "id", "next.id AS b")
    assert set(collect_sorted_rows(neighbours_df)) == expected


def test_session_continues_when_gap_equals_threshold(spark):
    seconds = [0, 60, 120, 180.000001, 200, 400]
    events_df = create_small_df(
        spark,
        [(1, utc_timestamp("2024-01-01", seconds=second)) for second in seconds],
        "key int, time timestamp",
    )
    session_starts = [
        start
        for _, start in collect_sorted_rows(
            sessionize(events_df, "key", "time", 60, min_events=2),
            "time",
            "session_start",
        )
    ]
    assert (
        session_starts
        == [utc_timestamp("2024-01-01")] * 3
        + [utc_timestamp("2024-01-01", seconds=180.000001)] * 2
    )


@pytest.mark.parametrize("tile_size", [1, 4, 100])
def test_tiled_cooccurrence_emits_each_pair_once(spark, tile_size):
    groups = {"large": range(23), "small": range(2), "single": range(1)}
    members_df = create_small_df(
        spark,
        [(key, item) for key in groups for item in groups[key]],
        "key string, item int",
    )
    expected = sorted(
        (key, *pair) for key in groups for pair in combinations(groups[key], 2)
    )
    assert (
        collect_sorted_rows(
            cooccurring_pairs(
                split_into_tiles(
                    members_df.union(members_df), ["key"], "item", tile_size
                ),
                ["key"],
            )
        )
        == expected
    )


def test_tiled_join_matches_plain_join(spark):
    groups = {"large": range(11), "small": [0, 0]}
    rows = [
        (key, len(values), value) for key, values in groups.items() for value in values
    ]
    left_df = create_small_df(spark, rows, "key string, size int, a int")
    right_df = left_df.withColumnRenamed("a", "b")
    assert collect_sorted_rows(
        tiled_join(left_df, right_df, ["key"], "size", 3)
    ) == collect_sorted_rows(left_df.join(right_df, ["key", "size"]))


@pytest.mark.parametrize(
    "bound, broadcasts",
    [(3, True), (MAX_BROADCAST_EDGES + 1, True), (MAX_BROADCAST_SCORES + 1, False)],
)
def test_score_propagation_is_consistent_across_join_strategies(
    spark, capsys, bound, broadcasts
):
    edges_df = create_small_df(
        spark,
        [(1, 2, 0.25), (1, 3, 0.75), (2, 3, 1.0)],
        "node long, target long, share double",
    )
    propagated_df = FlowGraph(edges_df, bound, bound).pass_on(
        create_small_df(spark, [(1, 4.0), (2, 2.0)], "node long, score double")
    )
    propagated_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == broadcasts
    assert collect_sorted_rows(propagated_df) == [(2, 1.0), (3, 5.0)]


def test_connected_components_handles_long_chains(spark):
    shuffled_nodes = Random(5).sample(range(1000, 1060), 60)
    edges_df = create_small_df(
        spark,
        [*pairwise(range(150)), *pairwise(shuffled_nodes), (-1, -2), (-2, -1)],
        "node long, target long",
    )
    expected = [
        (node, component[0], len(component))
        for component in (range(-2, 0), range(150), range(1000, 1060))
        for node in component
    ]
    assert (
        collect_sorted_rows(canonicalize_labels(connected_components(edges_df)))
        == expected
    )


def test_checks_count_null_rows_and_duplicate_values(spark):
    checks = Checks(not_null=("key",), unique="key")
    df = create_small_df(spark, [(key,) for key in (1, 1, 1, 2, None, None)], "key int")
    report_df = build_check_report(
        count_failures(df, checks).withColumn("relation", lit("keys")), checks
    )
    assert collect_sorted_rows(report_df) == [
        ("keys", "key", "not_null", 2, False),
        ("keys", "key", "unique", 1, False),
    ]


def test_lookup_allows_aqe_skew_join_between_two_aggregations(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "nullif(IF(id % 10 > 0, 1, id), 0) AS key", "id"
    )
    joined_df = (
        lookup(skewed_df, skewed_df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(expr("sum(id * count)"))
    )
    joined_df.collect()
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_top_per_group_limits_before_the_shuffle(spark, capsys):
    top_per_group(
        spark.range(100).selectExpr("id % 3 AS key", "id"), ["key"], ["id"], 2
    ).explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out
