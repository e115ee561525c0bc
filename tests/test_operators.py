"""Tests that the skew-safe operators match their standard equivalents and distribute hot keys across partitions."""

import random
from contextlib import nullcontext

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from matchflow.operators.graphs import connected_components, find_roots
from matchflow.operators.intervals import find_overlapping_pairs
from matchflow.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    find_hot_keys,
    lookup_join,
)
from matchflow.operators.latest import get_latest_records
from matchflow.operators.sequences import Timeline, sort_with_markers
from matchflow.operators.solvers import ConvergenceError, propagate
from matchflow.session import session_setting
from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows are identical and some keys are null."""
    return spark.range(0, 40_000, 1, 64).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 > 0 THEN id % 997 END AS key",
        "if(id % 2 = 0, 0, id) AS value",
    )


@pytest.fixture
def tasks_kept_apart(spark):
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


def get_largest_task_share(df) -> float:
    partition_sizes = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("too_large", [False, True])
def test_lookup_join_matches_standard_join(spark, skewed, how, too_large):
    lookup_df = spark.range(0, 900, 3).selectExpr(
        "id AS key", "array(string(id)) AS detail"
    )
    with (
        session_setting(spark, BROADCAST_LIMIT_SETTING, "1000")
        if too_large
        else nullcontext()
    ):
        assert_rows_equal(
            lookup_join(skewed, lookup_df, ["key"], how),
            skewed.join(lookup_df, "key", how),
        )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_lookup_join_distributes_duplicates_across_partitions(
    spark, skewed, no_broadcast, tasks_kept_apart, hot_key
):
    df = skewed.selectExpr(f"if(key = 0, {hot_key}, key) AS key", "value")
    lookup_df = spark.range(997).selectExpr("id AS key", "id AS detail")
    assert get_largest_task_share(df.join(lookup_df, "key", "left")) > 0.5
    assert get_largest_task_share(lookup_join(df, lookup_df, ["key"], "left")) < 0.25
    assert find_hot_keys(df.select("key")).count() == 1


def test_sort_distributes_duplicates_across_partitions(skewed, tasks_kept_apart):
    assert (
        get_largest_task_share(sort_with_markers(skewed, ["key", "value"]).checkpoint())
        < 0.25
    )


def test_get_latest_records_breaks_ties_deterministically(spark):
    rows = [(1, 5, "a"), (1, 5, "b"), (1, 4, "z"), (2, 1, None), (2, 0, "x")]
    for ordered_rows in (rows, rows[::-1]):
        versions_df = make_df(spark, "id INT, seen INT, text STRING", ordered_rows)
        assert_rows_equal(
            get_latest_records(versions_df, ["id"], ["seen"], copies="count(*)"),
            [(1, 5, "b", 3), (2, 1, None, 2)],
        )


def test_timeline_matches_standard_window_functions(spark):
    df = spark.range(20_000).selectExpr(
        "if(id % 2 = 0, 0, id % 97) AS key",
        "xxhash64(id) AS moment",
        "if(id % 5 = 0, NULL, id % 13) AS value",
    )
    timeline = Timeline.of(df, ["key"], ["moment"])
    actual = (
        timeline.look_back(1, before="last(value)")
        .look_back(10, recent="avg(value)")
        .running(total=("sum", "value"), peak=("max", "before"))
    )
    window_spec = "PARTITION BY key ORDER BY moment"
    expected_df = df.selectExpr(
        "*",
        f"lag(value) OVER ({window_spec}) AS before",
        f"avg(value) OVER ({window_spec} ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS recent",
        f"sum(value) OVER ({window_spec}) AS total",
    ).selectExpr("*", f"max(before) OVER ({window_spec}) AS peak")
    assert_rows_equal(actual.rows(), expected_df)
    assert (
        timeline.blocks.groupBy("key", "_block").count().agg(F.max("count")).first()[0]
        < 200
    )


@pytest.mark.parametrize("edges_per_task", [0, 10_000])
def test_connected_components_handles_long_chains_stars_and_isolated_nodes(
    spark, edges_per_task
):
    edges = (
        [(node, node + 1) for node in range(1000)]
        + [(2000, leaf) for leaf in range(2001, 2500)]
        + [(-1, -1)]
    )
    nodes_by_component = {}
    for node, component_id in collect_rows(
        connected_components(
            make_df(spark, "a BIGINT, b BIGINT", edges), edges_per_task
        )
    ):
        nodes_by_component.setdefault(component_id, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [-1],
        list(range(1001)),
        list(range(2000, 2500)),
    ]


def test_find_roots_handles_long_chains_cycles_and_missing_parents(spark):
    chain_edges = [(node, node - 1) for node in range(1000)]
    cycle_edges = [(2000, 2000), (2001, 2002), (2002, 2003), (2003, 2001), (2004, 2003)]
    actual_df = find_roots(
        make_df(
            spark,
            "node BIGINT, parent BIGINT",
            [*chain_edges, *cycle_edges, (3000, None)],
        )
    )
    expected = [(node, 0, node) for node, _ in chain_edges] + [
        (node, None, None) for node, _ in cycle_edges
    ]
    assert_rows_equal(actual_df, [*expected, (3000, 3000, 0)])
    assert actual_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism


def test_overlapping_pairs_match_brute_force(spark):
    rng = random.Random(4)
    intervals = [
        (
            interval_id,
            rng.choice("ab"),
            rng.randrange(-500, 500),
            rng.choice([0.25, 1.0, 8.0, 16.0, 33.5, 700.0, 1e300]),
        )
        for interval_id in range(200)
    ]
    expected = [
        (id_a, id_b, key_a, overlap)
        for id_a, key_a, start_a, length_a in intervals
        for id_b, key_b, start_b, length_b in intervals[id_a + 1 :]
        if key_a == key_b
        and (
            overlap := min(start_a + length_a, start_b + length_b)
            - max(start_a, start_b)
        )
        > 0
    ]
    intervals_df = make_df(
        spark, "id INT, key STRING, start BIGINT, length DOUBLE", intervals
    )
    assert_rows_equal(find_overlapping_pairs(intervals_df, ["key"]), expected)


def test_propagate_raises_on_non_convergence(spark):
    edges_df = make_df(spark, "node INT, other INT, weight DOUBLE", [(1, 1, 1.0)])
    initial_values_df = make_df(spark, "node INT, x DOUBLE", [(1, 0.0)])
    with pytest.raises(ConvergenceError):
        propagate(
            edges_df,
            initial_values_df,
            offset=1.0,
            error="max(x - x_before)",
            tolerance=0.1,
            max_steps=5,
        )
