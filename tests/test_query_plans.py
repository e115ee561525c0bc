"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from matchflow.analytics import players, points
from matchflow.operators.checkpoints import checkpoint, checkpoint_with_metrics
from matchflow.operators.joins import LookupJoin
from matchflow.quality.queries import filter_missing_duration
from matchflow.session import session_setting
from matchflow.sources import feeds
from matchflow.sources.datasets import read_bronze, read_dataset

# The JVM does not JIT-compile methods above this size, and interpreting them is many times slower.
MAX_COMPILED_METHOD_BYTES = 8000
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def bronze(spark, sample_dir):
    return read_bronze(spark, sample_dir)


def steps(plan: str) -> list[str]:
    """Return the operator names in a formatted plan, ordered from the scans to the root."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_checkpoint_with_metrics_reuses_existing_checkpoint(spark):
    checkpointed_df = checkpoint(
        spark.range(5).selectExpr("id", "id * 2 AS double")
    ).select("id")
    actual_df, metrics = checkpoint_with_metrics(checkpointed_df, total="sum(id)")
    assert actual_df is checkpointed_df and metrics == {"total": 10}


@pytest.mark.parametrize(
    "report", [points.point_winners, points.game_results, points.longest_point_runs]
)
def test_point_reports_shuffle_and_sort_once_after_deduplicating_skewed_match(
    bronze, plan_of, report
):
    operators = steps(plan_of(report(bronze[1])))
    dedup_operators = operators[: operators.index("Union")]
    remaining_operators = operators[operators.index("Union") :]
    assert dedup_operators.index("SortAggregate") < dedup_operators.index("Exchange")
    assert (
        remaining_operators.count("Exchange") == remaining_operators.count("Sort") == 1
    )


def test_leaderboard_applies_window_group_limit_before_final_shuffle(bronze, plan_of):
    operators_top_down = steps(plan_of(players.monthly_leaderboard(bronze[0])))[::-1]
    assert (
        operators_top_down[operators_top_down.index("Exchange") + 1]
        == "WindowGroupLimit"
    )


def test_valid_file_is_parsed_once(spark, sample_dir, plan_of):
    decoded_df = feeds.decode(
        read_dataset(spark, sample_dir, "score_files"), feeds.SCORE_FEED
    )
    assert plan_of(decoded_df).count('{"items":') == 1


@pytest.mark.parametrize(
    ("lookup_bytes", "strategy"), [(0, "BroadcastHashJoin"), (2**40, "SortMergeJoin")]
)
def test_cached_edges_are_not_reshuffled(spark, plan_of, lookup_bytes, strategy):
    edges_df = (
        spark.range(200_000)
        .selectExpr("if(id % 2 = 0, 0, id) AS other", "id AS node")
        .checkpoint()
    )
    join = LookupJoin.choose(edges_df.select("other"), lookup_bytes)
    with join.pinned(edges_df, "other", "node") as join_edges, session_setting(
        spark, BROADCAST_THRESHOLD_KEY, "-1"
    ):
        joined_df = join_edges(spark.range(200_000).toDF("other"))
        iteration_df = joined_df.groupBy("node").count() if join.is_small else joined_df
        plan_above_cache_scan = plan_of(iteration_df, "simple").partition(
            "InMemoryTableScan"
        )[0]
        assert iteration_df.count() == 200_000
    assert strategy in plan_above_cache_scan and "Exchange" not in plan_above_cache_scan
