"""Tests that no task processes a full input split of highly compressed point data, regardless of table size."""

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from matchflow.analytics.points import (
    estimate_key_point_percentages,
    compute_key_point_rates,
)
from matchflow.plans import maintenance
from matchflow.session import session_setting
from matchflow.sources.partitions import Partitioning
from matchflow.sources.tables import Table
from tests.builders import make_df, match_row, make_point_row
from tests.compare import assert_rows_equal

NUM_FILES = 12
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture(autouse=True)
def full_splits(spark):
    """Let scans pack files into full-size input splits, as they would for a large table."""
    with session_setting(spark, "spark.sql.files.minPartitionNum", "1"):
        yield


@pytest.fixture
def points(spark):
    """Return one point row per `narrow_warehouse` partition."""
    return make_df(
        spark,
        "bronze_points",
        [make_point_row(10 * n, 1, 1, 1, "0-0", "40:0") for n in range(NUM_FILES)],
    )


@pytest.fixture
def stored(narrow_warehouse, points):
    narrow_warehouse.bronze_points.append(points)
    return narrow_warehouse.bronze_points


def observe_task_count(df, observation: Observation):
    with_task_df = df.withColumn("task", spark_partition_id() + 1)
    return with_task_df.observe(observation, F.max("task").alias("tasks")).drop("task")


def test_key_point_estimate_limits_files_per_task(spark, stored):
    observation = Observation()
    original_max_bytes = spark.conf.get(MAX_PARTITION_BYTES_KEY)
    assert_rows_equal(
        estimate_key_point_percentages(observe_task_count(stored.read(), observation)),
        [(NUM_FILES, 0.0, 0.0, 100.0, 0.0, 0.0)],
    )
    assert (
        observation.get["tasks"] == NUM_FILES // 2
        and spark.conf.get(MAX_PARTITION_BYTES_KEY) == original_max_bytes
    )


def test_session_setting_is_restored_after_last_overlapping_context_exits(spark):
    original_max_bytes = spark.conf.get(MAX_PARTITION_BYTES_KEY)
    first_context = session_setting(spark, MAX_PARTITION_BYTES_KEY, "1000")
    first_context.__enter__()
    with session_setting(spark, MAX_PARTITION_BYTES_KEY, "1000"):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1000"
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == original_max_bytes


def test_duplicate_detection_limits_files_per_task(
    narrow_warehouse, stored, monkeypatch
):
    observation = Observation()
    original_read = Table.read
    monkeypatch.setattr(
        Table,
        "read",
        lambda table: observe_task_count(original_read(table), observation),
    )
    assert maintenance.compact_points(narrow_warehouse).isEmpty()
    assert observation.get["tasks"] == NUM_FILES // 2


def test_large_write_of_duplicate_rows_is_split_across_files(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(0, 2_000_001, 1, 1).selectExpr("0 AS id"))
    assert len(table.read().inputFiles()) == 3 and table.read().count() == 2_000_001


@pytest.mark.parametrize(("files", "is_shuffled"), [(1, False), (10, True)])
def test_merge_shuffles_unchanged_rows_only_to_compact_small_files(
    spark, tmp_path, monkeypatch, files, is_shuffled
):
    table = Table(spark, str(tmp_path), partitioning=Partitioning("id"))
    plans = []
    original_lay_out = Partitioning.lay_out
    table.replace(spark.range(0, 10, 1, files).selectExpr("id", "'old' AS state"))

    def lay_out_and_capture_plan(*args):
        df = original_lay_out(*args)
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return df

    monkeypatch.setattr(Partitioning, "lay_out", lay_out_and_capture_plan)
    with session_setting(spark, "spark.sql.shuffle.partitions", "40"):
        table.replace_keys(
            spark.range(1), spark.range(1).selectExpr("id", "'new' AS state")
        )
    assert ("parquet" in plans[0].partition("RebalancePartitions")[2]) == is_shuffled
    assert_rows_equal(table.read(), [(0, "new"), *((n, "old") for n in range(1, 10))])
    assert len(table.read().inputFiles()) <= 2


def test_key_point_rates_limit_files_per_task(spark, stored):
    observation = Observation()
    rates_df = compute_key_point_rates(
        make_df(spark, "bronze_matches", [match_row(0)]),
        observe_task_count(stored.read(), observation),
    )
    assert_rows_equal(
        rates_df.filter("level = 'category'").select("category", "point_count"),
        [("men", 1), (None, NUM_FILES - 1)],
    )
    assert observation.get["tasks"] == NUM_FILES // 2
