"""The streaming jobs, exposed as named queries over a folder of input tables.

Each query streams its input files into a new warehouse and returns the result table once all input is processed.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchflow.functions.columns import named, timestamp_literal
from matchflow.settings import FIXED_RUN_SETTINGS, RunSettings
from matchflow.sources.datasets import read_datasets, stream_dataset
from matchflow.sources.warehouse import Warehouse
from matchflow.streaming import loading, monitoring, scores


def get_incremental_write_times(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Load the files in two batches, split by landing time at `cutoff`, and return each match's last write times.

    A match's silver row and its points keep the first batch's timestamp unless a refetch changed their content.
    """
    warehouse = Warehouse.scratch(spark)
    is_before_cutoff = f"landed_at < {timestamp_literal(cutoff)}"
    files_df = loading.union_feeds(
        *read_datasets(spark, data_dir, "match_files", "score_files")
    )
    loading.merge_file_batch(
        warehouse, files_df.filter(is_before_cutoff), 0, RunSettings(cutoff)
    )
    loading.merge_file_batch(
        warehouse, files_df.filter(f"NOT {is_before_cutoff}"), 1, FIXED_RUN_SETTINGS
    )
    point_aggregates = named(
        point_count="count(*)", points_written_at="max(created_at)"
    )
    point_stats = (
        warehouse.silver_points.read()
        .groupBy(*named(id="match_id"))
        .agg(*point_aggregates)
    )
    match_write_times = warehouse.silver_matches.read().select(
        "id", *named(match_written_at="created_at")
    )
    return match_write_times.join(point_stats, "id", "left").fillna(0, ["point_count"])
