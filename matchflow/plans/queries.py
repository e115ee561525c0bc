"""Batch jobs exposed as named queries over a directory of input tables.

Each query runs its job in a scratch warehouse under the session's shared directory and returns the stored
output, so no live table is modified. Database tables are written to schemas prefixed with `trial`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchflow import schemas
from matchflow.functions.columns import named, quoted, timestamp_literal, sum_columns
from matchflow.layers import bronze
from matchflow.operators.checkpoints import checkpoint
from matchflow.operators.joins import lookup_join
from matchflow.operators.latest import get_latest_records
from matchflow.plans import (
    batches,
    history,
    maintenance,
    refresh,
    star,
    summarise,
    upserts,
)
from matchflow.session import run_concurrently
from matchflow.settings import FIXED_RUN_SETTINGS, DateWindow, RunSettings
from matchflow.sources.database import DatabaseTable, write_tables_atomically
from matchflow.sources.datasets import read_bronze, read_dataset, read_datasets
from matchflow.sources.feeds import ALL_FEEDS, MATCH_FEED, SCORE_FEED, Feed
from matchflow.sources.reports import read_report
from matchflow.sources.warehouse import Warehouse

NEW_YEAR = datetime(2024, 1, 1)
MID_YEAR = datetime(2024, 7, 1)
DAILY_RUN_TIMES = (
    datetime(2024, 12, 1),
    datetime(2024, 12, 31),
    FIXED_RUN_SETTINGS.run_time,
)
BACKFILL_WINDOW = DateWindow(date(2024, 5, 1), date(2024, 8, 31))
# Maps each run time to a filter for the rows arriving just before it. November's rows arrive last, out of order.
LATE_DELIVERIES = {
    datetime(2025, 1, 1): "created_at < TIMESTAMP_NTZ '2024-11-01'",
    datetime(2025, 1, 2): "created_at >= TIMESTAMP_NTZ '2024-12-01'",
    datetime(
        2025, 1, 3
    ): "created_at >= TIMESTAMP_NTZ '2024-11-01' AND created_at < TIMESTAMP_NTZ '2024-12-01'",
}


def union_point_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored points with the points from all score documents, by column name."""
    stored, documents = read_datasets(spark, data_dir, "bronze_points", "score_docs")
    return bronze.union_batches(
        stored,
        bronze.unnest_points(documents, doc_seq="doc_seq", fetched_at="fetched_at"),
    )


def match_summary(
    spark: SparkSession, data_dir: str, settings: RunSettings = FIXED_RUN_SETTINGS
) -> DataFrame:
    """Aggregate the stored matches by category and day, and return the summary table."""
    warehouse = Warehouse.scratch(spark)
    summarise.summarise(
        warehouse, read_dataset(spark, data_dir, "bronze_matches"), settings
    )
    return warehouse.match_summary.read()


def match_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the dashboard table, with one denormalised row per match."""
    return summarise.build_match_facts(
        Warehouse.scratch(spark), *read_bronze(spark, data_dir)
    )


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and return one fact per player and match, joined to all four dimensions."""
    warehouse = Warehouse.scratch(spark)
    star.load_star(
        warehouse, *read_datasets(spark, data_dir, "match_docs", "player_docs")
    )
    return star.read_star(warehouse).select(
        *("match_id", "team", "position", "player_id", "won"),
        *(
            "played_on",
            "tournament",
            "pair_low",
            "pair_high",
            "version",
            "name",
            "side",
        ),
    )


def upsert_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert match documents into the latest stored matches and return each row with its merge `action`."""
    warehouse = Warehouse.scratch(spark)
    stored, documents = read_datasets(spark, data_dir, "bronze_matches", "match_docs")
    warehouse.bronze_matches.replace(get_latest_records(stored, ["id"], ["created_at"]))
    actions = upserts.merge_matches(warehouse, documents)
    return (
        warehouse.bronze_matches.read()
        .join(actions, "id", "left")
        .fillna("untouched", ["action"])
    )


def upsert_match_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert score documents into the stored points by match and return the merged rows."""
    warehouse = Warehouse.scratch(spark)
    stored, documents = read_datasets(spark, data_dir, "bronze_points", "score_docs")
    warehouse.bronze_points.replace(stored)
    upserts.merge_points(warehouse, documents)
    return warehouse.bronze_points.read()


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the yearly load before its last write, resume it, and return row counts per year and match."""
    warehouse = Warehouse.scratch(spark)
    documents = read_datasets(spark, data_dir, "match_docs", "score_docs")
    for write in list(batches.plan_yearly_writes(warehouse, *documents))[:-1]:
        write.run()
    batches.load_by_year(warehouse, *documents)
    return _count_rows_by_key(
        match_rows=warehouse.bronze_matches.read().selectExpr(
            "year(created_at) AS batch_year", "id AS match_id"
        ),
        point_rows=warehouse.bronze_points.read().selectExpr(
            "year(created_at) AS batch_year", "match_id"
        ),
    )


def player_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the player history from the first half of the documents, merge in the rest, and return all versions."""
    warehouse = Warehouse.scratch(spark)
    documents = read_dataset(spark, data_dir, "player_docs")
    median_seq = documents.selectExpr(
        "coalesce(percentile_approx(doc_seq, 0.5, 100), 0)"
    ).first()[0]
    history.merge_player_history(
        warehouse, documents.filter(f"doc_seq <= {median_seq}")
    )
    return history.merge_player_history(
        warehouse, documents.filter(f"doc_seq > {median_seq}")
    )


def compact_bronze_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a copy of the points and return one row per point key, with its original row count in `copies`."""
    warehouse = Warehouse.scratch(spark)
    warehouse.bronze_points.replace(read_dataset(spark, data_dir, "bronze_points"))
    duplicates = maintenance.compact_points(warehouse)
    stored = warehouse.bronze_points.read()
    with_counts = stored.join(duplicates, list(schemas.POINT_KEY), "left").fillna(
        1, ["copies"]
    )
    return with_counts.select(*stored.columns, "copies")


def order_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the points in playing order and return them with global and per-match row numbers."""
    points = read_dataset(spark, data_dir, "bronze_points")
    return maintenance.write_sorted_points(Warehouse.scratch(spark), points)


def database_round_trip(
    spark: SparkSession, data_dir: str, cutoff: datetime = NEW_YEAR
) -> DataFrame:
    """Overwrite a database table with the matches loaded before `cutoff`, append the rest, and read it back."""
    table = DatabaseTable.from_session(spark, "bronze", "fact_match_round_trip")
    before_cutoff, from_cutoff = _split_by_load_time(
        read_dataset(spark, data_dir, "bronze_matches"), cutoff
    )
    table.write(before_cutoff)
    table.write(from_cutoff, append=True)
    table_df = checkpoint(table.read(spark))
    query_df = table.query(spark, f"SELECT * FROM {table.full_name}")
    checksums = run_concurrently(
        spark, lambda: _checksum(table_df), lambda: _checksum(query_df)
    )
    if checksums[0] != checksums[1]:
        raise RuntimeError(
            f"{table.full_name} reads differently as a table and by query"
        )
    return table_df


def _read_landed_files(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_datasets(spark, data_dir, "match_files", "score_files")


def _split_by_load_time(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    return df.filter(f"created_at < {timestamp_literal(cutoff)}"), df.filter(
        f"created_at >= {timestamp_literal(cutoff)}"
    )


def _count_rows_by_key(**dfs: DataFrame) -> DataFrame:
    """Count rows per key, with one count column per input. All inputs must consist of the same key columns."""
    tagged = bronze.union_batches(
        *(df.select("*", *named(**{name: "1L"})) for name, df in dfs.items())
    )
    return (
        tagged.groupBy(*(name for name in tagged.columns if name not in dfs))
        .agg(*sum_columns(*dfs))
        .fillna(0, [*dfs])
    )


def _checksum(df: DataFrame) -> tuple:
    return tuple(df.selectExpr("count(*)", "sum(hash(to_json(struct(*))))").first())
