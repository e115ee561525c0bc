"""Data quality checks exposed as named queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchflow.quality import documents, duplicates, schedule, tables
from matchflow.sources.datasets import read_bronze, read_dataset, read_datasets


def resolve_team_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each team's backhand and drive player names were resolved."""
    return documents.extract_team_sides(read_dataset(spark, data_dir, "match_docs"))


def match_score_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag matches without scores and scores without matches."""
    return documents.check_score_coverage(
        *read_datasets(spark, data_dir, "match_docs", "score_docs")
    )


def match_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List field-level changes such as postponements, status changes and corrected results."""
    return documents.build_change_log(read_dataset(spark, data_dir, "match_docs"))


def score_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether each score snapshot extends or rewrites the previous one."""
    return documents.score_revisions(read_dataset(spark, data_dir, "score_docs"))


def bronze_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows that fail each of the eight data quality checks."""
    return tables.build_quality_report(*read_bronze(spark, data_dir))


def feed_gaps_by_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeated, unparseable and missing point data per match."""
    return tables.find_gaps_by_match(read_dataset(spark, data_dir, "bronze_points"))


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count match rows, loads and point rows per match."""
    return tables.load_counts(*read_bronze(spark, data_dir))


def load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long after the match date rows are still being loaded, to size backfills."""
    return tables.load_delays(read_dataset(spark, data_dir, "bronze_matches"))


def reload_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find point keys that were reloaded with a different score."""
    return tables.reload_conflicts(read_dataset(spark, data_dir, "bronze_points"))


def approx_heavy_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches that skew the points table because of repeated loads."""
    return tables.find_heavy_hitter_matches(
        read_dataset(spark, data_dir, "bronze_points")
    )


def result_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported winners with the point data, deriving them where missing."""
    return tables.reconcile_results(*read_bronze(spark, data_dir))


def duration_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each raw duration string with its parsed minutes, to verify the parsing."""
    return tables.profile_duration_parsing(
        read_dataset(spark, data_dir, "bronze_matches")
    )


def scores_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each raw score string with its parsed games, point values, leader and flags, to verify the parsing."""
    return tables.profile_score_parsing(read_dataset(spark, data_dir, "bronze_points"))


def filter_missing_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze match rows with a null duration."""
    return read_dataset(spark, data_dir, "bronze_matches").filter("duration IS NULL")


def preview_rows(spark: SparkSession, data_dir: str, num_rows: int = 5) -> DataFrame:
    """Return the first `num_rows` bronze match rows, ordered by id and load time."""
    return (
        read_dataset(spark, data_dir, "bronze_matches")
        .orderBy("id", "created_at")
        .limit(num_rows)
    )


def duplicate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fixtures stored under multiple ids."""
    return duplicates.duplicate_matches(read_dataset(spark, data_dir, "bronze_matches"))


def copied_score_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find different match ids with identical point data."""
    return duplicates.find_duplicate_score_sheets(
        read_dataset(spark, data_dir, "bronze_points")
    )


def court_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches recorded on the same court at overlapping times."""
    return schedule.court_overlaps(read_dataset(spark, data_dir, "match_docs"))


def court_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each court's order of play from the links between matches, flagging cycles."""
    return schedule.court_chains(read_dataset(spark, data_dir, "match_docs"))


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches whose duration is an outlier within their category."""
    return schedule.find_duration_outliers(
        read_dataset(spark, data_dir, "bronze_matches")
    )
