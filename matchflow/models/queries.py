"""Named queries that run the models on a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matchflow.models import (
    anomalies,
    chains,
    identities,
    predictions,
    ratings,
    repair,
    styles,
    titles,
)
from matchflow.settings import BEST_OF_THREE
from matchflow.sources.datasets import read_bronze, read_dataset, read_datasets

TRAINING_CUTOFF = date(2024, 7, 1)


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's monthly Elo rating."""
    return ratings.compute_elo_ratings(read_dataset(spark, data_dir, "bronze_matches"))


def pair_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each pair's Bradley-Terry strength from all wins and losses."""
    return ratings.fit_pair_strengths(read_dataset(spark, data_dir, "bronze_matches"))


def player_prestige(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's PageRank on the loser-to-winner graph."""
    return ratings.compute_player_pagerank(
        read_dataset(spark, data_dir, "bronze_matches")
    )


def player_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of players linked by shared matches; ratings are comparable only within one."""
    return ratings.find_player_components(read_dataset(spark, data_dir, "match_docs"))


def score_state_win_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team 1's win probability for every score state from the observed state transitions."""
    return chains.compute_score_win_probabilities(*read_bronze(spark, data_dir))


def impute_durations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Impute missing and implausible match durations from rally, game and set counts."""
    return predictions.impute_durations(*read_bronze(spark, data_dir), cutoff)


def live_win_probability(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict team 1's match win probability before each point."""
    return predictions.predict_live_win_probability(
        *read_bronze(spark, data_dir), cutoff
    )


def prematch_win_probability(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict team 1's win probability for matches on or after `cutoff`, from the four players' earlier results."""
    return predictions.predict_prematch_win_probability(
        read_dataset(spark, data_dir, "bronze_matches"), cutoff
    )


def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into four groups by playing style."""
    return styles.cluster_styles(
        styles.compute_style_features(*read_bronze(spark, data_dir))
    )


def suspicious_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank matches by how anomalous their point sequence is, with the main reason for each."""
    return anomalies.rank_suspicious_matches(*read_bronze(spark, data_dir))


def resolve_player_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each name in each stored match to a person, handling spelling variants and namesakes."""
    return identities.resolve_identities(
        *read_datasets(spark, data_dir, "bronze_matches", "match_docs", "player_docs")
    )


def repair_score_sheets(
    spark: SparkSession, data_dir: str, sets_to_win: int = BEST_OF_THREE
) -> DataFrame:
    """Rebuild a valid rally-by-rally record of each match, flagging corrected, imputed and unused entries."""
    return repair.repair_score_sheets(*read_bronze(spark, data_dir), sets_to_win)


def title_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entrant's probability of advancing past each knockout round, from earlier Elo ratings."""
    return titles.compute_title_probabilities(
        read_dataset(spark, data_dir, "match_docs"), elo_ratings(spark, data_dir)
    )
