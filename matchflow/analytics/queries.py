"""Analytics reports exposed as named queries over a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matchflow.analytics import (
    careers,
    draws,
    matches,
    names,
    players,
    points,
    rankings,
    service,
)
from matchflow.layers.bronze import union_batches
from matchflow.settings import FIXED_RUN_SETTINGS, DateWindow
from matchflow.sources.datasets import (
    open_dataset,
    read_bronze,
    read_dataset,
    read_datasets,
)

SUMMER_SEASON = DateWindow(date(2024, 4, 1), date(2024, 9, 30))


def set_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each set's winner, based on its last recorded point, with the running set score."""
    return points.set_results(read_dataset(spark, data_dir, "bronze_points"))


def game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's length, deuces, game points and winner."""
    return points.game_results(read_dataset(spark, data_dir, "bronze_points"))


def point_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct rallies and their winners from the noisy point entries."""
    return points.point_winners(read_dataset(spark, data_dir, "bronze_points"))


def key_point_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every game point with the team that holds it and best-of-three and best-of-five match point flags."""
    return points.get_key_point_holders(read_dataset(spark, data_dir, "bronze_points"))


def longest_deuce_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 games by number of deuces."""
    return points.longest_deuce_games(read_dataset(spark, data_dir, "bronze_points"))


def longest_point_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's longest run of consecutive rallies won in each match."""
    return points.longest_point_runs(read_dataset(spark, data_dir, "bronze_points"))


def key_point_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rates of the five kinds of key point by category and round, with rollup totals."""
    return points.compute_key_point_rates(*read_bronze(spark, data_dir))


def approx_key_point_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the refine job's five flag percentages directly from bronze, without running the job."""
    return points.estimate_key_point_percentages(
        read_dataset(spark, data_dir, "bronze_points")
    )


def win_rate_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team 1's match win rate from each score state."""
    return points.compute_win_rate_by_score(*read_bronze(spark, data_dir))


def filter_date_window(
    spark: SparkSession, data_dir: str, window: DateWindow = SUMMER_SEASON
) -> DataFrame:
    """Return the stored points of matches played within a date range."""
    bronze_inputs = read_dataset(spark, data_dir, "bronze_matches"), open_dataset(
        spark, data_dir, "bronze_points"
    )
    return points.filter_points_by_date_window(*bronze_inputs, window)


def comeback_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches won after losing the first set or facing a match point."""
    return matches.comeback_wins(*read_bronze(spark, data_dir))


def pace_of_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minutes per game by category and month."""
    return matches.pace_of_play(*read_bronze(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate match duration quantiles per category and round."""
    return matches.estimate_duration_quantiles(
        read_dataset(spark, data_dir, "bronze_matches")
    )


def category_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series of match counts per category."""
    return matches.category_calendar(read_dataset(spark, data_dir, "bronze_matches"))


def tournament_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each tournament's matches, players, dates and champions."""
    return matches.tournament_summary(read_dataset(spark, data_dir, "match_docs"))


def player_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's career statistics."""
    return players.player_records(read_dataset(spark, data_dir, "bronze_matches"))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the head-to-head record of any two pairs that have met."""
    return players.head_to_head(read_dataset(spark, data_dir, "bronze_matches"))


def monthly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 players by wins in each category and month."""
    return players.monthly_leaderboard(read_dataset(spark, data_dir, "bronze_matches"))


def player_set_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sets, tie-breaks and deciding sets each player played and won."""
    return players.player_set_record(*read_bronze(spark, data_dir))


def key_point_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the game, set and match points that each player held, converted, faced and saved."""
    return players.key_point_conversion(*read_bronze(spark, data_dir))


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct players per category."""
    return players.estimate_active_players(
        read_dataset(spark, data_dir, "bronze_matches")
    )


def player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's form, rest days and workload before every match."""
    return careers.player_form(read_dataset(spark, data_dir, "bronze_matches"))


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's longest and current winning streaks."""
    return careers.win_streaks(read_dataset(spark, data_dir, "bronze_matches"))


def partnership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each player's consecutive matches with the same partner into spells."""
    return careers.partnership_spells(read_dataset(spark, data_dir, "bronze_matches"))


def ranking_upsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' ranking points before each match and whether the lower-ranked team won."""
    return rankings.ranking_upsets(
        *read_datasets(spark, data_dir, "match_docs", "player_docs")
    )


def link_player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each name in the stored matches to a player id, allowing an edit distance of one."""
    return names.link_player_names(
        *read_datasets(spark, data_dir, "bronze_matches", "player_docs")
    )


def bracket_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which team advanced from each knockout match, to recover withheld winners and flag incorrect ones."""
    return draws.bracket_progression(read_dataset(spark, data_dir, "match_docs"))


def service_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which team served first in each match, and count both teams' holds and break points."""
    return service.service_breaks(read_dataset(spark, data_dir, "bronze_points"))
