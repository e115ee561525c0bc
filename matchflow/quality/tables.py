"""Data quality checks on the bronze tables: duplicates, unparseable values, gaps and conflicts with the point data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from matchflow.functions.columns import named, sum_columns
from matchflow.functions.scores import TEAMS, is_game_score, opponent, set_winner
from matchflow.functions.teams import has_full_lineup, winning_team
from matchflow.functions.times import duration_minutes, match_day, format_month
from matchflow.layers.bronze import current_matches
from matchflow.layers.entries import (
    HAS_POINT_VALUES,
    get_latest_entries,
    adjacent_value_in_game,
)
from matchflow.layers.scoring import compute_set_results, parse_scores
from matchflow.schemas import GAME_KEY, POINT_KEY, SET_KEY
from matchflow.settings import BEST_OF_THREE

logger = logging.getLogger(__name__)

DELAY_DAYS = (1, 7, 30)


def build_quality_report(matches: DataFrame, points: DataFrame) -> DataFrame:
    """Return one row per check with its checked and failed row counts. Each table is scanned once."""
    match_checks = {
        "repeated_match": "count(*) - 1",
        "bad_date": f"count_if({match_day()} IS NULL)",
        "bad_duration": f"count_if(duration IS NOT NULL AND {duration_minutes()} IS NULL)",
        "bad_lineup": f"count_if(NOT {has_full_lineup()})",
    }
    # Track each game's point numbers in a bitmap, 64 per row, so the shuffle scales with games rather than points.
    point_checks = {
        "repeated_point": "count(*) - bit_count(bit_or(shiftleft(1L, point_number & 63)))",
        "bad_game_score": f"count_if(games_1 IS NULL AND NOT {is_game_score('game_score_start')})",
        "bad_point_score": "count_if(call_1 IS NULL OR call_2 IS NULL)",
    }
    match_stats_df = matches.groupBy(*named(match_id="id")).agg(
        *named(match_rows="count(*)", **match_checks)
    )
    point_stats_df = (
        parse_scores(points)
        .groupBy(*GAME_KEY, *named(word="shiftright(point_number, 6)"))
        .agg(*named(point_rows="count(*)", **point_checks))
        .groupBy("match_id")
        .agg(*sum_columns("point_rows", *point_checks))
    )
    count_col_by_check = dict.fromkeys(match_checks, "match_rows") | dict.fromkeys(
        [*point_checks, "orphan_point"], "point_rows"
    )
    stack_args = ", ".join(
        f"'{check}', {count_col}, {check}"
        for check, count_col in count_col_by_check.items()
    )
    return (
        match_stats_df.join(point_stats_df, "match_id", "full")
        .select("*", *named(orphan_point="if(match_rows IS NULL, point_rows, 0)"))
        .agg(*sum_columns("match_rows", "point_rows", *count_col_by_check))
        .fillna(0)
        .selectExpr(
            f"stack({len(count_col_by_check)}, {stack_args}) AS (check_name, checked_rows, failed_rows)"
        )
    )


def find_gaps_by_match(points: DataFrame) -> DataFrame:
    """Count total, repeated and unparseable entries per match, along with missing games and sets."""
    entry_aggs = {
        "entries": "count(*)",
        "repeated_entries": "count_if(point_score_start = score_before)",
        "unreadable_entries": f"count_if(NOT ({HAS_POINT_VALUES}))",
    }
    entries_df = get_latest_entries(points).select(
        "*", *named(score_before=adjacent_value_in_game("lag", "point_score_start"))
    )
    return (
        parse_scores(entries_df)
        .groupBy(*GAME_KEY)
        .agg(*named(**entry_aggs))
        .groupBy(*SET_KEY)
        .agg(
            *sum_columns(*entry_aggs),
            *named(missing_games=_count_missing_numbers("game_number")),
        )
        .groupBy("match_id")
        .agg(
            *sum_columns(*entry_aggs, "missing_games"),
            *named(missing_sets=_count_missing_numbers("set_number")),
        )
    )


def load_counts(matches: DataFrame, points: DataFrame) -> DataFrame:
    """Count match rows, distinct loads and point rows for each stored match."""
    logger.info(
        "Reading %d match rows and %d point rows", matches.count(), points.count()
    )
    return (
        matches.groupBy(*named(match_id="id"))
        .agg(*named(match_rows="count(*)", loads="count(DISTINCT created_at)"))
        .join(
            points.groupBy("match_id").agg(*named(point_rows="count(*)")),
            "match_id",
            "left",
        )
        .fillna(0, ["point_rows"])
    )


def load_delays(matches: DataFrame) -> DataFrame:
    """Return, per month played, the loads within each `DELAY_DAYS` threshold of the match date and the maximum delay.

    Use this to size the lookback window of a daily load or backfill. A load is a distinct (id, load time) pair.
    """
    threshold_aggs = {
        f"within_{days}_days": f"count_if(delay <= {days})" for days in DELAY_DAYS
    }
    return (
        matches.select("id", "created_at", *named(played_on=match_day()))
        .filter("played_on IS NOT NULL")
        .distinct()
        .select(
            *named(
                month=format_month("played_on"),
                delay="datediff(CAST(created_at AS DATE), played_on)",
            )
        )
        .groupBy("month")
        .agg(
            *named(loads="count(*)", **threshold_aggs, longest_delay_days="max(delay)")
        )
    )


def reload_conflicts(points: DataFrame) -> DataFrame:
    """Return point keys whose loads conflict, with the earliest and latest scores. Compaction keeps the latest."""
    score_cols = "game_score_start, point_score_start"
    return (
        points.groupBy(*POINT_KEY)
        .agg(
            *named(
                copies="count(*)",
                differs=f"min(struct({score_cols})) <> max(struct({score_cols}))",
                first=f"min(struct(created_at, {score_cols}))",
                newest=f"max(struct(created_at, {score_cols}))",
            )
        )
        .filter("differs")
        .select(
            *POINT_KEY,
            "copies",
            *named(
                first_game_score="first.game_score_start",
                first_point_score="first.point_score_start",
            ),
            *named(
                newest_game_score="newest.game_score_start",
                newest_point_score="newest.point_score_start",
            ),
        )
    )


def find_heavy_hitter_matches(points: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Return matches that account for at least `min_share` of all point rows (at most 1 / `min_share` matches).

    Counts are exact. Only the id column is read and each task emits one partial count per match, so an
    approximate sketch would not be any cheaper.
    """
    total_rows = points.count()
    return (
        points.groupBy("match_id")
        .agg(*named(estimated_rows="count(*)", total_rows=f"{total_rows}L"))
        .filter(f"estimated_rows >= {min_share} * total_rows")
    )


def reconcile_results(
    matches: DataFrame, points: DataFrame, sets_to_win: int = BEST_OF_THREE
) -> DataFrame:
    """Compare each match's reported winner with the winner derived from its set results."""
    sets_won_df = (
        compute_set_results(points)
        .groupBy(*named(id="match_id"))
        .agg(
            *named(
                **{f"sets_{team}": f"int(count_if(winner = {team}))" for team in TEAMS}
            )
        )
    )
    winner_cases = " ".join(
        f"WHEN sets_{team} >= {sets_to_win} AND sets_{team} > sets_{opponent(team)} THEN 'team_{team}'"
        for team in TEAMS
    )
    verdict_expr = f"""CASE WHEN derived_winner IS NULL THEN 'unknown' WHEN reported_winner = derived_winner THEN 'agrees'
                       WHEN {winning_team("reported_winner")} IS NOT NULL THEN 'conflicts' ELSE 'recovered' END"""
    return (
        current_matches(matches, "winner")
        .withColumnRenamed("winner", "reported_winner")
        .join(sets_won_df, "id", "left")
        .fillna(0, ["sets_1", "sets_2"])
        .select("*", *named(derived_winner=f"CASE {winner_cases} END"))
        .select("*", *named(verdict=verdict_expr))
    )


def profile_duration_parsing(matches: DataFrame) -> DataFrame:
    """Return each distinct duration string with the minutes the daily summary parses from it."""
    return (
        matches.groupBy("duration")
        .agg(*named(row_count="count(*)"))
        .select(
            "duration",
            *named(duration_minutes=duration_minutes(fractions=False)),
            "row_count",
        )
    )


def profile_score_parsing(points: DataFrame) -> DataFrame:
    """Return each distinct pair of game and point score strings with the values the silver layer parses from it."""
    raw_scores_df = points.groupBy("game_score_start", "point_score_start").agg(
        *named(row_count="count(*)")
    )
    return parse_scores(raw_scores_df).select(
        "*", *named(set_winner=set_winner("game_score_start", "point_score_start"))
    )


def _count_missing_numbers(number_col: str) -> str:
    """Build a SQL aggregate counting the numbers missing from 1 to the column's maximum. Values must be distinct."""
    return f"greatest(max({number_col}), 0) - count_if({number_col} >= 1)"
