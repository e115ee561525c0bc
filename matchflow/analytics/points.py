"""Reports on point-by-point data: sets, games, rallies and key points."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchflow.functions.columns import listed, named, sum_columns
from matchflow.functions.scores import TEAMS, parse_set_score
from matchflow.layers.bronze import current_matches
from matchflow.layers.entries import (
    PLAY_ORDER_WINDOW,
    SCORE_STATE_COLUMNS,
    get_latest_entries,
    rallies,
    score_entries,
)
from matchflow.layers.results import get_match_outcomes
from matchflow.layers.scoring import (
    POINT_FLAGS,
    count_flags_by_match,
    compute_set_results,
    parse_scores,
    score_points,
    wins_match,
)
from matchflow.operators.joins import KeyFilter
from matchflow.schemas import GAME_KEY, POINT_KEY, SET_KEY
from matchflow.settings import BEST_OF_FIVE, BEST_OF_THREE, DateWindow
from matchflow.sources.tables import Table


def set_results(points: DataFrame) -> DataFrame:
    """Return each set's last recorded score, its winner (0 if undecided), and the sets won before and after it."""
    return compute_set_results(points).select(
        *SET_KEY,
        *named(**parse_set_score("last.game_score_start", "last.point_score_start")),
        "winner",
        *named(**{f"sets_before_{team}": f"sets_{team}" for team in TEAMS}),
        *named(
            **{
                f"sets_after_{team}": f"sets_{team} + int(winner = {team})"
                for team in TEAMS
            }
        ),
    )


def game_results(points: DataFrame) -> DataFrame:
    """Count each game's entries, deuces and game points. `winner` is null unless the game ends on a game point."""
    return (
        parse_scores(get_latest_entries(points))
        .groupBy(*GAME_KEY)
        .agg(
            *named(
                entries="count(*)",
                deuce_entries="count_if(is_deuce)",
                **{
                    f"game_points_{team}": f"count_if(is_game_point AND leader = {team})"
                    for team in TEAMS
                },
                is_tiebreak="max_by(is_tiebreak, point_number)",
                winner="max_by(if(is_game_point, leader, NULL), point_number)",
            )
        )
    )


def point_winners(points: DataFrame) -> DataFrame:
    """Return each rally with its sequence number in the match, both point values and the winning team."""
    return rallies(points).select(
        *POINT_KEY, "rally_number", "value_1", "value_2", "winner"
    )


def get_key_point_holders(points: DataFrame) -> DataFrame:
    """Return every stored game point from the leading team's perspective, with set and match point flags."""
    return (
        score_points(points)
        .filter("is_game_point")
        .select(
            *(*POINT_KEY, "created_at", "leader"),
            *named(
                leader_value="greatest(value_1, value_2)",
                other_value="least(value_1, value_2)",
                leader_sets="if(leader = 1, sets_1, sets_2)",
            ),
            "is_set_point",
            *named(
                wins_best_of_three=wins_match(BEST_OF_THREE),
                wins_best_of_five=wins_match(BEST_OF_FIVE),
            ),
        )
    )


def longest_deuce_games(points: DataFrame, top_n: int = 100) -> DataFrame:
    """Rank the `top_n` games by rallies at deuce, breaking ties by most rallies and then lowest game key."""
    sort_key = f"struct(-deuces, -rallies, {listed(GAME_KEY)})"
    return (
        rallies(points)
        .groupBy(*GAME_KEY)
        .agg(*named(deuces="count_if(is_deuce)", rallies="count(*)"))
        .filter("deuces > 0")
        .select("*", *named(standing=sort_key))
        .orderBy("standing")
        .limit(top_n)
        .select(
            *named(rank="row_number() OVER (ORDER BY standing)"),
            *GAME_KEY,
            "deuces",
            "rallies",
        )
    )


def longest_point_runs(points: DataFrame) -> DataFrame:
    """Find each team's longest run of consecutive rallies won per match. A rally with no known winner ends a run."""
    is_run_start = f"NOT winner <=> lag(winner) OVER ({PLAY_ORDER_WINDOW})"
    cumulative_window = (
        f"{PLAY_ORDER_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    )
    runs = (
        rallies(points)
        .select("*", *named(started_here=f"if({is_run_start}, rally_number, NULL)"))
        .select(
            "match_id",
            *named(
                team="winner",
                start_rally=f"max(started_here) OVER ({cumulative_window})",
            ),
        )
        .filter("team IS NOT NULL")
        .groupBy("match_id", "team", "start_rally")
        .agg(*named(length="count(*)"))
    )
    return runs.groupBy("match_id", "team").agg(
        *named(
            rallies_won="sum(length)",
            longest_run="max(length)",
            start_rally="max_by(start_rally, shiftleft(length, 32) - start_rally)",
        )
    )


def compute_key_point_rates(matches: DataFrame, points: DataFrame) -> DataFrame:
    """Compute the share of point rows with each flag per category and round, per category, and overall."""
    match_details = current_matches(
        matches, "category", "round_name"
    ).withColumnRenamed("id", "match_id")
    return (
        count_flags_by_match(points)
        .join(match_details, "match_id", "left")
        .rollup("category", "round_name")
        .agg(
            *sum_columns("point_count", *POINT_FLAGS),
            *named(
                matches="count(*)",
                level="CASE grouping_id() WHEN 0 THEN 'round' WHEN 1 THEN 'category' ELSE 'all' END",
            ),
        )
        .select(
            *("level", "category", "round_name", "point_count", "matches"),
            *named(
                **{f"share_{flag}": f"{flag} / point_count" for flag in POINT_FLAGS}
            ),
        )
    )


def estimate_key_point_percentages(points: DataFrame) -> DataFrame:
    """Return a single row with the percentage of bronze rows on which the refine job would set each flag.

    Intended as a check before a full run; it costs one scan and one stored row per set. The figures are exact,
    because sampling rows would lose the set scores and sampling matches can miss the largest ones.
    """
    flags = ("deuce", "tiebreak", "game_point", "set_point", "match_point")
    percentage_aggs = {
        f"pct_{flag}": f"100 * sum({flag}) / sum(point_count)" for flag in flags
    }
    return count_flags_by_match(points).agg(
        *named(point_count="coalesce(sum(point_count), 0)", **percentage_aggs)
    )


def get_score_states_with_winner(matches: DataFrame, points: DataFrame) -> DataFrame:
    """Return the entries with a fully parsed score in matches that have a winner, joined to the `winning_team`."""
    winners = (
        get_match_outcomes(matches)
        .filter("winning_team IS NOT NULL")
        .selectExpr("id AS match_id", "winning_team")
    )
    return (
        score_entries(points)
        .select(*POINT_KEY, *SCORE_STATE_COLUMNS)
        .dropna(subset=SCORE_STATE_COLUMNS)
        .join(winners, "match_id")
    )


def compute_win_rate_by_score(matches: DataFrame, points: DataFrame) -> DataFrame:
    """For each score state, count the matches that reached it and compute team 1's wins and win rate."""
    return (
        get_score_states_with_winner(matches, points)
        .select("match_id", "winning_team", *SCORE_STATE_COLUMNS)
        .distinct()
        .groupBy(*SCORE_STATE_COLUMNS)
        .agg(*named(matches="count(*)", team_1_wins="count_if(winning_team = 1)"))
        .select("*", *named(win_rate="team_1_wins / matches"))
    )


def filter_points_by_date_window(
    matches: DataFrame, points: DataFrame | Table, window: DateWindow
) -> DataFrame:
    """Return the stored point rows of matches played in the date window, with the match date as `played_on`.

    Points have no date column, so the filter is pushed down to their scan as match id ranges. On any Parquet
    source these ranges skip row groups and pages; on a warehouse table Spark also prunes partitions.
    """
    matches_in_window = get_match_outcomes(matches).filter(window.contains("played_on"))
    match_filter = KeyFilter(
        matches_in_window.selectExpr("id AS match_id", "played_on")
    )
    candidate_points = (
        points.read_near(match_filter.keys) if isinstance(points, Table) else points
    )
    return match_filter.join(
        candidate_points.filter(match_filter.spans("match_id")), ["match_id"]
    )
