"""Deduplicate bronze points into entries and derive rallies from them.

An entry is the latest row for a point key. A match has only a few hundred entries regardless of how
often it was loaded, so windows and collected lists over one match's entries are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchflow.functions.columns import named
from matchflow.functions.scores import ADVANTAGE, FORTY, TEAMS, opponent, set_winner
from matchflow.layers.scoring import flag_match_points, parse_scores, count_sets_won
from matchflow.operators.joins import find_hot_keys
from matchflow.operators.latest import get_latest_records
from matchflow.schemas import POINT_KEY
from matchflow.settings import BEST_OF_THREE

PLAY_ORDER_WINDOW = (
    "PARTITION BY match_id ORDER BY set_number, game_number, point_number"
)
SCORE_STATE_COLUMNS = ("sets_1", "sets_2", "games_1", "games_2", "value_1", "value_2")
HAS_POINT_VALUES = "value_1 IS NOT NULL AND value_2 IS NOT NULL"

_PRECEDING_ROWS_WINDOW = (
    f"{PLAY_ORDER_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)
_SKEWED_MATCH_ROW_THRESHOLD = 1000


def get_latest_entries(points_df: DataFrame) -> DataFrame:
    """Return the most recently loaded bronze row for each point key, with an `ends_set` flag.

    Matches skewed by repeated loads are deduplicated first with an aggregation, which is distributed across
    all tasks. All rows then need one shuffle and one sort, which later steps by match, set or game reuse.
    """
    hot_keys_df = find_hot_keys(
        points_df.select("match_id"), _SKEWED_MATCH_ROW_THRESHOLD
    )
    if hot_keys_df is not None:
        is_hot_key = f"match_id IN ({', '.join(str(row.match_id) for row in hot_keys_df.collect())})"
        deduplicated_df = get_latest_records(
            points_df.filter(is_hot_key), POINT_KEY, ["created_at"]
        )
        points_df = points_df.filter(f"NOT {is_hot_key}").unionByName(deduplicated_df)
    dedup_window = (
        f"{PLAY_ORDER_WINDOW}, created_at, game_score_start, point_score_start"
    )
    same_set, same_game, same_point = (
        f"lead({column}) OVER ({dedup_window}) <=> {column}" for column in POINT_KEY[1:]
    )
    flag_columns = named(
        is_superseded=f"{same_set} AND {same_game} AND {same_point}",
        ends_set=f"NOT {same_set}",
    )
    return (
        points_df.select("*", *flag_columns)
        .filter("NOT is_superseded")
        .drop("is_superseded")
    )


def adjacent_value_in_game(window_function: str, expression: str) -> str:
    """Build SQL for a value from the game's previous (`lag`) or next (`lead`) row; null at game boundaries."""
    same_game = " AND ".join(
        f"{window_function}({column}) OVER ({PLAY_ORDER_WINDOW}) = {column}"
        for column in ("set_number", "game_number")
    )
    return f"if({same_game}, {window_function}({expression}) OVER ({PLAY_ORDER_WINDOW}), NULL)"


def score_entries(
    points_df: DataFrame, sets_to_win: int = BEST_OF_THREE, **running_aggregates: str
) -> DataFrame:
    """Return the entries with all the scoring columns described in `matchflow.layers.scoring`.

    A set's last entry holds its winner in `set_goes_to`, so a running count gives the set score
    without a join. Each keyword adds an aggregate over the match's preceding entries in the same pass.
    """
    set_winner_expr = f"if(ends_set AND set_number IS NOT NULL, {set_winner('game_score_start', 'point_score_start')}, 0)"
    window_exprs = {
        name: f"{aggregate} OVER ({_PRECEDING_ROWS_WINDOW})"
        for name, aggregate in running_aggregates.items()
    }
    scored_df = (
        parse_scores(get_latest_entries(points_df))
        .select("*", *named(set_goes_to=set_winner_expr))
        .select(
            "*",
            *named(
                **count_sets_won("set_goes_to", _PRECEDING_ROWS_WINDOW), **window_exprs
            ),
        )
    )
    return flag_match_points(scored_df, sets_to_win)


def rallies(points_df: DataFrame) -> DataFrame:
    """Return the scored entries with valid point values, dropping consecutive duplicate scores within a game.

    Adds `rally_number`, sequential within the match, and the `winner` inferred from the next score. The
    leader wins a game's last rally if it is a game point. The winner is null where the feed has gaps.
    """
    state_columns = ("set_number", "game_number", "value_1", "value_2")
    current_state = f"struct({', '.join(state_columns)})"
    lead_exprs = {
        f"next_{name}": f"lead({name}) OVER ({PLAY_ORDER_WINDOW})"
        for name in state_columns
    }
    ends_game = (
        "(next_set_number = set_number AND next_game_number = game_number) IS NOT TRUE"
    )
    winner_clauses = " ".join(
        f"WHEN {_next_score_favours(team)} THEN {team}" for team in TEAMS
    )
    return (
        score_entries(
            points_df,
            rally_before=f"last(if({HAS_POINT_VALUES}, {current_state}, NULL), true)",
        )
        .filter(f"{HAS_POINT_VALUES} AND NOT rally_before <=> {current_state}")
        .select(
            "*",
            *named(
                rally_number=f"row_number() OVER ({PLAY_ORDER_WINDOW})", **lead_exprs
            ),
        )
        .select(
            "*",
            *named(
                winner=f"CASE WHEN {ends_game} THEN if(is_game_point, leader, NULL) {winner_clauses} END"
            ),
        )
        .drop("rally_before", *lead_exprs)
    )


def _next_score_favours(team: int) -> str:
    team_value = f"value_{team}"
    opponent_value = f"value_{opponent(team)}"
    gains_point = f"next_{team_value} - {team_value} = 1 AND next_{opponent_value} = {opponent_value}"
    opponent_has_advantage = (
        f"NOT is_tiebreak AND {team_value} = {FORTY} AND {opponent_value} = {ADVANTAGE}"
    )
    return f"({gains_point}) OR ({opponent_has_advantage} AND next_{team_value} = {FORTY} AND next_{opponent_value} = {FORTY})"
