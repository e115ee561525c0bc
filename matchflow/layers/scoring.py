"""Parse point rows into the score before each point, the leading team, and game, set and match point flags.

The transformations add these columns, suffixed `_1` and `_2` for the two teams:

    games_N         games won in the set
    call_N          the team's side of the point score, as a string
    value_N         the call as a number: 0 to 4 in a regular game, the point count in a tie-break
    sets_N          sets won earlier in the match
    leader          the team leading the game, or null
    is_<flag>       one per entry in `POINT_FLAGS`; false, never null, if the score cannot be parsed
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchflow.functions import scores
from matchflow.functions.columns import listed, named, sum_columns
from matchflow.functions.scores import TEAMS
from matchflow.operators.checkpoints import checkpoint
from matchflow.operators.joins import join_counted_aggregate
from matchflow.schemas import SET_KEY
from matchflow.session import small_tasks
from matchflow.settings import BEST_OF_THREE

POINT_FLAGS = ("tiebreak", "deuce", "game_point", "set_point", "match_point")


def parse_scores(points: DataFrame) -> DataFrame:
    """Add the columns that can be derived from a row's `game_score_start` and `point_score_start` alone."""
    game_exprs = {f"games_{team}": scores.parse_games("_games", team) for team in TEAMS}
    call_exprs = {
        f"call_{team}": scores.parse_point_call("_calls", team) for team in TEAMS
    }
    value_exprs = {
        f"value_{team}": scores.point_value(f"call_{team}", "is_tiebreak")
        for team in TEAMS
    }
    validated_exprs = {
        "_games": f"if({scores.is_game_score('game_score_start')}, game_score_start, NULL)",
        "_calls": scores.normalize_point_score("point_score_start"),
    }
    parsed_df = (
        points.select("*", *named(**validated_exprs))
        .select("*", *named(**game_exprs, **call_exprs))
        .select("*", *named(is_tiebreak=scores.is_tiebreak("games_1", "games_2")))
        .select("*", *named(**value_exprs))
        .drop(*validated_exprs)
    )

    game_point_threshold = scores.game_point_value("is_tiebreak")
    is_deuce = f"call_1 = call_2 AND (call_1 = '40' OR (is_tiebreak AND value_1 >= {game_point_threshold}))"
    is_game_point = (
        f"value_1 <> value_2 AND greatest(value_1, value_2) >= {game_point_threshold}"
    )
    wins_set_1 = scores.next_game_wins_set("games_1", "games_2")
    wins_set_2 = scores.next_game_wins_set("games_2", "games_1")
    return parsed_df.select(
        "*",
        *named(
            leader=scores.leading_team("value_1", "value_2"),
            is_deuce=f"({is_deuce}) IS TRUE",
            is_game_point=f"({is_game_point}) IS TRUE",
            is_set_point=f"({is_game_point} AND if(value_1 > value_2, {wins_set_1}, {wins_set_2})) IS TRUE",
        ),
    )


def wins_match(sets_to_win: int) -> str:
    """Return a SQL predicate for a set point where the leader is one set away from winning the match."""
    return f"(is_set_point AND if(leader = 1, sets_1, sets_2) >= {sets_to_win - 1}) IS TRUE"


def flag_match_points(
    scored_df: DataFrame, sets_to_win: int = BEST_OF_THREE
) -> DataFrame:
    """Add `is_match_point` to rows that already have parsed scores and set scores."""
    return scored_df.select("*", *named(is_match_point=wins_match(sets_to_win)))


def count_sets_won(winner_expr: str, window_spec: str) -> dict[str, str]:
    """Return SQL for `sets_1` and `sets_2`, counting each team's wins in `winner_expr` over a window."""
    return {
        f"sets_{team}": f"int(count_if({winner_expr} = {team}) OVER ({window_spec}))"
        for team in TEAMS
    }


def compute_set_results(
    points: DataFrame,
    match_key: Sequence[str] = ("match_id",),
    tie_break: Sequence[str] = ("created_at",),
    **aggregates: str,
) -> DataFrame:
    """Return one row per set with its `last` row's scores, its `winner`, prior sets won, and any `aggregates`.

    Partial aggregation reduces each task's rows to one per set before the shuffle, so even a match that
    was loaded a million times causes no skew. Every match starts at 0-0, and a set with a null number
    neither precedes nor follows any other set.

    The aggregation is sort-based, so the result is computed eagerly under `small_tasks`.

    Args:
        match_key: The columns that uniquely identify a match.
        tie_break: The columns that break ties between rows at the set's last position; the highest value wins.
    """
    last_point = f"max(struct(game_number, point_number, {listed(tie_break)}, game_score_start, point_score_start))"
    prior_sets = f"PARTITION BY {listed(match_key)} ORDER BY set_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    sets_df = (
        points.groupBy(*match_key, "set_number")
        .agg(*named(last=last_point, **aggregates))
        .select(
            "*",
            *named(
                winner=scores.set_winner(
                    "last.game_score_start", "last.point_score_start"
                )
            ),
        )
        .select(
            "*",
            *named(**count_sets_won("if(set_number IS NULL, 0, winner)", prior_sets)),
        )
    )
    with small_tasks(points.sparkSession):
        return checkpoint(sets_df)


def score_points(points: DataFrame, sets_to_win: int = BEST_OF_THREE) -> DataFrame:
    """Add all columns listed in the module docstring to every bronze point row, including duplicates."""
    return score_points_with_sets(
        points, compute_set_results(points, _rows="count(*)"), sets_to_win
    )


def score_points_with_sets(
    points: DataFrame, sets_df: DataFrame, sets_to_win: int = BEST_OF_THREE
) -> DataFrame:
    """Score points like `score_points`, using each set's precomputed `sets_1`, `sets_2` and `_rows` count."""
    set_scores_df = sets_df.select(*SET_KEY, "sets_1", "sets_2", "_rows")
    joined_df = join_counted_aggregate(points, set_scores_df, SET_KEY, "left").fillna(
        0, ["sets_1", "sets_2"]
    )
    scored_df = parse_scores(joined_df)
    # Spark would push a filter on a flag below the parsing and re-parse for every reference to a parsed
    # column. Passing those columns through a generator acts as a barrier to predicate pushdown.
    parsed_cols = scored_df.columns[len(joined_df.columns) :]
    barrier_df = scored_df.selectExpr(
        *joined_df.columns, f"inline(array(struct({listed(parsed_cols)})))"
    )
    return flag_match_points(barrier_df, sets_to_win)


def count_flags_by_match(
    points: DataFrame, sets_to_win: int = BEST_OF_THREE
) -> DataFrame:
    """Return `point_count` and the number of rows `score_points` marks with each of `POINT_FLAGS`, per `match_id`.

    Uses a single scan and no join: set points are counted per set and leader, then counted as match points
    based on the results of the preceding sets.
    """
    row_level_flags = [flag for flag in POINT_FLAGS if flag != "match_point"]
    sets_df = compute_set_results(
        parse_scores(points),
        point_count="count(*)",
        **{flag: f"count_if(is_{flag})" for flag in row_level_flags},
        **{
            f"set_point_{team}": f"count_if(is_set_point AND leader = {team})"
            for team in TEAMS
        },
    )
    match_points = " + ".join(
        f"if(sets_{team} >= {sets_to_win - 1}, set_point_{team}, 0)" for team in TEAMS
    )
    return sets_df.groupBy("match_id").agg(
        *sum_columns("point_count", *row_level_flags),
        *named(match_point=f"sum({match_points})"),
    )
