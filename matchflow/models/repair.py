"""Reconstruct a valid rally-by-rally record of each match from incomplete or corrupt entries.

The repair runs top-down. The recorded games and the reported result determine each set's score progression and
thus each game's winner; each game's missing points are then filled in to match that winner.

Entries are sorted once and collected into one row per game, so joins run at game rather than point granularity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchflow.functions import scores
from matchflow.functions.columns import listed, named
from matchflow.functions.scores import (
    ADVANTAGE,
    FORTY,
    GAMES_TO_WIN_SET,
    POINT_CALLS,
    POINTS_TO_WIN_TIEBREAK,
)
from matchflow.layers.bronze import union_batches
from matchflow.layers.entries import get_latest_entries
from matchflow.layers.scoring import parse_scores
from matchflow.models.climbs import (
    LAST_ANCHOR,
    anchor_sql,
    interpolate_segments,
    finish,
    validate_score_sequences,
)
from matchflow.models.set_courses import is_set_over, reconstruct_sets
from matchflow.operators.checkpoints import checkpoint
from matchflow.operators.joins import disable_broadcast
from matchflow.schemas import GAME_KEY, POINT_KEY, SET_KEY
from matchflow.settings import BEST_OF_THREE

TIEBREAK_GAME = 2 * GAMES_TO_WIN_SET + 1

_IS_TIEBREAK = f"(game_number = {TIEBREAK_GAME})"
_POINTS_TO_WIN = f"if({_IS_TIEBREAK}, {POINTS_TO_WIN_TIEBREAK}, {FORTY + 1})"
_SCORE_TEXT_COLUMNS = ("game_score_start", "point_score_start")


def repair_score_sheets(
    matches: DataFrame, points: DataFrame, sets_to_win: int = BEST_OF_THREE
) -> DataFrame:
    """Return one row per rally of each match that has points, with its cleaned starting scores and `winner`.

    `source` is `recorded` for a rally with a valid entry, `corrected` for one whose entry was corrupt,
    and `filled` for one that was inferred; `entry_number` identifies the entry with its point score. All
    other entries are returned as stored, with the source `unused`, no `point_number` and a `reason`:
    `repeat`, `unreadable`, `out_of_order`, `no_such_position` (not allowed by the rules), or `after_the_end`.

    Missing games and sets are filled up to the reported score or, if that is unavailable, until the reported
    winner wins the deciding set. `sheet` is the resulting match status: `complete`, `unfinished` (the last
    rally may have no winner), `conflicts_with_score` or `conflicts_with_winner`.
    `no_advantage` flags matches whose games are decided by a single point at 40-all.
    """
    entries = checkpoint(_validate_entries(points, sets_to_win))
    recorded_games = checkpoint(_summarise_recorded_games(entries))
    sets = checkpoint(reconstruct_sets(recorded_games, matches, sets_to_win))
    set_segments = "inline(zip_with(anchors, slice(anchors, 2, size(anchors)), (here, next) -> struct(here, next)))"
    games = checkpoint(
        interpolate_segments(
            sets.selectExpr(*SET_KEY, "no_advantage", "sheet", set_segments)
        )
        .select(
            *SET_KEY,
            "no_advantage",
            "sheet",
            "a",
            "b",
            *named(game_number="a + b + 1", taker="winner"),
        )
        .join(
            disable_broadcast(recorded_games.select(*GAME_KEY, "strays")),
            list(GAME_KEY),
            "left",
        )
        # Keep the game after a set's last anchor only if the recording stops partway through it.
        .filter(
            f"taker IS NOT NULL OR (NOT {is_set_over('a', 'b')} AND strays IS NOT NULL)"
        )
        .select(
            *GAME_KEY,
            "no_advantage",
            "sheet",
            "taker",
            *named(games_1="a", strays="coalesce(strays, 0)"),
        )
    )
    return union_batches(
        _reconstruct_rallies(games, entries), _find_unused_entries(entries, games, sets)
    )


def _validate_entries(points: DataFrame, sets_to_win: int) -> DataFrame:
    """Return one row per game with its entries checked by `validate_score_sequences`.

    `shows` holds team 1's game count in each entry, and `is_possible` flags valid set and game numbers.
    """
    is_in_progress = f"greatest(a, b) < {_POINTS_TO_WIN} OR abs(a - b) < 2"
    # Tie-break scores are unbounded, but one far above the entry count is a misplaced regular point call.
    min_rank = (
        f"if({_IS_TIEBREAK}, (bigint(a) + b + 1) DIV 2 - {POINTS_TO_WIN_TIEBREAK}, 1)"
    )
    is_plausible = f"({_IS_TIEBREAK} OR least(a, b) < {ADVANTAGE})"
    # Cross-check the game score against the game number.
    is_valid_game_score = f"games_1 = game_number - 1L - games_2 AND NOT {is_set_over('games_1', 'games_2')}"
    observed = (
        parse_scores(get_latest_entries(points))
        .select(
            "*",
            *named(
                a=scores.point_value("call_1", _IS_TIEBREAK),
                b=scores.point_value("call_2", _IS_TIEBREAK),
            ),
        )
        .select(
            *(*POINT_KEY, *_SCORE_TEXT_COLUMNS, "b"),
            *named(
                a=f"if(({is_in_progress}) AND {is_plausible}, a, NULL)",
                shows=f"if({is_valid_game_score}, games_1, NULL)",
            ),
        )
    )
    is_valid_position = f"set_number BETWEEN 1 AND {2 * sets_to_win - 1} AND game_number BETWEEN 1 AND {TIEBREAK_GAME}"
    validated = validate_score_sequences(
        observed, GAME_KEY, "point_number", f"NOT {_IS_TIEBREAK}", min_rank
    )
    return validated.select("*", *named(is_possible=is_valid_position))


def _summarise_recorded_games(entries: DataFrame) -> DataFrame:
    """Summarise each recorded game for `reconstruct_sets`, including its count of rejected entries (`strays`)."""
    # Use the most frequent game score as the start, breaking ties by the higher value.
    votes = "if(games IS NULL, NULL, struct(size(shows) - size(array_remove(shows, games)) AS votes, games AS games))"
    summary_columns = named(
        start=f"array_max(transform(array_distinct(shows), games -> {votes})).games",
        last=LAST_ANCHOR,
    )
    games = entries.filter("is_possible").select(*GAME_KEY, "strays", *summary_columns)
    max_points = "greatest(last.a, last.b)"
    return games.select(
        *(*GAME_KEY, "start", "strays"),
        *named(
            evident_winner=f"if({max_points} >= {_POINTS_TO_WIN} - 1, {scores.leading_team('last.a', 'last.b')}, NULL)",
            ends_at_deuce=f"NOT {_IS_TIEBREAK} AND last.a = {FORTY} AND last.b = {FORTY}",
            goes_past_deuce=f"NOT {_IS_TIEBREAK} AND {max_points} > {FORTY}",
        ),
    )


def _reconstruct_rallies(games: DataFrame, entries: DataFrame) -> DataFrame:
    anchor_columns = ("a", "b", "point_number", "shows", "strays_before")
    anchors = entries.select(
        *GAME_KEY,
        *named(**{name: f"slice({name}, 1, size(a))" for name in anchor_columns}),
    )
    win_margin = f"if(no_advantage AND NOT {_IS_TIEBREAK}, 1, 2)"
    final_score = finish(
        "last",
        "taker",
        lambda loser_points: f"greatest({_POINTS_TO_WIN}, {loser_points} + {win_margin})",
    )
    # A game's first segment starts at an implicit 0-0, so it is empty if an entry already records 0-0.
    segment_arrays = {
        **{f"here_{score_col}": f"array_prepend({score_col}, 0)" for score_col in "ab"},
        **{
            f"next_{score_col}": f"array_append({score_col}, ending.{score_col})"
            for score_col in "ab"
        },
        "place": "array_prepend(point_number, NULL)",
        "shows": "array_prepend(shows, NULL)",
        "strays_before": "array_prepend(strays_before, 0L)",
        "strays_before_next": "array_append(strays_before, strays)",
    }
    endpoints = named(
        here=anchor_sql("here_a", "here_b", "place"),
        next=f"nvl2(next_a, {anchor_sql('next_a', 'next_b')}, NULL)",
    )
    segments = (
        games.join(disable_broadcast(anchors), list(GAME_KEY), "left")
        .select(
            *games.columns,
            *named(
                **{name: f"coalesce({name}, array())" for name in anchor_columns},
                last=LAST_ANCHOR,
            ),
        )
        .select("*", *named(ending=final_score))
        .select(*games.columns, *named(**segment_arrays))
        .selectExpr(*games.columns, f"inline(arrays_zip({listed(segment_arrays)}))")
        .filter("next_a IS NULL OR next_a + next_b > 0")
        .select("*", *endpoints, *named(spare="strays_before_next - strays_before"))
    )

    calls = f"array({', '.join(repr(call) for call in POINT_CALLS)})"
    call_1, call_2 = (
        f"{calls}[{score_col} - greatest(least(a, b) - {FORTY}, 0)]"
        for score_col in "ab"
    )
    # Mark one interpolated rally as corrected for each rejected entry between the segment's anchors.
    source = """CASE WHEN step = 0 AND here.place IS NOT NULL THEN if(shows = games_1, 'recorded', 'corrected')
                     WHEN step + int(here.place IS NULL) <= spare THEN 'corrected' ELSE 'filled' END"""
    return interpolate_segments(segments).select(
        *GAME_KEY,
        *named(
            point_number="a + b + 1",
            game_score_start="concat(games_1, ' - ', game_number - 1 - games_1)",
            point_score_start=f"if({_IS_TIEBREAK}, concat(a, '-', b), concat({call_1}, ':', {call_2}))",
        ),
        "winner",
        *named(source=source, entry_number="if(step = 0, here.place, NULL)"),
        *("no_advantage", "sheet"),
    )


def _find_unused_entries(
    entries: DataFrame, games: DataFrame, sets: DataFrame
) -> DataFrame:
    played_games = disable_broadcast(games.select(*GAME_KEY, *named(is_played="true")))
    match_statuses = disable_broadcast(
        sets.filter("set_number = 1").select("match_id", "no_advantage", "sheet")
    )
    reason = """CASE WHEN NOT is_possible THEN 'no_such_position'
                     WHEN is_played IS NULL THEN 'after_the_end' ELSE flaw END"""
    return (
        entries.join(played_games, list(GAME_KEY), "left")
        .filter("is_played IS NULL OR element_at(flaw, -1) IS NOT NULL")
        .selectExpr(
            *GAME_KEY,
            "is_possible",
            "is_played",
            f"inline(arrays_zip(point_number, flaw, {listed(_SCORE_TEXT_COLUMNS)}))",
        )
        .select(
            *GAME_KEY,
            *_SCORE_TEXT_COLUMNS,
            *named(source="'unused'", entry_number="point_number", reason=reason),
        )
        .filter("reason IS NOT NULL")
        .join(match_statuses, "match_id", "left")
        .fillna({"no_advantage": False, "sheet": "unfinished"})
    )
