"""Reconstruct each set's game-by-game score progression from the recorded games and the reported result.

A set has at most thirteen games and a match has only a few sets, so a set's anchors fit in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchflow.functions.columns import named
from matchflow.functions.scores import GAMES_TO_WIN_SET, TEAMS, opponent, leading_team
from matchflow.functions.teams import winning_team
from matchflow.layers.bronze import current_matches
from matchflow.models.climbs import (
    START_ANCHOR,
    anchor_sql,
    finish,
    validate_score_sequences,
)
from matchflow.schemas import SET_KEY

_MATCH_WINDOW = "OVER (PARTITION BY match_id)"
_LEADER = leading_team("last.a", "last.b")


def is_set_over(a: str, b: str) -> str:
    max_games = f"greatest({a}, {b})"
    return f"({max_games} > {GAMES_TO_WIN_SET} OR ({max_games} = {GAMES_TO_WIN_SET} AND abs({a} - {b}) >= 2))"


_IS_OVER = is_set_over("last.a", "last.b")


def reconstruct_sets(
    games: DataFrame, matches: DataFrame, sets_to_win: int
) -> DataFrame:
    """Return each played set, recorded or not, with its `anchors` and its match's `no_advantage` and `sheet`.

    `games` has one row per recorded game with its `start` (team 1's game count before it), its
    `evident_winner`, and the `ends_at_deuce` and `goes_past_deuce` flags.
    """
    sets = _resolve_unfinished_sets(
        _resolve_set_endings(_build_played_sets(games, matches, sets_to_win)),
        sets_to_win,
    )
    won_1, won_2 = (
        f"count_if({_IS_OVER} AND {_LEADER} = {team}) {_MATCH_WINDOW}" for team in TEAMS
    )
    has_score_mismatch = (
        f"bool_or(told.a <> last.a OR told.b <> last.b) {_MATCH_WINDOW}"
    )
    sets = sets.select(
        "*", *named(won_1=won_1, won_2=won_2, differs=has_score_mismatch)
    )
    status = f"""CASE WHEN differs THEN 'conflicts_with_score'
                     WHEN greatest(won_1, won_2) < {sets_to_win} THEN 'unfinished'
                     WHEN {leading_team("won_1", "won_2")} <> told_winner THEN 'conflicts_with_winner'
                     ELSE 'complete' END"""
    return sets.select(*SET_KEY, "anchors", "no_advantage", *named(sheet=status))


def _build_played_sets(
    games: DataFrame, matches: DataFrame, sets_to_win: int
) -> DataFrame:
    """Return each set's game-start anchors, its last anchored game's `evident_winner` and its reported score (`told`)."""
    game_columns = ("game_number", "evident_winner", "ends_at_deuce", "goes_past_deuce")
    observed = games.select(
        *SET_KEY, *game_columns, *named(a="start", b="game_number - 1 - start")
    )
    game_starts = validate_score_sequences(observed, SET_KEY, "game_number")
    anchors = f"transform(a, (games, rank) -> {anchor_sql('games', 'b[rank]', 'game_number[rank]')})"
    set_summary = f"struct({anchors} AS anchors, get(evident_winner, size(a) - 1) AS evident_winner)"
    by_match = game_starts.groupBy("match_id").agg(
        *named(
            starts=f"map_from_entries(collect_list(struct(set_number, {set_summary})))",
            last_recorded="max(set_number)",
            no_advantage="sum(size(array_remove(ends_at_deuce, false))) > 1 AND NOT any(array_max(goes_past_deuce))",
        )
    )
    set_score = anchor_sql("left(text, 1)", "right(text, 1)")
    reported_scores = rf"transform(regexp_extract_all(score, r'\b[0-7]-[0-7]\b', 0), text -> {set_score})"
    reported_results = current_matches(matches, "score", "winner").select(
        *named(match_id="id", told=reported_scores, told_winner=winning_team())
    )
    num_sets = (
        f"least({2 * sets_to_win - 1}, greatest(last_recorded, array_size(told)))"
    )
    nonzero_anchors = (
        "filter(coalesce(own.anchors, array()), score -> score.a + score.b > 0)"
    )
    sets = (
        by_match.join(reported_results, "match_id", "left")
        .select(
            "*", *named(played=num_sets, set_number=f"explode(sequence(1, {num_sets}))")
        )
        .select("*", *named(own="try_element_at(starts, set_number)"))
        .select(
            *(*SET_KEY, "played", "no_advantage", "told_winner"),
            *named(
                anchors=f"array_prepend({nonzero_anchors}, {START_ANCHOR})",
                evident_winner="own.evident_winner",
                told="get(told, set_number - 1)",
            ),
        )
    )
    return _append_anchor(sets, "NULL")


def _append_anchor(sets: DataFrame, anchor: str) -> DataFrame:
    """Append `anchor` to `anchors` unless it is null, and set `last` to the final element."""
    other_columns = [name for name in sets.columns if name not in ("anchors", "last")]
    extended = sets.select(
        *other_columns,
        *named(anchors=f"array_compact(array_append(anchors, {anchor}))"),
    )
    return extended.select("*", *named(last="element_at(anchors, -1)"))


def _resolve_set_endings(sets: DataFrame) -> DataFrame:
    """Resolve each set's last recorded game from its points, giving precedence to a consistent reported score."""
    score_after_last_game = anchor_sql(
        "last.a + int(evident_winner = 1)", "last.b + int(evident_winner = 2)"
    )
    is_reported_valid = f"greatest(told.a, told.b) <= {GAMES_TO_WIN_SET} OR abs(told.a - told.b) IN (1, 2)"
    is_reported_consistent = (
        f"({is_reported_valid}) AND told.a >= last.a AND told.b >= last.b"
    )
    contradicts_reported = (
        f"{is_reported_consistent} AND (told.a < after_last.a OR told.b < after_last.b)"
    )
    sets = sets.select("*", *named(after_last=score_after_last_game))
    sets = _append_anchor(
        sets, f"if(after_last.a IS NULL OR {contradicts_reported}, NULL, after_last)"
    )
    has_missing_games = f"NOT {_IS_OVER} AND told.a + told.b > last.a + last.b"
    return _append_anchor(
        sets, f"if({is_reported_consistent} AND {has_missing_games}, told, NULL)"
    )


def _resolve_unfinished_sets(sets: DataFrame, sets_to_win: int) -> DataFrame:
    """Complete unfinished sets whose winner can be inferred, and drop sets after the end of the match.

    An unfinished set before the last must not end the match early. Subject to that, it is assigned to the match
    winner if they need it to win, and otherwise to the set's leader. The last set is assigned to the reported
    winner if it wins them the match, unless the reported score shows that play stopped there.
    """
    outcome = f"struct(set_number, if({_IS_OVER}, {_LEADER}, NULL) AS winner, {_LEADER} AS leader)"

    def count_later_sets(winner_condition: str) -> str:
        is_later = "later.set_number > this.set_number AND later.set_number < played"
        return f"size(filter(outcomes, later -> {is_later} AND later.winner {winner_condition}))"

    def count_sets_won(team: int | str) -> str:
        return f"size(filter(takers, taker -> taker = {team}))"

    def remaining_wins(team: int | str) -> str:
        """Return SQL for how many more sets the team can win before the last set."""
        return f"({sets_to_win - 1} - {count_sets_won(team)} - {count_later_sets(f'= {team}')})"

    match_winner = "coalesce(element_at(outcomes, -1).winner, told_winner)"
    last_set_winner = (
        f"if(told IS NULL AND {remaining_wins('told_winner')} = 0, told_winner, NULL)"
    )
    set_winner = f"""CASE WHEN greatest({", ".join(map(count_sets_won, TEAMS))}) >= {sets_to_win} THEN 0
                     WHEN this.winner IS NOT NULL THEN this.winner
                     WHEN this.set_number = played THEN {last_set_winner}
                     {" ".join(f"WHEN {remaining_wins(team)} <= 0 THEN {opponent(team)}" for team in TEAMS)}
                     WHEN {match_winner} IS NOT NULL AND {remaining_wins(match_winner)} > {count_later_sets("IS NULL")} THEN {match_winner}
                     ELSE coalesce(this.leader, 1) END"""
    append_winner = f"(takers, this) -> array_append(takers, {set_winner})"
    set_winners = (
        f"aggregate(slice(outcomes, 1, set_number), array(int(NULL)), {append_winner})"
    )
    resolved = (
        sets.select(
            "*", *named(outcomes=f"sort_array(collect_list({outcome}) {_MATCH_WINDOW})")
        )
        .select(*sets.columns, *named(taker=f"element_at({set_winners}, -1)"))
        .filter("NOT taker <=> 0")
    )
    final_score = finish(
        "last",
        "taker",
        lambda loser_games: f"{GAMES_TO_WIN_SET} + int({loser_games} >= {GAMES_TO_WIN_SET - 1})",
    )
    return _append_anchor(resolved, f"if({_IS_OVER}, NULL, {final_score})")
