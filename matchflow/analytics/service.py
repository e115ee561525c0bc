"""Serve statistics. The feed does not record the serving team, so it is inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchflow.analytics.points import game_results
from matchflow.functions.columns import named, sum_columns
from matchflow.functions.scores import TEAMS, opponent
from matchflow.layers.entries import rallies
from matchflow.schemas import GAME_KEY, SET_KEY

_COUNT_COLUMNS = (
    "serve_rallies",
    "serve_rallies_won",
    "break_points",
    "break_points_saved",
    "service_games",
    "holds",
)


def service_breaks(points: DataFrame) -> DataFrame:
    """Count service rallies and games played and won, and break points faced and saved, per match and team.

    Serve alternates by game, and servers win more rallies than receivers. The counts are therefore computed
    with each team as the first server, and `serves_first` follows the scenario in which servers win more
    rallies, with ties going to team 1. Tie-breaks take a turn in the serve order but are excluded from the counts.
    """
    server_aggs = {}
    for team in TEAMS:
        is_break_point = f"is_game_point AND leader = {opponent(team)}"
        server_aggs[f"won_{team}"] = f"count_if(winner = {team})"
        server_aggs[f"faced_{team}"] = f"count_if({is_break_point})"
        server_aggs[f"saved_{team}"] = f"count_if({is_break_point} AND winner = {team})"
    decided_rallies = rallies(points).filter("winner IS NOT NULL AND NOT is_tiebreak")
    game_stats = decided_rallies.groupBy(*GAME_KEY).agg(
        *named(rallies="count(*)", **server_aggs)
    )

    def sum_for_team(metric: str) -> str:
        return f"coalesce(sum(if(team = 1, {metric}_1, {metric}_2)), 0)"

    # Each row aggregates the odd or even games of a set, assuming that `team` served them.
    stats_by_parity = (
        game_results(points)
        .join(game_stats, list(GAME_KEY), "left")
        .selectExpr("*", f"explode(array{TEAMS}) AS team")
        .groupBy(*SET_KEY, "team", *named(is_odd="pmod(game_number, 2)"))
        .agg(
            *named(
                last_game="max(game_number)",
                serve_rallies="coalesce(sum(rallies), 0)",
                serve_rallies_won=sum_for_team("won"),
                break_points=sum_for_team("faced"),
                break_points_saved=sum_for_team("saved"),
                service_games="count_if(winner IS NOT NULL AND NOT is_tiebreak)",
                holds="count_if(winner = team AND NOT is_tiebreak)",
            )
        )
    )
    over_set = "OVER (PARTITION BY match_id, set_number)"
    is_set_end = f"team = 1 AND last_game = max(last_game) {over_set}"
    games_before_set = f"sum(length) OVER (PARTITION BY match_id ORDER BY set_number) - sum(length) {over_set}"
    serving_count_exprs = {
        name: f"if(serves_first = is_first_turn, {name}, 0)" for name in _COUNT_COLUMNS
    }
    serve_scenarios = (
        stats_by_parity.select("*", *named(length=f"if({is_set_end}, last_game, 0)"))
        .select("*", *named(is_first_turn=f"pmod({games_before_set} + is_odd, 2) = 1"))
        .selectExpr("*", "explode(array(true, false)) AS serves_first")
        .select("match_id", "team", "serves_first", *named(**serving_count_exprs))
        .groupBy("match_id", "team", "serves_first")
        .agg(*sum_columns(*_COUNT_COLUMNS))
    )
    team_1_serves_first = "serves_first = (team = 1)"
    serve_win_margin = f"sum(if({team_1_serves_first}, serve_rallies_won, -serve_rallies_won)) OVER (PARTITION BY match_id)"
    return (
        serve_scenarios.select(
            "*",
            *named(
                evidence=serve_win_margin,
                known="sum(serve_rallies) OVER (PARTITION BY match_id)",
            ),
        )
        .filter(f"known > 0 AND ({team_1_serves_first}) = (evidence >= 0)")
        .select(serve_scenarios.columns)
    )
