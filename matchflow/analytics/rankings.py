"""Match results compared with point-in-time player rankings, as known before each match."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchflow.functions.columns import named
from matchflow.functions.scores import TEAMS
from matchflow.functions.teams import winning_team
from matchflow.functions.times import match_day
from matchflow.layers.bronze import get_latest_documents
from matchflow.operators.checkpoints import checkpoint
from matchflow.operators.joins import lookup_join
from matchflow.operators.latest import get_latest_records
from matchflow.schemas import FETCH_ORDER


def get_ranking_points_as_of(
    player_days: DataFrame, player_docs: DataFrame
) -> DataFrame:
    """Return the latest ranking `points` fetched before `played_on`, for each distinct `player_id` and date.

    This is an as-of join. Both sides are deduplicated to one row per player and day, so a player's window
    partition is bounded by the number of days, however many matches and crawls they appear in.
    """
    ranking_snapshots = player_docs.filter("ranking.points IS NOT NULL").selectExpr(
        "id AS player_id",
        "CAST(fetched_at AS DATE) AS day",
        *FETCH_ORDER,
        "ranking.points",
    )
    daily_rankings = get_latest_records(
        ranking_snapshots, ["player_id", "day"], FETCH_ORDER
    ).drop(*FETCH_ORDER)
    lookup_keys = (
        player_days.selectExpr("player_id", "played_on AS day").dropna().distinct()
    )
    # Lookup rows have null points, so they sort before any ranking fetched on the same day.
    as_of_window = "PARTITION BY player_id ORDER BY day, points NULLS FIRST ROWS UNBOUNDED PRECEDING"
    return (
        daily_rankings.unionByName(lookup_keys, allowMissingColumns=True)
        .select("*", *named(known=f"last(points, true) OVER ({as_of_window})"))
        .filter("points IS NULL AND known IS NOT NULL")
        .selectExpr("player_id", "day AS played_on", "known AS points")
    )


def ranking_upsets(match_docs: DataFrame, player_docs: DataFrame) -> DataFrame:
    """Return decided matches with full lineups, both teams' ranking points and whether the lower-ranked team won."""
    latest_docs = get_latest_documents(
        match_docs,
        f"{match_day()} AS played_on",
        "winner",
        "players.team_1.id AS ids_1",
        "players.team_2.id AS ids_2",
    )
    match_players = checkpoint(
        latest_docs.filter(f"{winning_team()} IS NOT NULL AND played_on IS NOT NULL")
        .filter("array_size(ids_1) = 2 AND array_size(ids_2) = 2")
        .selectExpr(
            "id",
            "played_on",
            "winner",
            "posexplode(concat(ids_1, ids_2)) AS (seat, player_id)",
        )
    )
    team_points_aggs = {}
    for team in TEAMS:
        member_points = f"if(seat DIV 2 + 1 = {team}, points, NULL)"
        team_points_aggs[f"team_{team}_points"] = (
            f"if(count({member_points}) = 2, try_sum({member_points}), NULL)"
        )
    is_upset = "if(winner = 'team_1', team_1_points < team_2_points, team_2_points < team_1_points)"
    return (
        lookup_join(
            match_players,
            get_ranking_points_as_of(match_players, player_docs),
            ["player_id", "played_on"],
            "left",
        )
        .groupBy("id", "played_on", "winner")
        .agg(*named(**team_points_aggs))
        .select("*", *named(is_upset=is_upset))
    )
