"""Reports on knockout draws.

Round 1 is the final. The winners at positions 2i and 2i + 1 meet at position i of the next round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchflow.functions.columns import named
from matchflow.functions.scores import TEAMS
from matchflow.functions.teams import player_ids
from matchflow.layers.bronze import get_latest_documents
from matchflow.operators.checkpoints import checkpoint
from matchflow.operators.joins import lookup_join

DRAW_POSITION_COLUMNS = ("tournament", "round", "index")


def get_draw_matches(match_docs: DataFrame, *columns: str) -> DataFrame:
    """Return the matches whose latest document has a valid draw position.

    Selects `id`, `DRAW_POSITION_COLUMNS` and the given SQL expressions.
    """
    latest_docs = get_latest_documents(
        match_docs, "connections.tournament", "round", "index", *columns
    )
    return latest_docs.filter("tournament IS NOT NULL AND round >= 1 AND index >= 0")


def bracket_progression(match_docs: DataFrame) -> DataFrame:
    """Return each draw match's `next_id`, the team that `advanced`, and a `verdict` on the reported winner.

    A team has advanced if it is the only one with a player in the next match. If several matches share a
    draw position, the one with the highest id is used as the next match.
    """
    team_id_exprs = (
        f"{player_ids(f'players.team_{team}')} AS ids_{team}" for team in TEAMS
    )
    matches = checkpoint(
        get_draw_matches(match_docs, "winner AS reported_winner", *team_id_exprs)
    )
    next_matches = matches.groupBy(
        "tournament", *named(next_round="round", next_index="index")
    ).agg(*named(next_id="max(id)", next_players="max_by(concat(ids_1, ids_2), id)"))
    next_position = named(
        next_round="int(if(round % 2 = 0, round DIV 2, 0))",
        next_index="int(index DIV 2)",
    )
    advances_1, advances_2 = (
        f"arrays_overlap(ids_{team}, next_players)" for team in TEAMS
    )
    verdict = """CASE WHEN advanced IS NULL THEN 'unknown' WHEN reported_winner = advanced THEN 'agrees'
                      WHEN reported_winner IN ('team_1', 'team_2') THEN 'conflicts' ELSE 'recovered' END"""
    return (
        lookup_join(
            matches.select("*", *next_position),
            next_matches,
            ["tournament", "next_round", "next_index"],
            "left",
        )
        .select(
            "*",
            *named(
                advanced=f"if({advances_1} <> {advances_2}, if({advances_1}, 'team_1', 'team_2'), NULL)"
            ),
        )
        .select(
            "id",
            *DRAW_POSITION_COLUMNS,
            "next_id",
            "advanced",
            "reported_winner",
            *named(verdict=verdict),
        )
    )
