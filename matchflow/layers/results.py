"""Derive lineups, partners and winners from stored matches. Players are identified by exact name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchflow.functions.columns import named
from matchflow.functions.scores import TEAMS
from matchflow.functions.teams import SIDES, has_full_lineup, winning_team
from matchflow.functions.times import match_day
from matchflow.layers.bronze import current_matches
from matchflow.schemas import NAME_COLUMNS


def get_match_outcomes(matches_df: DataFrame, *columns: str) -> DataFrame:
    """Return `id`, `played_on`, `winning_team` and the given columns for each match's latest row; any may be null."""
    return current_matches(matches_df, "played_at", "winner", *columns).select(
        "id", *named(played_on=match_day(), winning_team=winning_team()), *columns
    )


def get_full_lineup_matches(matches_df: DataFrame, *columns: str) -> DataFrame:
    """Return the outcomes of matches with four distinct players, including the four name columns."""
    return get_match_outcomes(matches_df, *NAME_COLUMNS, *columns).filter(
        has_full_lineup()
    )


def get_decided_matches(matches_df: DataFrame, *columns: str) -> DataFrame:
    """Return the matches that have a full lineup and a winner."""
    return get_full_lineup_matches(matches_df, *columns).filter(
        "winning_team IS NOT NULL"
    )


def get_dated_results(matches_df: DataFrame, *columns: str) -> DataFrame:
    """Return the matches that have a full lineup, a winner and a valid date."""
    return get_decided_matches(matches_df, *columns).filter("played_on IS NOT NULL")


def appearances(matches_df: DataFrame) -> DataFrame:
    """Unpivot the name columns into four rows per match, with `player`, `partner`, `team` and `side`."""
    player_structs = ", ".join(
        f"struct(team_{team}_{side} AS player, team_{team}_{partner_side} AS partner, {team} AS team, '{side}' AS side)"
        for team in TEAMS
        for side, partner_side in (SIDES, SIDES[::-1])
    )
    return matches_df.selectExpr("*", f"inline(array({player_structs}))").drop(
        *NAME_COLUMNS
    )


def sorted_team_pair(team: int) -> str:
    """Build a SQL struct of a team's two names, sorted into `first` and `second` regardless of court side."""
    name_columns = ", ".join(f"team_{team}_{side}" for side in SIDES)
    return f"struct(least({name_columns}) AS first, greatest({name_columns}) AS second)"


def select_winners_and_losers(decided_df: DataFrame, *columns: str) -> DataFrame:
    """Select the given SQL expressions, followed by the `winners` and `losers` pairs of each decided match."""
    return decided_df.selectExpr(
        *columns,
        f"if(winning_team = 1, {sorted_team_pair(1)}, {sorted_team_pair(2)}) AS winners",
        f"if(winning_team = 1, {sorted_team_pair(2)}, {sorted_team_pair(1)}) AS losers",
    )
