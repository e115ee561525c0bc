"""Forecast knock-out draws from Elo ratings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from matchflow.analytics.draws import DRAW_POSITION_COLUMNS, get_draw_matches
from matchflow.functions.columns import named
from matchflow.functions.scores import TEAMS
from matchflow.functions.teams import SIDES, resolve_name_on_side
from matchflow.functions.times import match_day, format_month
from matchflow.layers.bronze import union_batches
from matchflow.layers.results import appearances
from matchflow.models.ratings import ELO_SCALE, ELO_INITIAL_RATING
from matchflow.operators.checkpoints import (
    checkpoint,
    checkpoint_iteration,
    checkpoint_with_metrics,
)
from matchflow.operators.joins import lookup_join, disable_broadcast
from matchflow.operators.latest import get_latest_records

_ENTRANT_COLUMNS = ("tournament", "match_id", "team", "seat", "rating")


def compute_title_probabilities(match_docs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each entrant of each complete draw with its `rating` and its `win_chance` of getting past each `round`.

    `ratings` is the output of `compute_elo_ratings`. An entrant is a team in a first-round match, rated as the mean
    of its two players' ratings before that match's month. All draws are processed together, one round per iteration.
    """
    entrants = _get_rated_entrants(
        _get_first_round_matches(match_docs), ratings
    ).select("*", *named(win_chance="1D"))
    contenders, metrics = checkpoint_with_metrics(
        entrants, first_round="coalesce(max(round), 1)"
    )
    round_results = []
    for _ in range(metrics["first_round"].bit_length()):
        round_result, _ = checkpoint_iteration(_advance_round(contenders))
        round_results.append(round_result)
        next_round = {"seat": "seat DIV 2", "round": "int(round DIV 2)"}
        contenders = round_result.filter("round > 1").select(
            *named(
                **{name: next_round.get(name, name) for name in round_result.columns}
            )
        )
    return reduce(DataFrame.union, round_results).select(
        "tournament", "match_id", "team", "round", "rating", "win_chance"
    )


def _get_first_round_matches(match_docs: DataFrame) -> DataFrame:
    """Return each tournament's first-round matches, if the round size is a power of two and every position is filled."""
    player_columns = (
        f"{resolve_name_on_side(f'players.team_{team}', side)} AS team_{team}_{side}"
        for team in TEAMS
        for side in SIDES
    )
    matches = get_draw_matches(
        match_docs, f"{format_month(match_day())} AS month", *player_columns
    )
    deduplicated = checkpoint(
        get_latest_records(matches, DRAW_POSITION_COLUMNS, ["id"])
    )
    first_rounds = (
        deduplicated.groupBy("tournament", "round")
        .agg(*named(filled="count_if(index < round)"))
        .groupBy("tournament")
        .agg(*named(round="max(round)", filled="max_by(filled, round)"))
        .filter("bit_count(round) = 1 AND filled = round")
    )
    return lookup_join(
        deduplicated.filter("index < round"),
        first_rounds,
        ["tournament", "round"],
        "semi",
    )


def _get_rated_entrants(matches: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each team with its draw position (`seat`) and `rating`.

    Each player's window partition is bounded by the number of calendar months.
    """
    player_appearances = checkpoint(appearances(matches))
    lookup_keys = player_appearances.select("player", "month").dropna().distinct()
    # As-of lookup: key rows have a null rating, so they sort before the rating for the same month.
    prior_rating = "last(rating_after, true) OVER (PARTITION BY player ORDER BY month, rating_after)"
    prior_ratings = (
        union_batches(lookup_keys, ratings.select("player", "month", "rating_after"))
        .select("*", *named(rating=prior_rating))
        .filter("rating_after IS NULL AND rating IS NOT NULL")
        .drop("rating_after")
    )
    return (
        lookup_join(player_appearances, prior_ratings, ["player", "month"], "left")
        .groupBy(
            "tournament",
            "round",
            "team",
            *named(match_id="id", seat="2L * index + team - 1"),
        )
        .agg(*named(rating=f"avg(coalesce(rating, {ELO_INITIAL_RATING}D))"))
    )


def _advance_round(contenders: DataFrame) -> DataFrame:
    """Update `win_chance` from the probability of reaching this round to the probability of winning it."""
    opponents = contenders.groupBy(
        "tournament", *named(seat="seat ^ 1", rival_rating="rating")
    )
    opponents = opponents.agg(*named(meets="sum(win_chance)"))
    win_probability = f"1 / (1 + pow(10, (rival_rating - rating) / {ELO_SCALE}))"
    return (
        contenders.join(disable_broadcast(opponents), ["tournament", "seat"])
        .groupBy(*_ENTRANT_COLUMNS, "round")
        .agg(*named(win_chance=f"sum(win_chance * meets * {win_probability})"))
    )
