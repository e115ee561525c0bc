"""Models of match duration and win probability. Each is trained only on matches before a cutoff date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from matchflow.functions.columns import named
from matchflow.functions.scores import GAMES_TO_WIN_SET
from matchflow.functions.times import duration_minutes
from matchflow.layers.entries import (
    HAS_POINT_VALUES,
    PLAY_ORDER_WINDOW,
    get_latest_entries,
    adjacent_value_in_game,
    score_entries,
)
from matchflow.layers.results import (
    appearances,
    get_full_lineup_matches,
    get_match_outcomes,
)
from matchflow.operators.checkpoints import checkpoint
from matchflow.operators.joins import lookup_join
from matchflow.operators.regression import fit_ridge_regression, fit_win_probability
from matchflow.schemas import GAME_KEY, POINT_KEY, SET_KEY
from matchflow.settings import BEST_OF_THREE

MIN_DURATION_MINUTES = 1
MAX_DURATION_MINUTES = 300
# Smoothing prior: each player's record starts with this many matches at a 50% win rate.
PRIOR_MATCHES = 5
# Smoothing prior: each category and round starts with this many minutes at the baseline pace.
PRIOR_MINUTES = 1000


def impute_durations(
    matches: DataFrame,
    points: DataFrame,
    cutoff: date,
    sets_to_win: int = BEST_OF_THREE,
) -> DataFrame:
    """Return recorded, predicted and filled minutes for each match with points, preferring a plausible recorded value.

    The prediction is linear in the counts of rallies, games and sets, whether recorded or inferred from numbering
    gaps, and is scaled by a pace factor for each category and round.
    """
    group_key = "to_json(array(lower(trim(category)), lower(trim(round_name))))"
    is_plausible = f"minutes BETWEEN {MIN_DURATION_MINUTES} AND {MAX_DURATION_MINUTES}"
    features_df = checkpoint(
        get_match_outcomes(matches, "category", "round_name", "duration")
        .select("id", "played_on", *named(minutes=duration_minutes(), kind=group_key))
        .select(
            "*",
            *named(
                recorded_minutes=f"if({is_plausible}, minutes, NULL)",
                is_training=f"({is_plausible} AND played_on < DATE '{cutoff}') IS TRUE",
            ),
        )
        .join(_compute_match_lengths(points, sets_to_win), "id")
    )
    feature_cols = ("rallies", "games", "sets", "skipped_games", "skipped_sets")
    model = fit_ridge_regression(
        features_df.filter("is_training"), feature_cols, "recorded_minutes"
    )
    baseline = f"greatest({model}, {MIN_DURATION_MINUTES})" if model else "double(NULL)"
    features_df = features_df.select("*", *named(usual=baseline))
    pace = f"(sum(recorded_minutes) + {PRIOR_MINUTES}) / (sum(usual) + {PRIOR_MINUTES})"
    pace_factors = (
        features_df.filter("is_training").groupBy("kind").agg(*named(pace=pace))
    )
    return (
        lookup_join(features_df, pace_factors, ["kind"], "left")
        .select(
            "id",
            "recorded_minutes",
            "is_training",
            *named(predicted_minutes="usual * coalesce(pace, 1)"),
        )
        .select(
            "*", *named(filled_minutes="coalesce(recorded_minutes, predicted_minutes)")
        )
    )


def _compute_match_lengths(points: DataFrame, sets_to_win: int) -> DataFrame:
    def count_gaps_sql(number_col: str, max_number: int) -> str:
        """Return SQL counting gaps below the highest valid number. Out-of-range numbers are ignored as data errors."""
        valid_number = (
            f"if({number_col} BETWEEN 1 AND {max_number}, {number_col}, NULL)"
        )
        return f"coalesce(max({valid_number}), 0) - count({valid_number})"

    return (
        get_latest_entries(points)
        .select(
            "*", *named(score_before=adjacent_value_in_game("lag", "point_score_start"))
        )
        .groupBy(*GAME_KEY)
        .agg(*named(rallies="count_if((point_score_start = score_before) IS NOT TRUE)"))
        .groupBy(*SET_KEY)
        .agg(
            *named(
                rallies="sum(rallies)",
                games="count(*)",
                skipped=count_gaps_sql("game_number", 2 * GAMES_TO_WIN_SET + 1),
            )
        )
        .groupBy(*named(id="match_id"))
        .agg(
            *named(
                rallies="sum(rallies)",
                games="sum(games)",
                sets="count(*)",
                skipped_games="sum(skipped)",
                skipped_sets=count_gaps_sql("set_number", 2 * sets_to_win - 1),
            )
        )
    )


def predict_live_win_probability(
    matches: DataFrame, points: DataFrame, cutoff: date
) -> DataFrame:
    """Predict team 1's match win probability before each point entry, from the score and the play so far.

    Unparseable scores are forward-filled within the match. Game and point leads are transformed with `asinh`,
    so a larger lead always counts for more but an erroneous outlier does not dominate the fit.
    """
    running_window = (
        f"{PLAY_ORDER_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    )
    point_lead = f"if({HAS_POINT_VALUES}, {_dampen_lead('value_1 - value_2')}, NULL)"
    results = get_match_outcomes(matches).selectExpr(
        "id AS match_id", "winning_team = 1 AS team_1_won", "played_on"
    )
    features_df = checkpoint(
        score_entries(points)
        .select(
            *POINT_KEY,
            "is_tiebreak",
            *named(
                set_lead="sets_1 - sets_2",
                is_decider="sets_1 > 0 AND sets_2 > 0",
                game_lead=_dampen_lead(
                    f"coalesce(last(games_1 - games_2, true) OVER ({running_window}), 0)"
                ),
                is_late_in_set=f"coalesce(last(greatest(games_1, games_2) >= 4, true) OVER ({running_window}), false)",
                point_lead=f"coalesce(last({point_lead}, true) OVER ({running_window}), 0)",
                dominance=f"coalesce(sum({point_lead}) OVER ({running_window}), 0) / (60 + count(*) OVER ({running_window}))",
            ),
        )
        .join(results, "match_id", "left")
        .select(
            "*",
            *named(
                is_training=f"(team_1_won IS NOT NULL AND played_on < DATE '{cutoff}') IS TRUE"
            ),
        )
    )
    feature_exprs = [
        *("set_lead", "game_lead", "point_lead", "dominance"),
        *(
            f"game_lead * int({phase})"
            for phase in (
                "is_decider",
                "is_late_in_set",
                "is_decider AND is_late_in_set",
            )
        ),
        *(
            f"point_lead * int({phase})"
            for phase in ("is_tiebreak", "is_decider AND is_late_in_set")
        ),
        "game_lead * int(game_lead * set_lead > 0)",
    ]
    probability = fit_win_probability(
        features_df.filter("is_training"), feature_exprs, "team_1_won"
    )
    return features_df.select(
        *POINT_KEY, "team_1_won", "is_training", *named(win_probability=probability)
    )


def predict_prematch_win_probability(matches: DataFrame, cutoff: date) -> DataFrame:
    """Predict team 1's win probability for matches on or after `cutoff`, from the players' records on earlier days.

    Results are pre-aggregated by player and day, which limits each window partition to one row per day.
    A player with no history gets a neutral record.
    """
    slots = checkpoint(
        appearances(
            get_full_lineup_matches(matches).filter("played_on IS NOT NULL")
        ).drop("partner", "side")
    )
    prior_days_window = "PARTITION BY player ORDER BY played_on ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    record = f"sum(net_wins) OVER ({prior_days_window}) / ({PRIOR_MATCHES} + sum(decided) OVER ({prior_days_window}))"
    player_records = (
        slots.groupBy("player", "played_on")
        .agg(
            *named(
                decided="count(winning_team)",
                net_wins="count_if(team = winning_team) - count_if(team <> winning_team)",
            )
        )
        .select("player", "played_on", *named(record=f"coalesce({record}, 0)"))
    )
    features_df = checkpoint(
        lookup_join(slots, player_records, ["player", "played_on"])
        .groupBy("id", "played_on", *named(team_1_won="winning_team = 1"))
        .agg(*named(record_lead="sum(if(team = 1, record, -record))"))
    )
    training_df = features_df.filter(
        f"played_on < DATE '{cutoff}' AND team_1_won IS NOT NULL"
    )
    probability = fit_win_probability(training_df, ["record_lead"], "team_1_won")
    return features_df.filter(f"played_on >= DATE '{cutoff}'").select(
        "id", "played_on", "team_1_won", *named(win_probability=probability)
    )


def _dampen_lead(lead: str) -> str:
    return f"asinh(({lead}) / {GAMES_TO_WIN_SET})"
