"""Rank matches by how anomalous their point sequences are. A high rank warrants review but is not proof."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchflow.functions.columns import named, sum_columns
from matchflow.layers.entries import PLAY_ORDER_WINDOW, rallies
from matchflow.layers.results import appearances, get_full_lineup_matches
from matchflow.operators.checkpoints import checkpoint, checkpoint_with_metrics
from matchflow.operators.joins import lookup_join
from matchflow.operators.regression import fit_ridge_regression
from matchflow.operators.sequences import assign_row_numbers, sort_with_markers
from matchflow.schemas import SET_KEY

# Each signal is approximately standard normal if rallies are independent draws at the expected share. n is the
# number of rallies with a known winner, share is the fraction won by team 1, and spread is share * (1 - share).
ANOMALY_SIGNALS = {
    # One team won far more rallies than the players' other matches suggest.
    "strength": "(share - expected_share) * sqrt(n / (expected_share * (1 - expected_share)))",
    # Rally wins came in long streaks or alternated too regularly (Wald-Wolfowitz runs test).
    "streaks": "(2 * n * spread - switches) / (2 * spread * sqrt(n))",
    # The win share varied between sets (chi-square, normalised with the Wilson-Hilferty transformation).
    "swing": """if(sets > 1, (cbrt(greatest(set_squares - n * share * share, 0) / spread / (sets - 1))
                              - 1 + 2 / (9 * (sets - 1))) / sqrt(2 / (9 * (sets - 1))), NULL)""",
    # One team did much better on game points than on the other rallies.
    "key_points": """if(key_n BETWEEN 1 AND n - 1,
                        (key_won - key_n * share) / sqrt(spread * key_n * (n - key_n) / n), NULL)""",
}
# Pseudo-counts that shrink a player's rally and match win rates towards 50%.
_PRIOR_RALLIES = 400
_PRIOR_MATCHES = 5


def rank_suspicious_matches(matches: DataFrame, points: DataFrame) -> DataFrame:
    """Rank matches that have a decided rally by `suspicion`, with the four `ANOMALY_SIGNALS` and the main `reason`.

    Each signal is standardised by its mean and standard deviation over all matches, so a typical match scores zero.
    `suspicion` is the L2 norm of the z-scores. Negative swing is clipped to zero, so unusually even sets do not count.
    """
    magnitudes = {
        signal: "greatest(swing_z, 0)" if signal == "swing" else f"abs({signal}_z)"
        for signal in ANOMALY_SIGNALS
    }
    sum_of_squares = " + ".join(
        f"pow({magnitude}, 2)" for magnitude in magnitudes.values()
    )
    reason_structs = ", ".join(
        f"struct({magnitude} AS size, '{signal}' AS sign)"
        for signal, magnitude in magnitudes.items()
    )
    signals = _standardise_signals(_compute_signals(matches, points))
    scored = signals.select(
        "*",
        *named(
            suspicion=f"round(sqrt({sum_of_squares}), 6)",
            reason=f"greatest({reason_structs}).sign",
        ),
    )
    ordered = sort_with_markers(
        scored.select("*", *named(standing="-suspicion")), ["standing", "match_id"]
    )
    ranked, _ = assign_row_numbers(checkpoint(ordered), "rank")
    return ranked.select(
        "rank", "match_id", "suspicion", "reason", *signals.drop("match_id").columns
    )


def _compute_signals(matches: DataFrame, points: DataFrame) -> DataFrame:
    rally_stats = checkpoint(_aggregate_rally_stats(points))
    features = checkpoint(
        rally_stats.join(
            _compute_strength_diffs(matches, rally_stats), "match_id", "left"
        ).fillna(0)
    )
    prediction_expr = (
        fit_ridge_regression(
            features, ["rally_lead", "record_lead"], "share", penalty=1e-4
        )
        or "0.5D"
    )
    baseline_cols = named(
        expected_share=f"greatest(0.1, least(0.9, {prediction_expr}))",
        spread="greatest(share * (1 - share), 0.01)",
    )
    return features.select("*", *baseline_cols).select(
        "match_id",
        *named(rallies="n", team_1_share="share"),
        "expected_share",
        *named(**ANOMALY_SIGNALS),
    )


def _standardise_signals(signals: DataFrame) -> DataFrame:
    mean_exprs = {
        f"mean_{signal}": f"coalesce(avg({signal}), 0)" for signal in ANOMALY_SIGNALS
    }
    stddev_exprs = {
        f"deviation_{signal}": f"greatest(stddev_pop({signal}), 1)"
        for signal in ANOMALY_SIGNALS
    }
    signals, metrics = checkpoint_with_metrics(signals, **mean_exprs, **stddev_exprs)
    z_score_exprs = {
        f"{signal}_z": f"coalesce(({signal} - {metrics[f'mean_{signal}']}D) / {metrics[f'deviation_{signal}']}D, 0)"
        for signal in ANOMALY_SIGNALS
    }
    return signals.select("*", *named(**z_score_exprs)).drop(*ANOMALY_SIGNALS)


def _aggregate_rally_stats(points: DataFrame) -> DataFrame:
    return (
        rallies(points)
        .filter("winner IS NOT NULL")
        .select(
            "*", *named(switched=f"winner <> lag(winner) OVER ({PLAY_ORDER_WINDOW})")
        )
        .groupBy(*SET_KEY)
        .agg(
            *named(
                n="count(*)",
                won="count_if(winner = 1)",
                switches="count_if(switched)",
                key_n="count_if(is_game_point)",
                key_won="count_if(is_game_point AND winner = 1)",
            )
        )
        .groupBy("match_id")
        .agg(
            *sum_columns("n", "won", "switches", "key_n", "key_won"),
            *named(
                share="sum(won) / sum(n)",
                sets="count(*)",
                set_squares="sum(won * won / n)",
            ),
        )
    )


def _compute_strength_diffs(matches: DataFrame, rally_stats: DataFrame) -> DataFrame:
    """Compute team 1's advantage in rally and match win rates, based on the players' other matches.

    The match itself is excluded (leave-one-out), or a thrown match would leak into its own baseline.
    """
    team_sign = "if(team = 1, 1, -1)"
    stat_exprs = {
        "rallies": "coalesce(n, 0)",
        "net_rallies": f"{team_sign} * coalesce(2 * won - n, 0)",
        "decided": "int(winning_team IS NOT NULL)",
        "net_wins": f"{team_sign} * coalesce(3 - 2 * winning_team, 0)",
    }
    match_stats = (
        get_full_lineup_matches(matches)
        .withColumnRenamed("id", "match_id")
        .join(rally_stats, "match_id", "left")
    )
    player_match_stats = checkpoint(
        appearances(match_stats).select(
            "match_id", "player", "team", *named(**stat_exprs)
        )
    )
    player_totals = player_match_stats.groupBy("player").agg(
        *named(**{f"all_{name}": f"sum({name})" for name in stat_exprs})
    )
    lead_aggs = named(
        rally_lead=f"sum({team_sign} * (all_net_rallies - net_rallies) / (all_rallies - rallies + {_PRIOR_RALLIES}))",
        record_lead=f"sum({team_sign} * (all_net_wins - net_wins) / (all_decided - decided + {_PRIOR_MATCHES}))",
    )
    return (
        lookup_join(player_match_stats.filter("rallies > 0"), player_totals, ["player"])
        .groupBy("match_id")
        .agg(*lead_aggs)
    )
