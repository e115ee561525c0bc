"""Tests for the ML models: accuracy on held-out matches and absence of data leakage."""

import random
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from matchflow.models import anomalies, predictions, queries, styles
from matchflow.models.queries import TRAINING_CUTOFF
from matchflow.schemas import POINT_KEY
from matchflow.sources.datasets import read_bronze
from tests.builders import make_df, match_row, simulate_match, make_point_row
from tests.compare import assert_rows_equal, get_reference_rows


def compute_brier_score(predictions_pdf: pd.DataFrame) -> float:
    labelled_pdf = predictions_pdf[predictions_pdf.team_1_won.notna()]
    return (
        (labelled_pdf.win_probability - labelled_pdf.team_1_won.astype(float)) ** 2
    ).mean()


def is_before_training_cutoff(match: dict | None) -> bool:
    return bool(match and match["played_on"] and match["played_on"] < TRAINING_CUTOFF)


def team_1_won(match: dict | None) -> bool | None:
    return match["winning_team"] == 1 if match and match["winning_team"] else None


def test_imputed_durations_cover_every_match_with_points(spark, data_dir):
    match_ids_with_points = {
        row["match_id"] for row in get_reference_rows(data_dir, "set_results")
    }
    expected = []
    for match in get_reference_rows(data_dir, "current_matches"):
        recorded_minutes = (
            match["duration_minutes"]
            if 1 <= (match["duration_minutes"] or 0) <= 300
            else None
        )
        if match["id"] in match_ids_with_points:
            expected.append(
                (
                    match["id"],
                    recorded_minutes,
                    recorded_minutes is not None and is_before_training_cutoff(match),
                )
            )
    actual_df = queries.impute_durations(spark, data_dir)
    assert_rows_equal(
        actual_df.select("id", "recorded_minutes", "is_training"), expected
    )
    actual_pdf = actual_df.toPandas()
    assert (
        np.isfinite(actual_pdf.predicted_minutes) & (actual_pdf.predicted_minutes > 0)
    ).all()
    assert actual_pdf.filled_minutes.equals(
        actual_pdf.recorded_minutes.fillna(actual_pdf.predicted_minutes)
    )


def test_imputed_durations_beat_mean_baseline_without_leakage(spark, sample_dir):
    matches_df, points_df = read_bronze(spark, sample_dir)
    imputed_df = predictions.impute_durations(matches_df, points_df, TRAINING_CUTOFF)
    imputed_pdf = imputed_df.toPandas()
    held_out_pdf = imputed_pdf[~imputed_pdf.is_training]
    mae = (held_out_pdf.predicted_minutes - held_out_pdf.recorded_minutes).abs().mean()
    assert (
        mae
        < 0.4
        * (
            imputed_pdf[imputed_pdf.is_training].recorded_minutes.mean()
            - held_out_pdf.recorded_minutes
        )
        .abs()
        .mean()
    )

    altered_df = matches_df.withColumn(
        "duration", expr("if(played_at >= '2024-07-01', '04:44', duration)")
    )
    reimputed_df = predictions.impute_durations(altered_df, points_df, TRAINING_CUTOFF)
    assert_rows_equal(
        *(
            df.selectExpr("id", "round(predicted_minutes, 3)")
            for df in (reimputed_df, imputed_df)
        )
    )


@pytest.mark.parametrize(
    ("cut", "predicted"), [(date(2020, 1, 1), None), (TRAINING_CUTOFF, 60.0)]
)
def test_impute_durations_handles_zero_or_one_training_match(spark, cut, predicted):
    matches_df = make_df(
        spark, "bronze_matches", [match_row(1, duration="1:00"), match_row(2)]
    )
    points_df = make_df(
        spark,
        "bronze_points",
        [make_point_row(match_id, 1, 1, 1, None, None) for match_id in (1, 2)],
    )
    actual_df = predictions.impute_durations(matches_df, points_df, cut)
    expected = [(1, predicted, 60.0), (2, predicted, predicted)]
    assert_rows_equal(
        actual_df.select("id", "predicted_minutes", "filled_minutes"), expected
    )


def test_live_probability_covers_every_point(spark, data_dir):
    matches_by_id = {
        match["id"]: match for match in get_reference_rows(data_dir, "current_matches")
    }
    expected = []
    for point in get_reference_rows(data_dir, "compact_bronze_points"):
        match = matches_by_id.get(point["match_id"])
        label = team_1_won(match)
        expected.append(
            (
                *(point[column] for column in POINT_KEY),
                label,
                label is not None and is_before_training_cutoff(match),
            )
        )
    actual_df = queries.live_win_probability(spark, data_dir)
    assert_rows_equal(
        actual_df.where("win_probability BETWEEN 0 AND 1").drop("win_probability"),
        expected,
    )


def test_live_probability_is_accurate_without_future_point_leakage(spark, sample_dir):
    matches_df, points_df = read_bronze(spark, sample_dir)
    predictions_pdf = predictions.predict_live_win_probability(
        matches_df, points_df, TRAINING_CUTOFF
    ).toPandas()
    assert compute_brier_score(predictions_pdf[~predictions_pdf.is_training]) < 0.2

    is_training_match = col("match_id").isin(
        predictions_pdf[predictions_pdf.is_training].match_id.unique().tolist()
    )
    truncated_df = points_df.where(
        is_training_match
        | expr("set_number = 1 OR (set_number = 2 AND game_number < 4)")
    )
    merged_pdf = (
        predictions.predict_live_win_probability(
            matches_df, truncated_df, TRAINING_CUTOFF
        )
        .toPandas()
        .merge(predictions_pdf, on=list(POINT_KEY))
    )
    assert np.allclose(
        merged_pdf.win_probability_x, merged_pdf.win_probability_y, atol=1e-6
    )


def test_live_probability_is_accurate_over_hundreds_of_held_out_matches(
    spark, sample_dir
):
    held_out_df = queries.live_win_probability(
        spark, str(Path(sample_dir).with_name("sf0.1"))
    )
    held_out_df = held_out_df.where("NOT is_training AND team_1_won IS NOT NULL")
    brier_score_expr = "avg(pow(win_probability - int(team_1_won), 2))"
    match_count, brier_score = held_out_df.selectExpr(
        "count(DISTINCT match_id)", brier_score_expr
    ).first()
    assert match_count >= 500 and brier_score <= 0.215


def test_prematch_probability_covers_every_held_out_match(spark, data_dir):
    expected = [
        (match["id"], match["played_on"], team_1_won(match))
        for match in get_reference_rows(data_dir, "current_matches")
        if match["has_lineup"]
        and match["played_on"]
        and not is_before_training_cutoff(match)
    ]
    actual_df = queries.prematch_win_probability(spark, data_dir)
    assert_rows_equal(
        actual_df.where("win_probability BETWEEN 0 AND 1").drop("win_probability"),
        expected,
    )


def test_prematch_probability_is_accurate_without_same_day_leakage(spark, sample_dir):
    matches_df, _ = read_bronze(spark, sample_dir)
    predictions_pdf = predictions.predict_prematch_win_probability(
        matches_df, TRAINING_CUTOFF
    ).toPandas()
    assert compute_brier_score(predictions_pdf) < 0.22

    busiest_date = predictions_pdf.played_on.mode()[0]
    altered_df = matches_df.withColumn(
        "winner", expr(f"if(played_at >= '{busiest_date}', 'team_2', winner)")
    )
    merged_pdf = (
        predictions.predict_prematch_win_probability(altered_df, TRAINING_CUTOFF)
        .toPandas()
        .merge(predictions_pdf, on=["id", "played_on"])
    )
    is_unchanged = np.isclose(
        merged_pdf.win_probability_x, merged_pdf.win_probability_y, atol=1e-6
    )
    assert (
        is_unchanged[merged_pdf.played_on <= busiest_date].all()
        and not is_unchanged.all()
    )


def test_style_features_match_reference_and_clusters_have_low_inertia(
    spark, sample_dir
):
    appearances_pdf = pd.DataFrame(get_reference_rows(sample_dir, "appearances"))[
        ["id", "player", "team"]
    ]
    player_rallies_pdf = appearances_pdf.merge(
        pd.DataFrame(get_reference_rows(sample_dir, "rallies")),
        left_on="id",
        right_on="match_id",
    )
    expected = [
        (
            player,
            float((group.winner == group.team).sum() / group.winner.count()),
            *(float(group[flag].mean()) for flag in ("is_deuce", "is_tiebreak")),
            len(group) / group.id.nunique(),
        )
        for player, group in player_rallies_pdf.groupby("player")
        if group.winner.count() >= 200
    ]
    actual_df = queries.player_style_clusters(spark, sample_dir)
    assert_rows_equal(actual_df.drop("cluster"), expected)

    actual_pdf = actual_df.toPandas()
    features_pdf = actual_pdf[list(styles.STYLE_FEATURES)]
    scaled_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    inertia = (
        ((scaled_pdf - scaled_pdf.groupby(actual_pdf.cluster).transform("mean")) ** 2)
        .sum()
        .sum()
    )
    assert (
        set(actual_pdf.cluster) == {0, 1, 2, 3}
        and inertia <= 0.65 * (scaled_pdf**2).sum().sum()
    )


@pytest.mark.parametrize("shares", [[0.5], [0.5, 0.5, 0.5], [0.4, 0.4, 0.6]])
def test_cluster_styles_handles_fewer_distinct_samples_than_clusters(spark, shares):
    schema = "player STRING, " + ", ".join(
        f"{name} DOUBLE" for name in styles.STYLE_FEATURES
    )
    players_df = make_df(
        spark,
        schema,
        [
            (str(player_id), share, 0.1, 0.0, 150.0)
            for player_id, share in enumerate(shares)
        ],
    )
    rows = styles.cluster_styles(players_df).collect()
    assert len(rows) == len(shares) and len(
        {(row.won_share, row.cluster) for row in rows}
    ) == len(set(shares))


def test_injected_anomalies_rank_as_most_suspicious(spark):
    rng = random.Random(5)
    skill_by_pair = {pair: 0.015 * pair for pair in range(12)}
    matchups = [(*rng.sample(range(12), 2), None) for _ in range(150)]
    # Inject two anomalies: the best pair loses heavily to the worst, and evenly matched pairs each win a one-sided set.
    matchups += [
        (11, 0, lambda set_number: 0.2),
        (5, 6, lambda set_number: [0.97, 0.03, 0.5][set_number - 1]),
    ]
    match_rows, point_rows = [], []
    for match_id, (pair_1, pair_2, anomaly_prob_fn) in enumerate(matchups):
        baseline_prob = 0.5 + skill_by_pair[pair_1] - skill_by_pair[pair_2]
        simulated_points, result = simulate_match(
            match_id,
            rng,
            anomaly_prob_fn
            or (lambda set_number, baseline_prob=baseline_prob: baseline_prob),
        )
        match_rows.append(
            match_row(
                match_id,
                [f"a{pair_1}", f"b{pair_1}", f"a{pair_2}", f"b{pair_2}"],
                **result,
            )
        )
        point_rows += simulated_points
    bronze_dfs = make_df(spark, "bronze_matches", match_rows), make_df(
        spark, "bronze_points", point_rows
    )
    ranked_df = anomalies.rank_suspicious_matches(*bronze_dfs)
    top_matches = {row.match_id: row for row in ranked_df.where("rank <= 2").collect()}
    assert set(top_matches) == {150, 151}
    assert (
        top_matches[150].reason == "strength"
        and top_matches[150].expected_share > 0.6
        and top_matches[151].reason == "swing"
    )


def test_every_match_with_a_decided_rally_is_ranked(spark, data_dir):
    ranked_pdf = (
        queries.suspicious_matches(spark, data_dir).toPandas().sort_values("rank")
    )
    assert sorted(ranked_pdf.match_id) == sorted(
        {row["match_id"] for row in get_reference_rows(data_dir, "longest_point_runs")}
    )
    assert list(ranked_pdf["rank"]) == list(range(1, len(ranked_pdf) + 1))
    assert (
        np.isfinite(ranked_pdf.suspicion).all()
        and ranked_pdf.suspicion.is_monotonic_decreasing
    )
