"""Tests that compare the iterative models with NumPy reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import groupby, product
from statistics import mean

import numpy as np
import pytest

from matchflow.layers.entries import SCORE_STATE_COLUMNS
from matchflow.models import queries, ratings
from matchflow.models.chains import compute_score_win_probabilities
from matchflow.models.titles import compute_title_probabilities
from matchflow.schemas import NAME_COLUMNS, POINT_KEY
from tests.builders import LOADED_AT, make_df, match_row, make_point_row
from tests.compare import assert_rows_equal, get_reference_rows, collect_rows


def get_match_results(matches):
    """Yield (match, sorted winners, sorted losers) for each match with four distinct players and a known winner."""
    for match in matches:
        names = [match[column] for column in NAME_COLUMNS]
        if (
            None not in names
            and len(set(names)) == 4
            and match["winner"] in ("team_1", "team_2")
        ):
            teams = tuple(sorted(names[:2])), tuple(sorted(names[2:]))
            yield (
                (match, *teams)
                if match["winner"] == "team_1"
                else (match, *teams[::-1])
            )


def compute_reference_strengths(results):
    pairs = sorted({pair for _, *teams in results for pair in teams})
    design_matrix = np.zeros((len(results), len(pairs)))
    for row, (_, winners, losers) in zip(design_matrix, results):
        row[pairs.index(winners)], row[pairs.index(losers)] = 1, -1
    log_strengths = np.zeros(len(pairs))
    for _ in range(60):
        residuals = 1 / (1 + np.exp(design_matrix @ log_strengths))
        hessian = (
            design_matrix.T * residuals * (1 - residuals)
        ) @ design_matrix + np.eye(len(pairs))
        log_strengths += 0.5 * np.linalg.solve(
            hessian, design_matrix.T @ residuals - log_strengths
        )
    return dict(zip(pairs, np.exp(log_strengths)))


def compute_reference_pagerank(results):
    players = sorted(
        {player for _, winners, losers in results for player in winners + losers}
    )
    weights = np.zeros((len(players), len(players)))
    for _, winners, losers in results:
        for winner, loser in product(winners, losers):
            weights[players.index(winner), players.index(loser)] += 1
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(players)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            players,
            np.linalg.solve(coefficients, np.full(len(players), 0.15 / len(players))),
        )
    )


def compute_reference_elo(results):
    elo, rows = defaultdict(lambda: 1500.0), []
    sorted_results = sorted(
        (match["played_at"][:7], winners, losers) for match, winners, losers in results
    )
    for month, month_results in groupby(sorted_results, key=lambda result: result[0]):
        residuals_by_player = defaultdict(list)
        for _, winners, losers in month_results:
            for own, opponents, result in ((winners, losers, 1), (losers, winners, 0)):
                rating_diff = mean(elo[player] for player in opponents) - mean(
                    elo[player] for player in own
                )
                for player in own:
                    residuals_by_player[player].append(
                        result - 1 / (1 + 10 ** (rating_diff / 400))
                    )
        for player, own in residuals_by_player.items():
            rows.append(
                (player, month, len(own), elo[player], elo[player] + 64 * mean(own))
            )
            elo[player] = rows[-1][-1]
    return rows


@pytest.fixture(scope="module")
def lopsided_league():
    """Build a skewed league: two pairs that meet 4,000 times, one unbeaten pair, and other pairs with few matches."""
    rng = random.Random(3)
    pairs = [(f"x{pair_id}", f"y{pair_id}") for pair_id in range(25)] + [
        ("A", "B"),
        ("C", "D"),
    ]
    lineups = ["ABCD"] * 3000 + ["CDAB"] * 1000
    lineups += [("U", "V", *rng.choice(pairs)) for _ in range(500)] + [
        sum(rng.sample(pairs, 2), ()) for _ in range(80)
    ]
    return [
        match_row(match_id, names, played_at=f"2024-0{match_id % 3 + 1}-15")
        for match_id, names in enumerate(lineups)
    ]


def test_elo_ratings_match_reference(spark, data_dir):
    dated_matches = [
        match
        for match in get_reference_rows(data_dir, "current_matches")
        if match["played_on"]
    ]
    assert_rows_equal(
        queries.elo_ratings(spark, data_dir),
        compute_reference_elo(get_match_results(dated_matches)),
    )


def test_pair_strengths_match_reference(spark, data_dir):
    results = list(get_match_results(get_reference_rows(data_dir, "current_matches")))
    wins = Counter(result[1] for result in results)
    losses = Counter(result[2] for result in results)
    actual_rows = collect_rows(queries.pair_strengths(spark, data_dir))
    assert {row[:2]: row[4] for row in actual_rows} == pytest.approx(
        compute_reference_strengths(results), rel=0.01
    )
    assert sorted(row[:4] for row in actual_rows) == sorted(
        (*pair, n, wins[pair]) for pair, n in (wins + losses).items()
    )


def test_player_pagerank_matches_reference(spark, data_dir):
    results = list(get_match_results(get_reference_rows(data_dir, "current_matches")))
    opponents_beaten = Counter(
        winner
        for winner, _ in {edge for _, *teams in results for edge in product(*teams)}
    )
    actual_rows = collect_rows(queries.player_prestige(spark, data_dir))
    assert {player: score for player, score, _ in actual_rows} == pytest.approx(
        compute_reference_pagerank(results), rel=0.001
    )
    assert sum(score for _, score, _ in actual_rows) == pytest.approx(1)
    assert all(count == opponents_beaten[player] for player, _, count in actual_rows)


def test_ratings_match_reference_on_skewed_data_without_broadcast(
    spark, no_broadcast, lopsided_league
):
    matches_df = make_df(spark, "bronze_matches", lopsided_league)
    results = list(get_match_results(lopsided_league))
    strengths = {
        row[:2]: row[4] for row in collect_rows(ratings.fit_pair_strengths(matches_df))
    }
    pagerank = {
        row[0]: row[1]
        for row in collect_rows(ratings.compute_player_pagerank(matches_df))
    }
    assert strengths == pytest.approx(compute_reference_strengths(results), rel=0.01)
    assert pagerank == pytest.approx(compute_reference_pagerank(results), rel=0.001)
    assert_rows_equal(
        ratings.compute_elo_ratings(matches_df), compute_reference_elo(results)
    )


def test_score_win_probabilities_match_reference(spark, data_dir):
    winners = {
        match["id"]: match["winning_team"]
        for match in get_reference_rows(data_dir, "current_matches")
    }
    states_by_match = defaultdict(list)
    for entry in sorted(
        get_reference_rows(data_dir, "entries"),
        key=lambda entry: [entry[column] for column in POINT_KEY],
    ):
        state = tuple(entry[column] for column in SCORE_STATE_COLUMNS)
        if None not in state and winners.get(entry["match_id"]):
            states_by_match[entry["match_id"]].append(state)
    transition_counts = Counter(
        state for states in states_by_match.values() for state in states
    )
    state_index = {state: i for i, state in enumerate(transition_counts)}
    coefficients = np.diag([float(count) for count in transition_counts.values()])
    wins = np.zeros(len(transition_counts))
    for match_id, states in states_by_match.items():
        wins[state_index[states[-1]]] += winners[match_id] == 1
        for state, next_state in zip(states, states[1:]):
            coefficients[state_index[state], state_index[next_state]] -= 1

    actual_rows = collect_rows(queries.score_state_win_chances(spark, data_dir))
    expected = dict(zip(transition_counts, np.linalg.solve(coefficients, wins)))
    assert {row[:6]: row[6] for row in actual_rows} == transition_counts
    assert {row[:6]: row[7] for row in actual_rows} == pytest.approx(
        expected, rel=1e-3, abs=1e-9
    )


def test_score_win_probabilities_handle_match_with_thousands_of_sets(spark):
    point_rows = [
        make_point_row(1, set_number, 1, 1, "5-0", "40:0") for set_number in range(5000)
    ]
    actual_df = compute_score_win_probabilities(
        make_df(spark, "bronze_matches", [match_row(1)]),
        make_df(spark, "bronze_points", point_rows),
    )
    assert_rows_equal(actual_df.select("moves", "win_chance"), [(1, 1.0)] * 5000)


@pytest.mark.parametrize("scores_per_block", [1, 1000])
def test_score_win_probabilities_handle_deuce_cycle(spark, scores_per_block):
    scores_by_match = {
        1: ["40:40", "A:40", "40:40", "40:40", "40:A"],
        2: ["40:40", "A:40"],
    }
    point_rows = [
        make_point_row(match_id, 1, 1, point_number, "0-0", score)
        for match_id, scores in scores_by_match.items()
        for point_number, score in enumerate(scores)
    ]
    matches_df = make_df(
        spark, "bronze_matches", [match_row(1, winner="team_2"), match_row(2)]
    )
    actual_rows = collect_rows(
        compute_score_win_probabilities(
            matches_df, make_df(spark, "bronze_points", point_rows), scores_per_block
        )
    )
    assert {row[4:6]: row[7] for row in actual_rows} == pytest.approx(
        {(3, 3): 0.5, (4, 3): 0.75, (3, 4): 0}, rel=1e-3
    )


def test_title_probabilities_for_four_team_bracket(spark):
    def make_first_round_doc(match_id, tournament, round_size, index, *teams):
        players = {
            f"team_{team_number}": [{"name": name} for name in team]
            for team_number, team in enumerate(teams, 1)
        }
        bracket_position = {
            "connections": {"tournament": tournament},
            "round": round_size,
            "index": index,
        }
        ingestion_metadata = {"doc_seq": match_id, "fetched_at": LOADED_AT}
        return {
            "id": match_id,
            "played_at": "2024-03-01",
            "players": players,
            **bracket_position,
            **ingestion_metadata,
        }

    valid_bracket_docs = [
        make_first_round_doc(1, "cup", 2, 0, "XY", "YZ"),
        make_first_round_doc(2, "cup", 2, 0, "AB", "CD"),
        make_first_round_doc(3, "cup", 2, 1, "EF"),
    ]
    invalid_bracket_docs = [
        make_first_round_doc(4, "gappy", 2, 1, "AB", "CD"),
        *(make_first_round_doc(5 + index, "odd", 3, index) for index in range(3)),
    ]
    # January's rating is the latest before March. It puts the pair 400 Elo points ahead, giving 10:1 odds.
    rating_history = [
        ("A", "2023-12", 1000.0),
        ("A", "2024-01", 2300.0),
        ("A", "2024-03", 900.0),
    ]
    ratings_df = make_df(
        spark, "player STRING, month STRING, rating_after DOUBLE", rating_history
    )
    actual_df = compute_title_probabilities(
        make_df(spark, "match_docs", valid_bracket_docs + invalid_bracket_docs),
        ratings_df,
    )
    underdog_title_probability = (1 / 2) * (10 / 11 * 1 / 11 + 1 / 11 * 1 / 2)
    expected = {(2, 1, 1900.0): (10 / 11, 100 / 121), (2, 2, 1500.0): (1 / 11, 1 / 22)}
    expected |= {
        (3, team, 1500.0): (1 / 2, underdog_title_probability) for team in (1, 2)
    }
    expected_rows = [
        ("cup", match_id, team, round_size, rating, probability)
        for (match_id, team, rating), probabilities in expected.items()
        for round_size, probability in zip((2, 1), probabilities)
    ]
    assert_rows_equal(actual_df, expected_rows)


def test_title_probabilities_sum_to_match_count_per_round(spark, sample_dir):
    totals = (
        queries.title_chances(spark, sample_dir)
        .groupBy("tournament", "round")
        .sum("win_chance")
        .collect()
    )
    assert totals and all(
        total == pytest.approx(match_count) for _, match_count, total in totals
    )
