"""Tests that compare reports on a small synthetic season with hand-computed rows.

Ana and Bo (A, B) beat Cy and Di (C, D) twice and then lose to them; Ana then wins a final with Ed (E).
Only the first match has points: its winners lose the first set, and save a match point in the second.
"""

import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from matchflow.catalog import discover_queries
from tests.builders import (
    match_row,
    make_single_game_sets,
    make_point_row,
    write_tables,
)
from tests.compare import assert_rows_equal

EARLY = datetime(2024, 2, 1, 12)
LATE = datetime(2024, 2, 2, 12)
DATE_BY_DAY = {day: date(2024, 2, day) for day in range(1, 6)}

MATCHES = [
    match_row(1, "ABCD", played_at="2024-02-01", winner=None, created_at=LATE),
    match_row(1, "ABCD", played_at="2024-02-01", duration="1:00"),
    match_row(2, "DCBA", played_at="2024-02-01", winner="team_2"),
    match_row(3, "ABCD", played_at="2024-02-02", winner="team_2", duration="0:30"),
    match_row(4, "AECD", played_at="2024-02-05", round_name="Finals"),
]
GAMES = {
    (1, 6, "0-5"): "0:30 0:40 0:40",
    (2, 13, "6-6"): "5-6 6-6 7-6",
    (3, 6, "5-0"): "30:40 40:40 junk A:40",
}
POINTS = [make_point_row(1, 1, 6, 1, "0-5", "0:15", EARLY)] + [
    make_point_row(1, set_number, game_number, point_number, game_score, point_score)
    for (set_number, game_number, game_score), point_scores in GAMES.items()
    for point_number, point_score in enumerate(point_scores.split(), 1)
]


def make_match_document(
    doc_seq,
    match_id,
    bracket_position,
    player_ids,
    fetched_at=LATE,
    previous=None,
    **overrides,
):
    teams = {
        "team_1": [{"id": player_id} for player_id in player_ids[:2]],
        "team_2": [{"id": player_id} for player_id in player_ids[2:]],
    }
    connections = {"tournament": "cup", "prev": previous and f"/v1/matches/{previous}"}
    defaults = {
        "played_at": "2024-02-02",
        "court": "Centre",
        "duration": "1:00",
        "status": "finished",
    }
    metadata = {"doc_seq": doc_seq, "fetched_at": fetched_at, "id": match_id}
    return {
        **metadata,
        **defaults,
        "round": bracket_position[0],
        "index": bracket_position[1],
        "players": teams,
        "connections": connections,
        **overrides,
    }


MATCH_DOCUMENTS = [
    make_match_document(
        1, 11, (2, 0), [1, 2, 3, 4], EARLY, status="live", winner="withheld"
    ),
    make_match_document(
        2, 11, (2, 0), [1, 2, 3, 4], winner="withheld", started_time="10:00"
    ),
    make_match_document(
        3, 12, (2, 1), [5, 6, 7, 8], previous=11, winner="team_1", started_time="10:45"
    ),
    make_match_document(
        4, 13, (1, 0), [2, 1, 7, 8], previous=12, winner="team_1", started_time="11:45"
    ),
]
SCORE_DOCUMENTS = [
    {
        "doc_seq": doc_seq,
        "fetched_at": LATE,
        "id": 11,
        "sets": make_single_game_sets(*point_scores.split()),
    }
    for doc_seq, point_scores in enumerate(
        ["0:0", "0:0 15:0", "0:0 15:0", "0:0 0:15"], 1
    )
]
PLAYER_DOCUMENTS = [
    {
        "doc_seq": doc_seq,
        "fetched_at": fetched_at,
        "id": player_id,
        "ranking": {"points": ranking_points},
    }
    for doc_seq, (fetched_at, player_id, ranking_points) in enumerate(
        [(EARLY, 1, 10), (EARLY, 2, 20), (EARLY, 7, 70), (EARLY, 8, 80), (LATE, 1, 900)]
    )
]

# Maps each report name to a filter condition and the rows expected to match it.
EXPECTED_REPORT_ROWS = {
    "player_records": ("player = 'A'", [("A", 4, 3, 0.75, 1, 2, 3, 90.0)]),
    "player_form": (
        "player = 'A' AND match_id > 1",
        [
            ("A", 2, DATE_BY_DAY[1], True, 1.0, 0, 0),
            ("A", 3, DATE_BY_DAY[2], False, 1.0, 1, 2),
            ("A", 4, DATE_BY_DAY[5], True, 2 / 3, 3, 3),
        ],
    ),
    "win_streaks": (
        "player IN ('A', 'C')",
        [
            ("A", 2, DATE_BY_DAY[1], DATE_BY_DAY[1], 1),
            ("C", 1, DATE_BY_DAY[2], DATE_BY_DAY[2], 0),
        ],
    ),
    "partnership_spells": (
        "player = 'A'",
        [
            ("A", 1, "B", DATE_BY_DAY[1], DATE_BY_DAY[2], 3, 2),
            ("A", 2, "E", DATE_BY_DAY[5], DATE_BY_DAY[5], 1, 1),
        ],
    ),
    "head_to_head": (
        "true",
        [
            ("A", "B", "C", "D", 3, 2, 1, DATE_BY_DAY[2]),
            ("A", "E", "C", "D", 1, 1, 0, DATE_BY_DAY[5]),
        ],
    ),
    "monthly_leaderboard": (
        "place IN (3, 4)",
        [("men", "2024-02", 3, "E", 1, 0), ("men", "2024-02", 4, "C", 1, 3)],
    ),
    "category_calendar": (
        "day > '2024-02-03'",
        [("men", DATE_BY_DAY[4], 0, 3, 2), ("men", DATE_BY_DAY[5], 1, 4, 3)],
    ),
    "duplicate_matches": ("true", [(1, 1, 2), (2, 1, 2)]),
    "load_delays": ("true", [("2024-02", 5, 1, 1, 5, 29)]),
    "load_counts": ("match_id < 3", [(1, 2, 2, 11), (2, 1, 1, 0)]),
    "reload_conflicts": ("true", [(1, 1, 6, 1, 2, "0-5", "0:15", "0-5", "0:30")]),
    "scores_side_by_side": (
        "point_score_start = '5-6'",
        [("6-6", "5-6", 1, 6, 6, "5", "6", True, 5, 6, 2, False, True, True, 2)],
    ),
    "feed_gaps_by_match": ("true", [(1, 10, 1, 1, 5 + 12 + 5, 0)]),
    "game_results": (
        "set_number < 3",
        [(1, 1, 6, 3, 0, 0, 2, False, 2), (1, 2, 13, 3, 1, 1, 1, True, 1)],
    ),
    "longest_deuce_games": ("true", [(1, 1, 2, 13, 1, 3), (2, 1, 3, 6, 1, 3)]),
    "longest_point_runs": ("true", [(1, 1, 6, 6, 3), (1, 2, 2, 2, 1)]),
    "comeback_wins": ("true", [(1, "2024-02-01", "team_1", True, 1)]),
    "key_point_conversion": (
        "player = 'A' AND kind <> 'set'",
        [("A", "game", 2, 2, 3, 2, 1.0), ("A", "match", 1, 1, 1, 1, 1.0)],
    ),
    "player_set_record": (
        "player IN ('A', 'C')",
        [("A", 3, 2, 1, 1, 1, 1), ("C", 3, 1, 1, 0, 1, 0)],
    ),
    "result_reconciliation": (
        "id < 3",
        [(1, "team_1", 2, 1, "team_1", "agrees"), (2, "team_2", 0, 0, None, "unknown")],
    ),
    "pace_of_play": ("true", [("men", "2024-02", 1, 3, 60.0, 20.0)]),
    "service_breaks": (
        "true",
        [(1, 1, True, 3, 3, 1, 1, 1, 1), (1, 2, False, 2, 2, 0, 0, 1, 1)],
    ),
    "tournament_summary": (
        "true",
        [("cup", 3, 3, 8, DATE_BY_DAY[2], DATE_BY_DAY[2], [1, 2])],
    ),
    "bracket_progression": (
        "id < 13",
        [
            (11, "cup", 2, 0, 13, "team_1", "withheld", "recovered"),
            (12, "cup", 2, 1, 13, "team_2", "team_1", "conflicts"),
        ],
    ),
    "ranking_upsets": (
        "true",
        [
            (12, DATE_BY_DAY[2], "team_1", None, 150, None),
            (13, DATE_BY_DAY[2], "team_1", 30, 150, True),
        ],
    ),
    "court_overlaps": ("true", [(11, 12, "cup", "Centre", 15.0)]),
    "court_chains": ("true", [(11, 11, 0), (12, 11, 1), (13, 11, 2)]),
    "match_change_log": ("true", [(2, "status", 11, LATE, "live", "finished")]),
    "match_score_coverage": (
        "id < 13",
        [(11, 2, 4, 4, 2, "ok"), (12, 1, 0, None, 0, "no_score")],
    ),
    "score_revisions": (
        "doc_seq > 1",
        [
            (2, 11, 1, 1, 0, "extended"),
            (3, 11, 2, 0, 0, "same"),
            (4, 11, 3, 1, 1, "rewritten"),
        ],
    ),
}


@pytest.fixture(scope="module")
def season_dir(spark, tmp_path_factory):
    documents = {
        "match_docs": MATCH_DOCUMENTS,
        "score_docs": SCORE_DOCUMENTS,
        "player_docs": PLAYER_DOCUMENTS,
    }
    return write_tables(
        tmp_path_factory.mktemp("season"),
        bronze_matches=MATCHES,
        bronze_points=POINTS,
        **documents,
    )


@pytest.fixture(scope="module")
def reports(spark, season_dir):
    """Run the reports concurrently, since they spend most of their time waiting on small Spark jobs."""

    def run_report(name):
        return discover_queries()[name](spark, season_dir).checkpoint()

    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {name: pool.submit(run_report, name) for name in EXPECTED_REPORT_ROWS}


@pytest.mark.parametrize("name", EXPECTED_REPORT_ROWS)
def test_report_returns_expected_rows(reports, name):
    condition, expected = EXPECTED_REPORT_ROWS[name]
    assert_rows_equal(reports[name].result().filter(condition), expected)


def test_load_counts_logs_row_totals(spark, season_dir, caplog):
    with caplog.at_level(logging.INFO, "matchflow"):
        discover_queries()["load_counts"](spark, season_dir)
    assert "Reading 5 match rows and 11 point rows" in caplog.messages
