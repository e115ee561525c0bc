"""Tests for row-level rules against hand-computed expected values. Malformed inputs are synthetic."""

from dataclasses import replace
from datetime import date

import pytest

from matchflow.functions.scores import set_winner
from matchflow.functions.times import duration_minutes, match_day
from matchflow.layers.bronze import flatten_matches
from matchflow.settings import (
    FIXED_RUN_SETTINGS,
    DateWindow,
    RunSettings,
    SettingsError,
)
from tests.builders import make_df, make_point_row
from tests.compare import assert_rows_equal

TEAM_CASES = {
    "A/drive B/backhand": ("B", "A"),
    "A/DRIVE B/Backhand": ("B", "A"),
    "A/ B/": ("A", "B"),
    "A/left B/right": ("A", "B"),
    "A/drive B/": ("A", "A"),
    "A/backhand B/backhand": ("B", "B"),
    "A/drive B/backhand /backhand": ("A", "A"),
    "A/": ("A", None),
    "A/drive": ("A", "A"),
    "": (None, None),
}
DURATION_CASES = [
    ("01:35", 95.0, 95.0),
    ("0:07", 7.0, 7.0),
    ("01:35:50", 95.0, 95.0),
    (" -1 :\t+5\n", -55.0, -55.0),
    ("1.5:.5", 90.5, None),
    *(
        (text, None, None)
        for text in (
            "90",
            "",
            None,
            "ab:cd",
            "nan:1",
            "1e1:0",
            "1d:0",
            "9" * 400 + ":0",
        )
    ),
]
SET_WINNER_CASES = [
    ("5 - 2", "40:30", 1),
    ("5 - 6", "0:40", 2),
    ("6 - 6", "6-4", 1),
    ("6 - 6", "8-10", 2),
    ("6 - 6", "6-6", 0),
    ("3 - 1", "0:40", 1),
    ("2 - 2", "15:30", 2),
    ("2 - 2", "A:40", 0),
    ("5 - 3 - 0", None, 1),
    ("bad", "40:0", 0),
]
# Each case is (sets won, game score, point score, initials of the flags expected to be true).
POINT_CASES = [
    ((0, 0), "0 - 0", "30:15", ""),
    ((0, 0), "0 - 0", "40:30", "g"),
    ((0, 0), "0 - 0", "40:40", "d"),
    ((0, 0), "0 - 0", "40:A", "g"),
    ((0, 0), "5 - 4", "40:0", "gs"),
    ((1, 0), "5 - 4", "A:40", "gsm"),
    ((0, 1), "5 - 4", "40:0", "gs"),
    ((1, 1), "5 - 4", "0:40", "g"),
    ((1, 1), "5 - 5", "40:0", "g"),
    ((1, 1), "5 - 6", "0:40", "gsm"),
    ((0, 0), "6 - 6", "5-5", "t"),
    ((0, 0), "6 - 6", "5-4", "t"),
    ((0, 0), "6 - 6", "6-5", "tgs"),
    ((0, 0), "6 - 6", "6-6", "td"),
    ((1, 1), "6-6", "9:10", "tgsm"),
    ((0, 0), "6 - 6", "6 - 5", "tgs"),
    ((0, 0), "6 - 6", "A:40", "t"),
    ((1, 1), "bad", "40:0", "g"),
    ((0, 0), "0 - 0", None, ""),
]


def make_points_after_sets(match_id, sets_won, game_score, point_score):
    """Build one point row per set won by each team, followed by the given score as point 2 of set 9."""
    prior_set_scores = ["5-0"] * sets_won[0] + ["0-5"] * sets_won[1]
    rows = [
        make_point_row(match_id, set_number, 6, 1, score, "0:0")
        for set_number, score in enumerate(prior_set_scores, 1)
    ]
    return [*rows, make_point_row(match_id, 9, 1, 2, game_score, point_score)]


def test_flatten_matches_assigns_player_sides(spark):
    def parse_players(team: str) -> list[dict]:
        return [
            {"name": name or None, "side": side or None}
            for name, side in (p.split("/") for p in team.split())
        ]

    documents = [
        {"id": match_id, "players": {"team_1": parse_players(team)}}
        for match_id, team in enumerate(TEAM_CASES)
    ]
    flattened_df = flatten_matches(
        make_df(spark, "match_docs", [*documents, {"id": -1}])
    )
    expected = [
        (match_id, *names, None) for match_id, names in enumerate(TEAM_CASES.values())
    ] + [(-1, None, None, None)]
    assert_rows_equal(
        flattened_df.select("id", "team_1_backhand", "team_1_drive", "team_2_drive"),
        expected,
    )


def test_parses_duration_to_minutes(spark):
    durations_df = make_df(spark, "duration STRING", DURATION_CASES)
    assert_rows_equal(
        durations_df.selectExpr(
            "duration", duration_minutes(), duration_minutes(fractions=False)
        ),
        DURATION_CASES,
    )


def test_match_day_parses_only_valid_iso_dates(spark):
    date_strings = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-29",
        " 2024-02-29",
        "2024-02-29\n",
        "2024",
        "0000-01-01",
        None,
    ]
    days_df = make_df(spark, "played_at STRING", zip(date_strings)).selectExpr(
        f"{match_day()} AS day"
    )
    assert_rows_equal(days_df.dropna(), [(date(2024, 2, 29),)])


def test_infers_set_winner_from_last_point(spark):
    last_points_df = make_df(spark, "games STRING, points STRING", SET_WINNER_CASES)
    assert_rows_equal(
        last_points_df.selectExpr("*", set_winner("games", "points")), SET_WINNER_CASES
    )


def test_settings_default_to_yesterday_and_reject_invalid_values():
    assert FIXED_RUN_SETTINGS.window() == DateWindow(
        date(2024, 12, 31), date(2024, 12, 31)
    )
    with pytest.raises(SettingsError):
        FIXED_RUN_SETTINGS.window(first=date(2025, 1, 1))
    with pytest.raises(SettingsError):
        RunSettings(sets_to_win=0)
