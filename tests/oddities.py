"""Small synthetic input tables with deliberately malformed values, ties and skewed keys."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from tests.builders import make_file_rows, match_row, simulate_match, make_point_row

HOT_MATCH_ID = 2**62 + 1
NAMES = [
    "Ana",
    "ana",
    " Ana\t",
    "Aña",
    "Bo",
    "Cy",
    "Di",
    "Ed",
    "Flo",
    "",
    "Ｚed",
    "😀",
    "Zed",
    None,
]
CATEGORIES = (
    ["men"] * 6
    + ["women"] * 3
    + ["men ", "", 'a,"b"\nc', "#x\r\ny", "\rz\\", "null", None]
)
DATES = [
    *[
        "2024-12-31",
        "2024-05-01",
        "2024-05-01",
        "2024-05-29",
        "2024-05-30",
        "2024-08-31",
        "2024-09-01",
        "2024-02-29",
    ],
    *[
        "2024-04-01",
        "2025-01-03",
        "2023-02-29",
        "2024-5-1",
        "2024-06-01\n",
        "2024-06-01T10",
        "tbd",
        "",
        None,
    ],
]
DURATIONS = [
    *[
        "01:35",
        "01:30",
        "01:00",
        "1:20",
        "0:07",
        "01:35:50",
        " 1 : 05 ",
        "11:30",
        "200:00",
        "00:00",
        "-1:30",
        "+1:+5",
    ],
    *["1.5:0.25", "1:2:x\ny", "1e1:0", "nan:1", "１:０", "1:", "90", "--:--", "", None],
]
GAME_SCORES = [
    *[
        "6 - 6",
        "6-6",
        "06-6",
        " 5 -\t4\n",
        "5 - 4",
        "4-5",
        "5-6",
        "6-5",
        "2-2",
        "7-6",
        "6-7",
        "2147483647-1",
    ],
    *["5 - 3 - 0", "4 -", "+5-4", "5 – 4", "3:2", "", None],
]
POINT_SCORES = [
    *[
        "40:0",
        "0:40",
        "40:40",
        "A:40",
        "40:A",
        "A:A",
        "A:0",
        "30-40",
        " 40 : 15\n",
        "6-5",
        "5:6",
        "6-6",
    ],
    *["06-6", "9:10"],
    *[
        "40:",
        "40: ",
        ":",
        "nan:15",
        "a:40",
        "１５:０",
        "15:0:0",
        "+7-0",
        "40 :0",
        "40:0 ",
        "x" * 3000,
        "",
        None,
    ],
]
TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    # DST transitions in the test session's time zone: a nonexistent local time, then an ambiguous one.
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 7, 1),
]
MALFORMED_BODIES = [
    *[
        None,
        "",
        " \n",
        "<html></html>",
        '{"matches": [{"id": 1}',
        '{"data": [{"id": 1}]} trailing',
        "{'data': []}",
    ],
    *[
        '{"data": []} {"data": []}',
        '{"data": []}, 1',
        "42",
        "null",
        '"data"',
        '[{"data": [{"id": 1}]}]',
    ],
    *[
        '{"Data": [{"id": 1}]}',
        '{"data": null}',
        '{"data": {"id": 1}}',
        '{"matches": [], "data": [{"id": 3}]}',
    ],
    '{"matches": "none", "data": [{"id": 4}, 5, null, [], "{\\"id\\": 6}", {"id": null}, {}]}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "bronze_matches": _generate_bronze_matches(rng),
        "bronze_points": _generate_bronze_points(rng),
        "match_docs": _generate_fetched_documents(rng, _generate_match_document, 400),
        "score_docs": _generate_fetched_documents(rng, _generate_score_document, 400),
        "player_docs": _generate_fetched_documents(rng, _generate_player_document, 400),
        "match_files": _files(rng, _generate_match_document, ["matches", "data"]),
        "score_files": _files(rng, _generate_score_document, ["matches", "data"]),
        "player_files": _files(rng, _generate_crawled_player, ["data"]),
    }


def _random_match_id(rng: random.Random) -> int:
    return HOT_MATCH_ID if rng.random() < 0.35 else rng.randrange(-2, 120)


def _random_timestamp(rng: random.Random) -> datetime:
    return rng.choice(TIMESTAMPS) + timedelta(
        minutes=30 * rng.randrange(14), microseconds=rng.choice([0, 0, 0, 1])
    )


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.06 else value


def _random_nullable_list(rng: random.Random, make_item, sizes=(0, 1, 2, 2, 3, 3)):
    return _maybe_null(
        rng, [_maybe_null(rng, make_item()) for _ in range(rng.choice(sizes))]
    )


def _with_duplicates(
    rng: random.Random, rows: list[dict], key_columns: tuple[str, ...]
) -> list[dict]:
    """Deduplicate by key, then add exact duplicates, so rows sharing a key are identical as in the real tables."""
    rows = list(
        {tuple(row[column] for column in key_columns): row for row in rows}.values()
    )
    rows += rng.choices(rows, k=len(rows) // 20) + rows[-1:] * (len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _generate_bronze_matches(rng: random.Random) -> list[dict]:
    rows = [
        match_row(
            _random_match_id(rng) if rng.random() < 0.4 else rng.randrange(900),
            rng.choice(
                [
                    rng.sample(NAMES, 4),
                    rng.choices(NAMES, k=4),
                    rng.sample(NAMES[:7], 4),
                    NAMES[4:8],
                ]
            ),
            played_at=rng.choice(DATES),
            category=rng.choice(CATEGORIES),
            round_name=rng.choice(["Finals", "finals", "League", None]),
            score=rng.choice(
                [
                    "6-4 3-6 7-5",
                    "6-0 6-0",
                    "6-4 2-1 ret.",
                    "7-0 9-9",
                    "withheld",
                    "",
                    "é" * 40_000,
                    None,
                ]
            ),
            winner=rng.choice(
                ["team_1"] * 5 + ["team_2"] * 3 + ["Team_1", "withheld", None]
            ),
            duration=rng.choice(DURATIONS),
            created_at=_random_timestamp(rng),
        )
        for _ in range(1100)
    ]
    return _with_duplicates(rng, rows, ("id", "created_at"))


def _generate_bronze_points(rng: random.Random) -> list[dict]:
    rows = []
    for match_id in [HOT_MATCH_ID, *range(12)]:
        rows += [row for row in simulate_match(match_id, rng)[0] if rng.random() < 0.95]
    for match_id in (5000, 5001, 5002):
        rows += simulate_match(match_id, random.Random(0))[0]
    rows.append(make_point_row(5002, 1, 1, 1, None, "0:0", TIMESTAMPS[-1]))
    for _ in range(2500):
        position = [
            *map(
                rng.choice,
                (
                    [-1, 0, 1, 1, 2, 2, 3, 5],
                    [-3, 1, 2, 13, 2**31 - 1],
                    [-1, 1, 2, 3, 65],
                ),
            )
        ]
        rows.append(
            make_point_row(
                _random_match_id(rng),
                *position,
                rng.choice(GAME_SCORES),
                rng.choice(POINT_SCORES),
                _random_timestamp(rng),
            )
        )
    return _with_duplicates(
        rng,
        rows,
        ("match_id", "set_number", "game_number", "point_number", "created_at"),
    )


def _generate_match_document(rng: random.Random) -> dict:
    def generate_player() -> dict:
        side = rng.choice(
            ["backhand", "drive", "DRIVE", "Backhand", " drive", "left", None]
        )
        player_id = rng.randrange(8) if rng.random() < 0.6 else rng.randrange(5000)
        return {
            "id": _maybe_null(rng, player_id),
            "name": rng.choice(NAMES),
            "side": side,
        }

    broken_links = ["/v1/matches/07", "/v1/matches/ 7", "7", None]
    previous_link = rng.choice(
        [f"/v1/matches/{rng.randrange(-2, 125)}"] * 12 + broken_links
    )
    team_sizes = (0, 1, 3, *[2] * 12)
    return {
        "id": _random_match_id(rng),
        "category": rng.choice(CATEGORIES),
        "round": (round_size := rng.choice([1, 2, None])),
        "index": {None: None, "7": -1}.get(
            previous_link, len(previous_link or "") % (round_size or 1)
        ),
        "played_at": rng.choice(DATES),
        "court": _maybe_null(rng, "Centre"),
        "status": rng.choice(["finished", "finished", "live", "Finished", None]),
        "score": rng.choice(["6-0 6-0", "", None]),
        "winner": rng.choice(
            ["team_1", "team_1", "team_2", "team_2", "withheld", None]
        ),
        "started_time": rng.choice(
            [
                "10:00",
                "10:00",
                "11:00",
                "11:30",
                "23:59",
                "00:00",
                "24:00",
                "9:00",
                None,
            ]
        ),
        "duration": rng.choice(DURATIONS),
        "players": _maybe_null(
            rng,
            {
                team: _random_nullable_list(rng, generate_player, team_sizes)
                for team in ("team_1", "team_2")
            },
        ),
        "connections": _maybe_null(
            rng,
            {"tournament": rng.choice([*"aaaaab", "", None]), "prev": previous_link},
        ),
    }


def _generate_score_document(rng: random.Random) -> dict:
    def generate_game() -> dict:
        points = _random_nullable_list(rng, lambda: rng.choice(POINT_SCORES))
        return {
            "game_number": rng.choice([1, 2, 2, None]),
            "game_score": rng.choice(GAME_SCORES),
            "points": points,
        }

    sets = _random_nullable_list(
        rng,
        lambda: {
            "set_number": rng.choice([1, 1, 2, 3, None]),
            "games": _random_nullable_list(rng, generate_game),
        },
    )
    return {"id": _random_match_id(rng), "sets": sets}


def _generate_player_document(rng: random.Random) -> dict:
    return {
        "id": rng.choice([0, 0, 0, *range(8)]),
        "name": rng.choice(["Ana", "Ana", "Ana", "Bob", "Aña", None]),
        "side": _maybe_null(rng, "drive"),
        "ranking": _maybe_null(
            rng, {"points": _maybe_null(rng, rng.randrange(-1, 9)), "tier": "jade"}
        ),
        "connections": _maybe_null(rng, {"pair": _maybe_null(rng, "/v1/pairs/0-1")}),
    }


def _generate_crawled_player(rng: random.Random) -> dict:
    profile = {
        "height_cm": rng.choice([170, 1.7, "tall", None]),
        "origin": {"town": "Å/B"},
    }
    extra_fields = {
        "profile": rng.choice([profile, {}, "none"]),
        "aliases": rng.choice([["x", None], [], None]),
        "Name": "other case",
        'odd "key" `[0]?': {
            "a": {
                "b": {
                    "c": {
                        "d": {"e": {"f": {"g": {"h": rng.choice([True, [{"i": 1}]])}}}}
                    }
                }
            }
        },
    }
    return _generate_player_document(rng) | dict(
        rng.sample(list(extra_fields.items()), 2)
    )


def _generate_fetched_documents(
    rng: random.Random, make_document, count: int
) -> list[dict]:
    return [
        {"doc_seq": seq, "fetched_at": _random_timestamp(rng), **make_document(rng)}
        for seq in rng.sample(range(-9, 9999), count)
    ]


def _files(rng: random.Random, make_document, envelope_keys: list[str]) -> list[dict]:
    bodies = []
    for ascii_only in [True, False] * 15:
        envelope = {rng.choice(envelope_keys): [make_document(rng) for _ in range(10)]}
        bodies.append(
            json.dumps(envelope, indent=rng.choice([None, 1]), ensure_ascii=ascii_only)
        )
    if "matches" in envelope_keys:
        bodies.append(
            '{"matches": [{"id": "7"}, {"id": 1.5}, {"id": true}, {"round": "x", "sets": "x", "id": 8}]}'
        )
    bodies += MALFORMED_BODIES
    rng.shuffle(bodies)
    return make_file_rows(*bodies)
