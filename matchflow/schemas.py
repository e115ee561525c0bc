"""Spark DDL schemas for the feed documents and stored tables."""

_TEAM_TYPE = "ARRAY<STRUCT<id: BIGINT, self: STRING, name: STRING, side: STRING, connections: STRUCT<pair: STRING>>>"
_GAMES_TYPE = (
    "ARRAY<STRUCT<game_number: INT, game_score: STRING, points: ARRAY<STRING>>>"
)

MATCH_DOCUMENT = f"""
    id BIGINT, self STRING, name STRING, url STRING, category STRING, round INT, round_name STRING,
    index INT, played_at STRING, schedule_label STRING, court STRING, court_order INT, status STRING,
    score STRING, winner STRING, started_time STRING, duration STRING,
    players STRUCT<team_1: {_TEAM_TYPE}, team_2: {_TEAM_TYPE}>,
    connections STRUCT<tournament: STRING, live: STRING, prev: STRING>
"""
SCORE_DOCUMENT = f"""
    id BIGINT, self STRING, channel STRING, sets ARRAY<STRUCT<set_number: INT, games: {_GAMES_TYPE}>>,
    connections STRUCT<match: STRING>
"""
PLAYER_DOCUMENT = """
    id BIGINT, self STRING, name STRING, category STRING, side STRING,
    ranking STRUCT<points: BIGINT, tier: STRING>, connections STRUCT<pair: STRING>
"""

LANDED_FILE = "file_id BIGINT, landed_at TIMESTAMP_NTZ, body STRING"
DELIVERY_METADATA = "doc_seq BIGINT, fetched_at TIMESTAMP_NTZ"
QUARANTINE = (
    "feed STRING, source_id STRING, position INT, reason STRING, content STRING"
)
MISSING_SCORE = "id BIGINT, reason STRING"

_MATCH_DETAILS = """
    id BIGINT, played_at STRING, category STRING, round_name STRING,
    team_1_backhand STRING, team_1_drive STRING, team_2_backhand STRING, team_2_drive STRING,
    score STRING, winner STRING
"""
BRONZE_MATCH = f"{_MATCH_DETAILS}, duration STRING, created_at TIMESTAMP_NTZ"
SILVER_MATCH = f"{_MATCH_DETAILS}, created_at TIMESTAMP_NTZ, duration_minutes DOUBLE"
BRONZE_POINT = """
    match_id BIGINT, set_number INT, game_number INT, game_score_start STRING,
    point_number INT, point_score_start STRING, created_at TIMESTAMP_NTZ
"""
SILVER_POINT = """
    match_id BIGINT, set_number INT, game_number INT, point_number INT, created_at TIMESTAMP_NTZ,
    set_score_team_1 INT, set_score_team_2 INT, game_score_team_1 INT, game_score_team_2 INT,
    point_score_team_1 STRING, point_score_team_2 STRING,
    is_tiebreak BOOLEAN, is_deuce BOOLEAN, is_game_point BOOLEAN, is_set_point BOOLEAN, is_match_point BOOLEAN
"""
MATCH_SUMMARY = """
    category STRING, played_at STRING, match_count BIGINT, avg_duration_minutes DOUBLE, days_since_last_match INT
"""

NAME_COLUMNS = ("team_1_backhand", "team_1_drive", "team_2_backhand", "team_2_drive")
SET_KEY = ("match_id", "set_number")
GAME_KEY = (*SET_KEY, "game_number")
POINT_KEY = (*GAME_KEY, "point_number")

# Sort keys that order a document's versions oldest first, for landed files and decoded deliveries respectively.
FILE_ORDER = ("file_id", "position")
FETCH_ORDER = ("fetched_at", "doc_seq")
