"""Score parsing and scoring rules. Scores are recorded before the point is played, with team 1 first."""

from matchflow.functions.text import is_full_match, trim_whitespace, parse_unsigned_int

# Point calls of a regular game in ascending order. A call's numeric value is its index in this tuple.
POINT_CALLS = ("0", "15", "30", "40", "A")
FORTY = POINT_CALLS.index("40")
ADVANTAGE = POINT_CALLS.index("A")
GAMES_TO_WIN_SET = 6
POINTS_TO_WIN_TIEBREAK = 7

TEAMS = (1, 2)


def opponent(team: int) -> int:
    return 3 - team


def _extract_team_score(text: str, separator: str, team: int) -> str:
    return f"substring_index({text}, '{separator}', {1 if team == 1 else -1})"


def is_game_score(text: str) -> str:
    """Check whether the text has the format `digits-digits`, allowing whitespace. Never null."""
    matches_format = is_full_match(text, r"\s*\d+\s*-\s*\d+\s*")
    return f"({matches_format} IS TRUE)"


def parse_games(game_score: str, team: int) -> str:
    """Parse a team's game count from a score that has passed `is_game_score`."""
    return f"try_cast({_extract_team_score(game_score, '-', team)} AS INT)"


def normalize_point_score(text: str) -> str:
    """Normalize a point score to trimmed `a:b`; null unless one `:` or `-` separates two non-empty parts."""
    with_colon = f"replace({text}, '-', ':')"
    trimmed_parts = ", ':', ".join(
        trim_whitespace(_extract_team_score(with_colon, ":", team)) for team in TEAMS
    )
    # Fast path for clean scores: trimming is slow and rarely needed.
    is_clean, has_two_parts = (
        is_full_match(text, f"{part}[:-]{part}") for part in (r"\w++", "[^:-]++")
    )
    return f"CASE WHEN {is_clean} THEN {with_colon} WHEN {has_two_parts} THEN concat({trimmed_parts}) END"


def parse_point_call(point_score: str, team: int) -> str:
    """Extract a team's call from the output of `normalize_point_score`; null if it is blank or `nan`."""
    return f"nullif(nullif({_extract_team_score(point_score, ':', team)}, ''), 'nan')"


def is_tiebreak(games_1: str, games_2: str) -> str:
    return (
        f"(({games_1} = {GAMES_TO_WIN_SET} AND {games_2} = {GAMES_TO_WIN_SET}) IS TRUE)"
    )


def point_value(call: str, in_tiebreak: str) -> str:
    """Convert a call to a number: its integer value in a tie-break, otherwise its index in `POINT_CALLS`."""
    when_clauses = " ".join(
        f"WHEN '{text}' THEN {value}" for value, text in enumerate(POINT_CALLS)
    )
    return (
        f"if({in_tiebreak}, {parse_unsigned_int(call)}, CASE {call} {when_clauses} END)"
    )


def leading_team(score_1: str, score_2: str) -> str:
    """Return the team (1 or 2) with the higher score; null if they are tied or either score is null."""
    return (
        f"CASE WHEN {score_1} > {score_2} THEN 1 WHEN {score_1} < {score_2} THEN 2 END"
    )


def game_point_value(in_tiebreak: str) -> str:
    """Return the minimum point value at which the leading team is one point from winning the game."""
    return f"if({in_tiebreak}, {POINTS_TO_WIN_TIEBREAK - 1}, {FORTY})"


def next_game_wins_set(team_games: str, opponent_games: str) -> str:
    """Check whether one more game gives the team seven games, or at least six with a lead of two."""
    return f"({team_games} = {GAMES_TO_WIN_SET} OR ({team_games} >= {GAMES_TO_WIN_SET - 1} AND {team_games} > {opponent_games}))"


def parse_set_score(game_score: str, point_score: str) -> dict[str, str]:
    """Leniently parse the scores into `games_1`, `games_2`, `points_1` and `points_2`.

    Fields are parsed independently and extra fields are ignored, so that a partly malformed last row can
    still determine the set winner.
    """
    points = f"replace({point_score}, ':', '-')"
    return {
        f"{name}_{team}": parse_unsigned_int(f"split_part({text}, '-', {team})")
        for name, text in (("games", game_score), ("points", points))
        for team in TEAMS
    }


def set_winner(game_score: str, point_score: str) -> str:
    """Infer a set's winner from the scores in its last row; 0 if undetermined.

    Final scores are never recorded, so the winner is the team leading in games or, if games are tied,
    the team leading in points.
    """
    set_score = parse_set_score(game_score, point_score)

    # Reference each field once; a CASE would repeat them until the generated code is too long to compile well.
    def get_leader(unit: str, if_tied: str) -> str:
        return f"get(array(2, {if_tied}, 1), int(sign({set_score[f'{unit}_1']} - {set_score[f'{unit}_2']})) + 1)"

    return f"coalesce({get_leader('games', get_leader('points', '0'))}, 0)"


def point_count(sets: str) -> str:
    """Count the point entries in a score document's `sets`, including null entries."""
    game_total = "coalesce(array_size(game.points), 0)"
    set_total = f"coalesce(aggregate(one_set.games, 0L, (so_far, game) -> so_far + {game_total}), 0L)"
    return (
        f"coalesce(aggregate({sets}, 0L, (total, one_set) -> total + {set_total}), 0L)"
    )
