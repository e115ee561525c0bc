"""SQL expressions for team lineups and reported winners."""

from itertools import combinations

from matchflow.schemas import NAME_COLUMNS

# The two sides of the court, in the order in which a team lists its players by default.
SIDES = ("backhand", "drive")


def name_by_side(team: str, side: str) -> str:
    """Return the name of the team's last player whose `side` field matches, ignoring case."""
    return f"try_element_at(filter({team}, player -> lower(player.side) = '{side}'), -1).name"


def name_by_position(team: str, side: str) -> str:
    """Return the name of the player at the side's default array index."""
    return f"get({team}, {SIDES.index(side)}).name"


def resolve_name_on_side(team: str, side: str) -> str:
    """Resolve a name by `side`, falling back to position. If `side` is missing, one player can fill both sides."""
    return f"coalesce({name_by_side(team, side)}, {name_by_position(team, side)})"


def player_ids(team: str) -> str:
    """Return a team's non-null player ids. A missing team yields an empty array, never null."""
    return f"array_compact(coalesce({team}.id, array()))"


def has_full_lineup() -> str:
    """Check whether a stored match has four distinct player names. Never null."""
    all_distinct = " AND ".join(
        f"{left} <> {right}" for left, right in combinations(NAME_COLUMNS, 2)
    )
    return f"(({all_distinct}) IS TRUE)"


def winning_team(winner: str = "winner") -> str:
    """Map the reported winner to 1 or 2; null if the result is pending, withheld or malformed."""
    return f"CASE {winner} WHEN 'team_1' THEN 1 WHEN 'team_2' THEN 2 END"
