"""Detect matches stored under multiple ids. Duplicates are grouped rather than paired, so large groups stay cheap."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchflow.functions.columns import named
from matchflow.functions.text import trim_whitespace
from matchflow.layers.entries import get_latest_entries
from matchflow.layers.results import get_match_outcomes, sorted_team_pair
from matchflow.operators.graphs import add_group_stats
from matchflow.schemas import NAME_COLUMNS

# Shortest complete match: 2 sets x 6 games x 4 points.
MIN_FULL_MATCH_ENTRIES = 48


def duplicate_matches(matches: DataFrame) -> DataFrame:
    """Return ids that share a match date and both teams with another id, ignoring case, team order and player side."""
    teams_sql = f"{sorted_team_pair(1)}, {sorted_team_pair(2)}"
    fixtures_df = (
        get_match_outcomes(matches, *NAME_COLUMNS)
        .dropna(subset=["played_on", *NAME_COLUMNS])
        .select(
            "id",
            "played_on",
            *named(
                **{name: f"lower({trim_whitespace(name)})" for name in NAME_COLUMNS}
            ),
        )
        .select(
            "id",
            *named(
                fixture=f"to_json(struct(played_on, least({teams_sql}), greatest({teams_sql})))"
            ),
        )
    )
    return (
        add_group_stats(fixtures_df, "id", ["fixture"])
        .filter("size > 1")
        .selectExpr("id", "least AS kept_id", "size AS group_size")
    )


def find_duplicate_score_sheets(points: DataFrame) -> DataFrame:
    """Return full-length matches whose point entries are identical to those of another match.

    Each entry is hashed with its position, and the 128-bit hashes are XORed into one digest per match, so a score
    sheet is never collected into a single row. JSON encoding distinguishes null from text and preserves field
    boundaries.
    """
    entry_json = "to_json(struct(set_number, game_number, point_number, game_score_start, point_score_start))"
    digest_expr = f"concat_ws(' ', {', '.join(f'bit_xor(xxhash64({seed}, {entry_json}))' for seed in (1, 2))})"
    digests_df = (
        get_latest_entries(points)
        .groupBy("match_id")
        .agg(*named(entries="count(*)", digest=digest_expr))
        .filter(f"entries >= {MIN_FULL_MATCH_ENTRIES}")
    )
    return (
        add_group_stats(digests_df, "match_id", ["digest"])
        .filter("size > 1")
        .selectExpr(
            "match_id", "least AS first_match_id", "size AS group_size", "entries"
        )
    )
