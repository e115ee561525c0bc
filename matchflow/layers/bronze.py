"""Flatten nested feed documents into bronze rows. Flattening does not clean text or drop duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchflow.functions.columns import named
from matchflow.functions.scores import TEAMS
from matchflow.functions.teams import SIDES, resolve_name_on_side
from matchflow.operators.latest import get_latest_records
from matchflow.schemas import FETCH_ORDER


def flatten_matches(documents_df: DataFrame, **extra_columns: str) -> DataFrame:
    """Flatten each match document to one row, replacing the two player arrays with four name columns.

    Each keyword adds a column from a SQL expression over the document. Bronze requires `created_at`.
    """
    name_exprs = {
        f"team_{team}_{side}": resolve_name_on_side(f"players.team_{team}", side)
        for team in TEAMS
        for side in SIDES
    }
    return documents_df.select(
        "id",
        "played_at",
        "category",
        "round_name",
        *named(**name_exprs),
        "score",
        "winner",
        "duration",
        *named(**extra_columns),
    )


def unnest_points(documents_df: DataFrame, **extra_columns: str) -> DataFrame:
    """Explode score documents to one row per point entry, including null entries.

    Each keyword adds a column from a SQL expression over the document and the entry's array indexes,
    `set_index` and `game_index`. Bronze requires `created_at`.
    """
    return (
        documents_df.selectExpr("*", "posexplode(sets) AS (set_index, one_set)")
        .selectExpr("*", "posexplode(one_set.games) AS (game_index, game)")
        .selectExpr("*", "posexplode(game.points) AS (point_index, point)")
        .select(
            *named(
                match_id="id",
                set_number="one_set.set_number",
                game_number="game.game_number",
                game_score_start="game.game_score",
                point_number="point_index + 1",
                point_score_start="point",
                **extra_columns,
            )
        )
    )


def unnest_sets(documents_df: DataFrame) -> DataFrame:
    """Explode landed score documents to one row per set, leaving the games nested."""
    return documents_df.selectExpr(
        "*", "posexplode(sets) AS (set_index, one_set)"
    ).selectExpr(
        "file_id",
        "position",
        "set_index + 1 AS set_position",
        "id AS match_id",
        "one_set.set_number",
        "one_set.games",
    )


def get_latest_scores(
    matches_df: DataFrame, scores_df: DataFrame, order_by: Sequence[str], *columns: str
) -> DataFrame:
    """Return the latest score document by `order_by` for each id in `matches_df`, ignoring unmatched scores."""
    latest_df = get_latest_records(
        scores_df.select("id", *order_by, "sets", *columns), ["id"], order_by
    )
    return latest_df.join(matches_df.select("id").distinct(), "id", "semi")


def count_latest_score_points(
    matches_df: DataFrame, scores_df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Like `get_latest_scores`, but replace `sets` with its `point_count` first to avoid shuffling the arrays."""
    games_expr = "flatten(array_compact(sets.games))"
    count_expr = f"coalesce(aggregate({games_expr}, 0L, (total, game) -> total + coalesce(array_size(game.points), 0)), 0)"
    counts_df = scores_df.select("id", *order_by, *named(sets=count_expr))
    return get_latest_scores(matches_df, counts_df, order_by).withColumnRenamed(
        "sets", "point_count"
    )


def missing_scores(
    matches_df: DataFrame, scores_df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the matches whose latest score document is missing (`no_score`) or has null sets (`no_sets`)."""
    latest_df = get_latest_records(
        scores_df.selectExpr("id", *order_by, "sets IS NOT NULL AS has_sets"),
        ["id"],
        order_by,
    )
    return (
        matches_df.select("id")
        .distinct()
        .join(latest_df, "id", "left")
        .filter("has_sets IS NOT TRUE")
        .selectExpr("id", "if(has_sets IS NULL, 'no_score', 'no_sets') AS reason")
    )


def union_batches(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union batches by column name, filling missing columns with null."""
    for batch_df in other_dfs:
        df = df.unionByName(batch_df, allowMissingColumns=True)
    return df


def current_matches(matches_df: DataFrame, *columns: str) -> DataFrame:
    """Return `id` and the given columns from the most recently loaded bronze row of each match."""
    return get_latest_records(
        matches_df.select("id", "created_at", *columns), ["id"], ["created_at"]
    ).drop("created_at")


def get_latest_documents(documents_df: DataFrame, *columns: str) -> DataFrame:
    """Return `id` and the given SQL expressions from the most recently fetched document for each id."""
    return get_latest_records(
        documents_df.selectExpr("id", *FETCH_ORDER, *columns), ["id"], FETCH_ORDER
    ).drop(*FETCH_ORDER)
