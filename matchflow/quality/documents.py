"""Data quality checks on feed documents: line-up resolution, score coverage and change history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchflow.functions.columns import listed, named
from matchflow.functions.scores import point_count
from matchflow.functions.teams import (
    SIDES,
    name_by_position,
    name_by_side,
    resolve_name_on_side,
)
from matchflow.operators.joins import disable_broadcast
from matchflow.operators.sequences import Timeline
from matchflow.schemas import FETCH_ORDER

TRACKED_FIELDS = ("played_at", "category", "status", "score", "winner", "duration")


def extract_team_sides(match_docs: DataFrame) -> DataFrame:
    """Return one row per document and team with both player names, how each was resolved, and whether they match."""
    source_exprs = {
        f"{side}_source": f"""CASE WHEN {name_by_side("listed", side)} IS NOT NULL THEN 'side'
                                   WHEN {name_by_position("listed", side)} IS NOT NULL THEN 'position'
                                   ELSE 'none' END"""
        for side in SIDES
    }
    name_exprs = {side: resolve_name_on_side("listed", side) for side in SIDES}
    return (
        match_docs.selectExpr(
            "doc_seq",
            "id",
            "stack(2, 1, players.team_1, 2, players.team_2) AS (team, listed)",
        )
        .select("doc_seq", "team", "id", *named(**name_exprs, **source_exprs))
        .select("*", *named(same_name="(backhand = drive) IS TRUE"))
    )


def check_score_coverage(match_docs: DataFrame, score_docs: DataFrame) -> DataFrame:
    """Return each id in either feed with its last-received score document and a `state` flagging missing data."""
    match_stats_df = match_docs.groupBy("id").agg(*named(match_documents="count(*)"))
    score_stats_df = (
        score_docs.select(
            "id",
            "doc_seq",
            *named(has_sets="sets IS NOT NULL", points=point_count("sets")),
        )
        .groupBy("id")
        .agg(
            *named(
                score_documents="count(*)",
                score_doc_seq="max(doc_seq)",
                point_count="max_by(points, doc_seq)",
                has_sets="max_by(has_sets, doc_seq)",
            )
        )
    )
    state_expr = """CASE WHEN match_documents = 0 THEN 'no_match' WHEN score_documents = 0 THEN 'no_score'
                    WHEN NOT has_sets THEN 'no_sets' WHEN point_count = 0 THEN 'no_points' ELSE 'ok' END"""
    return (
        match_stats_df.join(score_stats_df, "id", "full")
        .fillna(0, ["match_documents", "score_documents", "point_count"])
        .select("*", *named(state=state_expr))
        .drop("has_sets")
    )


def build_change_log(match_docs: DataFrame) -> DataFrame:
    """Return one row per tracked field that changed since the match's previous document."""
    versions_df = match_docs.select(
        "id", *FETCH_ORDER, *named(new=f"struct({listed(TRACKED_FIELDS)})")
    )
    stack_args = ", ".join(
        f"'{field}', old.{field}, new.{field}" for field in TRACKED_FIELDS
    )
    return (
        Timeline.of(versions_df, ["id"], FETCH_ORDER)
        .look_back(1, old="last(new)")
        .rows()
        .filter("old <> new")
        .selectExpr(
            "*",
            f"stack({len(TRACKED_FIELDS)}, {stack_args}) AS (field, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
        .select("doc_seq", "field", "id", "fetched_at", "old_value", "new_value")
    )


def score_revisions(score_docs: DataFrame) -> DataFrame:
    """Count the point entries each score document added and removed since the match's previous document.

    Only the keys are sorted. Payloads are joined on the unique `doc_seq`, so a heavily polled match
    is distributed across all tasks instead of causing skew.
    """
    timeline = Timeline.of(score_docs.select("id", *FETCH_ORDER), ["id"], FETCH_ORDER)
    payloads_df = disable_broadcast(score_docs.select("doc_seq", "sets"))
    pairs_df = (
        timeline.look_back(1, previous_doc_seq="last(doc_seq)")
        .rows()
        # Pair each match's first document with itself; otherwise they would all share a null join key.
        .select("*", *named(compared_with="coalesce(previous_doc_seq, doc_seq)"))
        .join(payloads_df.toDF("compared_with", "old_sets"), "compared_with")
        .join(payloads_df, "doc_seq")
        .select(
            "*",
            *named(is_first="previous_doc_seq IS NULL", is_equal="sets <=> old_sets"),
        )
    )
    change_type_expr = """CASE WHEN previous_doc_seq IS NULL THEN 'first' WHEN removed > 0 THEN 'rewritten'
                     WHEN added > 0 THEN 'extended' ELSE 'same' END"""
    return (
        pairs_df.select(
            "*",
            *named(
                new=f"if(is_equal AND NOT is_first, array(), {_serialise_entries('sets')})",
                old=f"if(is_equal, array(), {_serialise_entries('old_sets')})",
            ),
        )
        .select(
            *("doc_seq", *named(match_id="id"), "previous_doc_seq"),
            *named(
                added="bigint(size(array_except(new, old)))",
                removed="bigint(size(array_except(old, new)))",
            ),
        )
        .select("*", *named(change=change_type_expr))
    )


def _serialise_entries(sets_col: str) -> str:
    """Build SQL that serialises each point entry to an unambiguous string.

    Spark compares arrays of strings by hashing, but arrays of structs pairwise.
    """
    position_sql = "ifnull(string(s.set_number), ''), ifnull(string(g.game_number), ''), string(place)"
    game_entries = f"transform(coalesce(g.points, array()), (point, place) -> concat_ws('/', {position_sql}, point))"
    set_entries = f"flatten(transform(coalesce(s.games, array()), g -> {game_entries}))"
    return f"flatten(transform(coalesce({sets_col}, array()), s -> {set_entries}))"
