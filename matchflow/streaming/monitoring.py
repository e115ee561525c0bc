"""Monitoring tables for feed polling sessions and load rates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchflow.functions.columns import named, sum_columns
from matchflow.functions.scores import is_game_score
from matchflow.functions.times import hour_start
from matchflow.operators.checkpoints import checkpoint
from matchflow.sources.merging import append_unseen
from matchflow.sources.tables import Table
from matchflow.sources.warehouse import Warehouse
from matchflow.streaming.runner import batch_mark, has_batch

SESSION_GAP_MINUTES = 30


def load_rates(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "live/load_rates",
        "hour_start TIMESTAMP_NTZ, point_rows BIGINT, matches BIGINT, null_point_scores BIGINT, bad_game_scores BIGINT",
    )


def poll_sessions(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "live/poll_sessions",
        "match_id BIGINT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, documents BIGINT",
    )


def update_load_rates(warehouse: Warehouse, points: DataFrame, batch_id: int) -> None:
    """Add point rows to the hourly load totals. Each match is counted once per hour, across batches."""
    rates_table = load_rates(warehouse)
    counted_matches = warehouse.table(
        "state/matches_by_hour", "hour_start TIMESTAMP_NTZ, match_id BIGINT"
    )
    batch_counts = checkpoint(
        points.groupBy(*named(hour_start=hour_start("created_at")), "match_id").agg(
            *named(
                point_rows="count(*)",
                null_point_scores="count_if(point_score_start IS NULL)",
                bad_game_scores=f"count_if(NOT {is_game_score('game_score_start')})",
            )
        )
    )
    if not has_batch(rates_table, batch_id):
        affected_hours = batch_counts.select("hour_start").distinct()
        already_counted = counted_matches.read_keys(affected_hours).select(
            "*", *named(matches="0L")
        )
        increments = batch_counts.join(
            already_counted, ["hour_start", "match_id"], "left"
        ).fillna(1, ["matches"])
        existing_df = rates_table.read_keys(affected_hours)
        merged_df = (
            existing_df.unionByName(increments.drop("match_id"))
            .groupBy("hour_start")
            .agg(*sum_columns(*existing_df.columns[1:]))
        )
        rates_table.replace_keys(affected_hours, merged_df, batch_mark(batch_id))
    # Mark the matches as counted only after committing the totals; otherwise a replay would not count them.
    append_unseen(
        counted_matches, batch_counts.select("hour_start", "match_id"), "hour_start"
    )


def update_poll_sessions(
    warehouse: Warehouse, score_docs: DataFrame, batch_id: int
) -> None:
    """Sessionize fetches per match, merging existing sessions when a late fetch bridges the gap between them.

    Fetches in the same time bucket, which is no longer than the session gap, always share a session, so they are
    pre-aggregated into one span. This bounds each match's window partition by the number of time buckets.
    """
    sessions = poll_sessions(warehouse)
    if has_batch(sessions, batch_id):
        return
    time_bucket = (
        f"(hour(fetched_at) * 60 + minute(fetched_at)) DIV {SESSION_GAP_MINUTES}"
    )
    batch_spans = checkpoint(
        score_docs.groupBy(
            *named(match_id="id", day="CAST(fetched_at AS DATE)", slot=time_bucket)
        )
        .agg(
            *named(
                session_start="min(fetched_at)",
                session_end="max(fetched_at)",
                documents="count(*)",
            )
        )
        .drop("day", "slot")
    )
    match_ids = batch_spans.select("match_id").distinct()
    sessions.replace_keys(
        match_ids,
        _merge_session_spans(sessions.read_keys(match_ids).unionByName(batch_spans)),
        batch_mark(batch_id),
    )


def _merge_session_spans(spans: DataFrame) -> DataFrame:
    window_spec = "PARTITION BY match_id ORDER BY session_start"
    max_previous_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spans.select(
            "*",
            *named(
                after_gap=f"session_start > {max_previous_end} + INTERVAL {SESSION_GAP_MINUTES} MINUTES"
            ),
        )
        .select("*", *named(session=f"count_if(after_gap) OVER ({window_spec})"))
        .groupBy("match_id", "session")
        .agg(
            *named(
                session_start="min(session_start)",
                session_end="max(session_end)",
                documents="sum(documents)",
            )
        )
        .drop("session")
    )
