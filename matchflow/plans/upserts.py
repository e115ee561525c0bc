"""Upserts of newer documents into the bronze tables, as an alternative to appending."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchflow.functions.columns import named
from matchflow.layers.bronze import flatten_matches, unnest_points
from matchflow.operators.checkpoints import checkpoint, checkpoint_with_metrics
from matchflow.operators.latest import compare_versions, get_latest_records
from matchflow.schemas import FETCH_ORDER
from matchflow.sources.merging import append_unseen
from matchflow.sources.warehouse import Warehouse


def merge_matches(warehouse: Warehouse, match_docs: DataFrame) -> DataFrame:
    """Upsert the latest document per `id`, replacing stored rows only if it was fetched after they were loaded.

    Returns the `action` taken for each `id` in `match_docs`: `inserted`, `updated` or `stale`.
    """
    table = warehouse.bronze_matches
    flattened = flatten_matches(match_docs, created_at="fetched_at", doc_seq="doc_seq")
    source = get_latest_records(flattened, ["id"], ["created_at", "doc_seq"]).drop(
        "doc_seq"
    )
    load_times = (
        table.read_keys(match_docs.select("id").distinct())
        .groupBy("id")
        .agg(*named(created_at="max(created_at)"))
    )
    compared, metrics = checkpoint_with_metrics(
        compare_versions(source, load_times, ["id"], ["created_at"]),
        newer="count_if(is_newer)",
    )
    if metrics["newer"]:
        updates = compared.filter("is_newer")
        table.replace_keys(updates.select("id"), updates.select(*source.columns))
    action_sql = "CASE WHEN stored IS NULL THEN 'inserted' WHEN is_newer THEN 'updated' ELSE 'stale' END"
    return compared.select("id", *named(action=action_sql))


def merge_points(warehouse: Warehouse, score_docs: DataFrame) -> None:
    """Replace each match's stored points from its latest score document, if that is newer than all of them.

    A document with no points deletes the stored points. One with null `sets` is quarantined and not applied.
    """
    rejected = score_docs.filter("sets IS NULL").select(
        *named(feed="'score'", source_id="string(doc_seq)", position="int(NULL)"),
        *named(reason="'no_sets'", content="to_json(struct(*))"),
    )
    append_unseen(warehouse.quarantine("merge_points"), rejected, "source_id")

    table = warehouse.bronze_points
    stored = table.read_keys(score_docs.selectExpr("id AS match_id").distinct())
    load_times = stored.groupBy(*named(id="match_id")).agg(
        *named(loaded_at="max(created_at)")
    )
    latest_docs = get_latest_records(
        score_docs.filter("sets IS NOT NULL").select("id", *FETCH_ORDER, "sets"),
        ["id"],
        FETCH_ORDER,
    )
    updates = checkpoint(
        latest_docs.join(load_times, "id", "left").filter(
            "loaded_at IS NULL OR fetched_at > loaded_at"
        )
    )
    if not updates.isEmpty():
        table.replace_keys(
            updates.selectExpr("id AS match_id"),
            unnest_points(updates, created_at="fetched_at"),
        )
