"""Incrementally load the bronze and silver tables as match and score files land."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from matchflow.functions.columns import listed, named, timestamp_literal
from matchflow.layers.bronze import flatten_matches, unnest_points
from matchflow.layers.silver import refine_matches, refine_points
from matchflow.operators.checkpoints import checkpoint
from matchflow.operators.joins import lookup_join
from matchflow.operators.latest import compare_versions, get_latest_records
from matchflow.schemas import FILE_ORDER
from matchflow.session import run_concurrently
from matchflow.settings import RunSettings
from matchflow.sources import feeds
from matchflow.sources.feeds import MATCH_FEED, SCORE_FEED
from matchflow.sources.files import staging_area
from matchflow.sources.tables import Table
from matchflow.sources.warehouse import Warehouse
from matchflow.streaming.runner import batch_mark, has_batch

_DIGEST_TABLE_COLUMNS = ("id", *FILE_ORDER, "digest")


@dataclass(frozen=True)
class LatestDocumentStore:
    """The latest document per id of a feed: its data in `contents`, its file order and hash in the narrow `digests`.

    A refetch with unchanged content updates only the file order. That update is still needed, so that a late-arriving
    older version does not overwrite the document.
    """

    contents: Table
    digests: Table

    def merge(self, documents: DataFrame) -> DataFrame:
        """Upsert changed documents and return the newer digests, flagged with `is_changed` and `is_first`."""
        content_columns = listed(
            name for name in documents.columns if name not in FILE_ORDER
        )
        digest = named(digest=f"unhex(sha2(to_json(struct({content_columns})), 256))")
        if not self.digests.exists():
            self.contents.replace(
                get_latest_records(documents, ["id"], FILE_ORDER).select("*", *digest)
            )
            return self.contents.read().select(
                *_DIGEST_TABLE_COLUMNS, *named(is_changed="true", is_first="true")
            )

        hashed_df = documents.select("*", *digest)
        stored_digests = self.digests.read_keys(documents.select("id").distinct())
        newer_df = compare_versions(
            hashed_df.select(*_DIGEST_TABLE_COLUMNS), stored_digests, ["id"], FILE_ORDER
        ).filter("is_newer")
        flags = named(
            is_changed="NOT digest <=> stored.digest", is_first="stored IS NULL"
        )
        updates = checkpoint(newer_df.select(*_DIGEST_TABLE_COLUMNS, *flags))
        if not (changed_df := updates.filter("is_changed")).isEmpty():
            upserts_df = lookup_join(
                hashed_df, changed_df, _DIGEST_TABLE_COLUMNS, "semi"
            ).dropDuplicates(["id"])
            self.contents.replace_keys(changed_df.select("id"), upserts_df)
        return updates

    def confirm(self, updates: DataFrame) -> None:
        """Commit the digests returned by `merge`. Until then, merging the same documents detects the same changes."""
        if not updates.isEmpty():
            self.digests.replace_keys(
                updates.select("id"), updates.select(*_DIGEST_TABLE_COLUMNS)
            )


def union_feeds(match_files: DataFrame, score_files: DataFrame) -> DataFrame:
    """Union the two file streams, so that a single query writes the tables and either feed may be ahead."""
    return match_files.select("*", *named(is_score="false")).union(
        score_files.select("*", *named(is_score="true"))
    )


def merge_file_batch(
    warehouse: Warehouse, files_df: DataFrame, batch_id: int, settings: RunSettings
) -> None:
    """Merge a micro-batch from `union_feeds` into the bronze and silver match and point tables.

    The latest document per id is stored for each feed, so a score can arrive before its match. Only rows whose
    document content changed are rebuilt, however many duplicates the feed sends. Digests are committed last, so
    replaying an interrupted batch completes the remaining work.
    """
    spark = warehouse.spark
    match_store = LatestDocumentStore(
        warehouse.table("state/last_matches"), warehouse.table("state/match_digests")
    )
    score_store = LatestDocumentStore(
        warehouse.table("state/last_scores"), warehouse.table("state/score_digests")
    )
    with staging_area(spark) as stage:
        decoded_matches, decoded_scores = run_concurrently(
            spark,
            lambda: stage(
                feeds.decode(
                    files_df.filter("NOT is_score"), MATCH_FEED, settings.salvage
                )
            ),
            lambda: stage(
                feeds.decode(files_df.filter("is_score"), SCORE_FEED, settings.salvage)
            ),
        )
        rejected_df = feeds.get_rejected_records(decoded_matches, MATCH_FEED).union(
            feeds.get_rejected_records(decoded_scores, SCORE_FEED)
        )
        if settings.strict:
            feeds.raise_on_errors(feeds.describe_rejects(rejected_df))
        matches = flatten_matches(
            feeds.get_valid_documents(decoded_matches),
            file_id="file_id",
            position="position",
        )
        scores = feeds.get_valid_documents(decoded_scores).select(
            "id", *FILE_ORDER, "sets"
        )
        match_updates, score_updates, _ = run_concurrently(
            spark,
            lambda: match_store.merge(matches),
            lambda: score_store.merge(scores),
            lambda: _quarantine_once(warehouse, rejected_df, batch_id),
        )

    ids_to_rebuild = (
        score_updates.filter("is_changed")
        .select("id")
        .union(match_updates.filter("is_first").select("id"))
        .distinct()
    )
    run_concurrently(
        spark,
        lambda: _rebuild_points(
            warehouse,
            ids_to_rebuild,
            match_store.contents,
            score_store.contents,
            settings,
        ),
        lambda: _rebuild_matches(
            warehouse,
            match_updates.filter("is_changed"),
            match_store.contents,
            settings,
        ),
    )
    run_concurrently(
        spark,
        lambda: match_store.confirm(match_updates),
        lambda: score_store.confirm(score_updates),
    )


def _quarantine_once(
    warehouse: Warehouse, rejected_df: DataFrame, batch_id: int
) -> None:
    quarantine = warehouse.quarantine("incremental_load")
    if not has_batch(quarantine, batch_id):
        quarantine.append(rejected_df, batch_mark(batch_id))


def _rebuild_matches(
    warehouse: Warehouse, changed_df: DataFrame, matches: Table, settings: RunSettings
) -> None:
    if changed_df.isEmpty():
        return
    ids = changed_df.select("id")
    created_at = named(created_at=timestamp_literal(settings.run_time))
    bronze_df = (
        matches.read_keys(ids).drop(*FILE_ORDER, "digest").select("*", *created_at)
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.bronze_matches.replace_keys(ids, bronze_df),
        lambda: warehouse.silver_matches.replace_keys(
            ids, refine_matches(bronze_df, settings)
        ),
    )


def _rebuild_points(
    warehouse: Warehouse,
    ids: DataFrame,
    matches: Table,
    scores: Table,
    settings: RunSettings,
) -> None:
    existing_ids = checkpoint(matches.read_keys(ids).select("id"))
    if existing_ids.isEmpty():
        return
    match_ids = existing_ids.toDF("match_id")
    with staging_area(warehouse.spark) as stage:
        bronze_df = stage(
            unnest_points(
                scores.read_keys(existing_ids),
                created_at=timestamp_literal(settings.run_time),
            )
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.bronze_points.replace_keys(match_ids, bronze_df),
            lambda: warehouse.silver_points.replace_keys(
                match_ids, refine_points(bronze_df, settings)
            ),
        )
