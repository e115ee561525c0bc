"""Player history as a type 2 slowly changing dimension (SCD2), built from repeated crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchflow.functions.columns import listed, named
from matchflow.operators.checkpoints import checkpoint
from matchflow.operators.latest import get_latest_records
from matchflow.operators.sequences import Timeline
from matchflow.schemas import FETCH_ORDER
from matchflow.sources.merging import append_unseen
from matchflow.sources.warehouse import Warehouse

VERSIONED_FIELDS = ("name", "side", "pair")


def build_player_versions(snapshots: DataFrame) -> DataFrame:
    """Return one SCD2 row per interval in which a player's name, side and pair were unchanged."""
    deduplicated = get_latest_records(
        snapshots, ["player_id", "fetched_at"], ["doc_seq"]
    )
    tracked_fields = f"struct({listed(VERSIONED_FIELDS)})"
    version_starts = checkpoint(
        Timeline.of(deduplicated, ["player_id"], ["fetched_at"])
        .look_back(1, before=f"last({tracked_fields})")
        .running(version=("sum", f"int(NOT before <=> {tracked_fields})"))
        .rows()
        .filter(f"NOT before <=> {tracked_fields}")
        .select(
            "player_id",
            *named(version="int(version)"),
            *VERSIONED_FIELDS,
            *named(valid_from="fetched_at"),
        )
    )
    version_ends = version_starts.select(
        "player_id", *named(version="version - 1", valid_to="valid_from")
    )
    return version_starts.join(version_ends, ["player_id", "version"], "left").select(
        "*", *named(is_current="valid_to IS NULL")
    )


def merge_player_history(warehouse: Warehouse, player_docs: DataFrame) -> DataFrame:
    """Merge crawled records into the history table and return it.

    All snapshots are retained, even unchanged ones: a late-arriving record can split a version, in which
    case the next snapshot starts a new one. Versions are rebuilt for the players in `player_docs`.
    """
    snapshots = warehouse.table("state/player_sightings")
    history = warehouse.table("silver/player_history")
    incoming = player_docs.selectExpr(
        "id AS player_id", *FETCH_ORDER, "name", "side", "connections.pair"
    )
    append_unseen(snapshots, incoming, "player_id")
    if history.exists():
        affected_ids = incoming.select("player_id").distinct()
        history.replace_keys(
            affected_ids, build_player_versions(snapshots.read_keys(affected_ids))
        )
    else:
        history.replace(build_player_versions(snapshots.read()))
    return history.read()
