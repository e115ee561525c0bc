"""Reporting star schema: one fact per player and match, with day, tournament, pair and player dimensions.

Surrogate keys are hashes of the natural keys, so they are stable across loads and need no lookup.
Each dimension also has an `unknown` member whose attributes are null.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from matchflow.functions.columns import named
from matchflow.functions.teams import winning_team
from matchflow.functions.times import match_day
from matchflow.layers.bronze import union_batches
from matchflow.operators.checkpoints import checkpoint
from matchflow.operators.joins import lookup_join
from matchflow.plans.history import merge_player_history
from matchflow.schemas import FETCH_ORDER
from matchflow.session import run_concurrently
from matchflow.sources.merging import append_unseen, keep_latest
from matchflow.sources.tables import Table
from matchflow.sources.warehouse import Warehouse

UNKNOWN = "unknown"
# Natural key columns of each dimension.
DIMENSIONS = {
    "day": ("played_on",),
    "tournament": ("tournament",),
    "pair": ("pair_low", "pair_high"),
    "player": ("player_id", "valid_from"),
}

_FACT_SCHEMA = (
    "match_id BIGINT, team INT, position INT, player_id BIGINT, won BOOLEAN, "
    + ", ".join(f"{name}_key STRING" for name in DIMENSIONS)
)
_PLAYER_CHANGE_SCHEMA = "player_id BIGINT, since DATE"


class ReferentialIntegrityError(RuntimeError):
    """Raised when a fact's foreign key matches zero or multiple dimension rows."""


def get_fact_table(warehouse: Warehouse) -> Table:
    return warehouse.table("star/fact_appearance", _FACT_SCHEMA)


def get_dimension_table(warehouse: Warehouse, name: str) -> Table:
    return warehouse.table(f"star/dim_{name}")


def load_star(
    warehouse: Warehouse, match_docs: DataFrame, player_docs: DataFrame
) -> None:
    """Merge documents into the dimensions, then rebuild the facts of the affected matches.

    Affected matches are those in `match_docs`, plus stored matches played since a change to one of their players'
    versions; a player crawl that changes no versions rebuilds nothing. Referential integrity is checked before
    facts are published. An interrupted load can be rerun, as player changes are retained until their facts are written.
    """
    lineups = warehouse.table("state/line_ups")
    player_changes = warehouse.table("state/shifted_players", _PLAYER_CHANGE_SCHEMA)
    incoming = match_docs.select(
        *("id", *FETCH_ORDER, "connections.tournament"),
        *named(
            played_on=match_day(),
            winner=winning_team(),
            ids_1="players.team_1.id",
            ids_2="players.team_2.id",
        ),
    )
    run_concurrently(
        warehouse.spark,
        lambda: keep_latest(lineups, incoming, "id", FETCH_ORDER),
        lambda: _load_player_dimension(warehouse, player_docs, player_changes),
    )
    affected_ids = checkpoint(
        incoming.select("id")
        .union(_find_affected_matches(lineups, player_changes.read()))
        .distinct()
    )
    if not (affected_ids.isEmpty() and get_fact_table(warehouse).exists()):
        _rebuild_facts(
            warehouse,
            affected_ids,
            checkpoint(_explode_lineups(lineups.read_keys(affected_ids))),
        )
    if player_changes.folders():
        player_changes.replace(player_changes.read().limit(0))


def _rebuild_facts(
    warehouse: Warehouse, match_ids: DataFrame, seats: DataFrame
) -> None:
    run_concurrently(
        warehouse.spark,
        *(
            partial(_append_dimension_members, warehouse, name, seats)
            for name in list(DIMENSIONS)[:-1]
        ),
    )
    versioned = lookup_join(
        seats,
        _lookup_versions_by_day(warehouse, seats),
        ["player_id", "played_on"],
        "left",
    )
    foreign_keys = {f"{name}_key": _key(name) for name in DIMENSIONS}
    facts = checkpoint(
        versioned.select(
            "match_id", "team", "position", "player_id", "won", *named(**foreign_keys)
        )
    )
    check_referential_integrity(warehouse, facts)
    get_fact_table(warehouse).replace_keys(match_ids.toDF("match_id"), facts)


def _find_affected_matches(lineups: Table, player_changes: DataFrame) -> DataFrame:
    """Return the `id` of each match that a changed player played on or after the date of their change."""
    min_change_date = lit(
        player_changes.selectExpr("string(min(since))").first()[0]
    ).cast("date")
    appearances = _explode_lineups(
        lineups.read().filter(col("played_on") >= min_change_date)
    )
    joined = lookup_join(
        appearances,
        player_changes.groupBy("player_id").agg(*named(since="min(since)")),
        ["player_id"],
    )
    return joined.filter("played_on >= since").selectExpr("match_id AS id")


def check_referential_integrity(warehouse: Warehouse, facts: DataFrame) -> None:
    """Raise `ReferentialIntegrityError` unless every fact matches exactly one row in each dimension."""

    def check_dimension(name: str) -> None:
        key_counts = (
            get_dimension_table(warehouse, name).read().groupBy(f"{name}_key").count()
        )
        joined = (
            facts.select(f"{name}_key")
            .distinct()
            .join(key_counts, f"{name}_key", "left")
        )
        if violation := joined.filter("NOT count <=> 1").first():
            raise ReferentialIntegrityError(
                f"The {name} dimension has {violation[1] or 0} members with the key {violation[0]}"
            )

    run_concurrently(
        warehouse.spark, *(partial(check_dimension, name) for name in DIMENSIONS)
    )


def read_star(warehouse: Warehouse) -> DataFrame:
    """Return the fact table joined to all four dimensions."""
    joined = get_fact_table(warehouse).read()
    for name in DIMENSIONS:
        joined = lookup_join(
            joined,
            get_dimension_table(warehouse, name).read().drop("player_id"),
            [f"{name}_key"],
        )
    return joined


def _key(name: str) -> str:
    all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in DIMENSIONS[name])
    key_parts = ", ".join(f"string({column})" for column in DIMENSIONS[name])
    return f"if({all_not_null}, md5(concat_ws(' ', {key_parts})), '{UNKNOWN}')"


def _add_unknown_member(name: str, members: DataFrame) -> DataFrame:
    unknown = members.sparkSession.range(1).select(
        *named(**{f"{name}_key": repr(UNKNOWN)})
    )
    known = members.dropna(subset=DIMENSIONS[name]).select(
        *named(**{f"{name}_key": _key(name)}), "*"
    )
    return union_batches(known, unknown)


def _append_dimension_members(
    warehouse: Warehouse, name: str, seats: DataFrame
) -> None:
    members = _add_unknown_member(name, seats.select(*DIMENSIONS[name]).distinct())
    append_unseen(get_dimension_table(warehouse, name), members, f"{name}_key")


def _load_player_dimension(
    warehouse: Warehouse, player_docs: DataFrame, player_changes: Table
) -> None:
    history = merge_player_history(warehouse, player_docs)
    dimension = get_dimension_table(warehouse, "player")
    if dimension.exists():
        player_ids = checkpoint(player_docs.selectExpr("id AS player_id").distinct())
        versions = checkpoint(
            warehouse.table("silver/player_history").read_keys(player_ids)
        )
        version_counts = (
            union_batches(versions, dimension.read_keys(player_ids))
            .groupBy(*DIMENSIONS["player"])
            .count()
        )
        player_changes.append(
            version_counts.filter("count = 1").selectExpr(
                "player_id", "date(valid_from) AS since"
            )
        )
        dimension.replace_keys(
            player_ids,
            _add_unknown_member("player", versions).filter("player_id IS NOT NULL"),
        )
    else:
        dimension.replace(_add_unknown_member("player", history))


def _explode_lineups(lineups: DataFrame) -> DataFrame:
    """Return one row per match, team and position. Pair columns are set only for teams of exactly two distinct players."""
    is_pair = "size(ids) = 2 AND ids[0] <> ids[1]"
    return (
        lineups.selectExpr("*", "stack(2, 1, ids_1, 2, ids_2) AS (team, ids)")
        .selectExpr("*", "posexplode(ids) AS (place, player_id)")
        .select(
            *("team", "player_id", "played_on", "tournament"),
            *named(match_id="id", position="place + 1", won="winner = team"),
            *named(
                pair_low=f"if({is_pair}, array_min(ids), NULL)",
                pair_high=f"if({is_pair}, array_max(ids), NULL)",
            ),
        )
    )


def _lookup_versions_by_day(warehouse: Warehouse, seats: DataFrame) -> DataFrame:
    """Look up `valid_from` of the version in effect at the start of the day, for each player and day in `seats`.

    Both sides are first aggregated to one row per player and day, which bounds the size of each window partition.
    """
    player_day = ("player_id", "played_on")
    lookup_keys = seats.select(*player_day).dropna().distinct()
    versions = get_dimension_table(warehouse, "player").read_keys(
        lookup_keys.select("player_id").distinct()
    )
    effective_date = (
        "CAST(valid_from + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND AS DATE)"
    )
    return (
        union_batches(
            lookup_keys,
            versions.select(
                "player_id", "valid_from", *named(played_on=effective_date)
            ),
        )
        .groupBy(*player_day)
        .agg(*named(valid_from="max(valid_from)"))
        .selectExpr(
            *player_day,
            "max(valid_from) OVER (PARTITION BY player_id ORDER BY played_on) AS valid_from",
        )
    )
