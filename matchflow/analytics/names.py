"""Record linkage between player names in stored matches and player ids in the player feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchflow.functions.columns import listed, named
from matchflow.functions.names import normalize_name
from matchflow.operators.checkpoints import checkpoint
from matchflow.operators.joins import lookup_join
from matchflow.operators.spelling import find_pairs_one_edit_apart
from matchflow.schemas import NAME_COLUMNS


def link_player_names(matches: DataFrame, player_docs: DataFrame) -> DataFrame:
    """Link each distinct name to the closest known players, at an edit `distance` of 0 or 1.

    Names are normalized before comparison. `candidates` counts the players at that distance, and `player_id`
    is set when there is exactly one.
    """
    match_names = matches.select(
        *named(name=f"explode(array({listed(NAME_COLUMNS)}))", player_id="bigint(NULL)")
    )
    all_names = (
        match_names.unionByName(player_docs.selectExpr("name", "id AS player_id"))
        .filter("name IS NOT NULL")
        .distinct()
    )
    all_names = checkpoint(all_names.withColumn("folded", normalize_name("name")))
    match_names = all_names.filter("player_id IS NULL").select("name", "folded")
    known_players = all_names.filter(
        "player_id IS NOT NULL AND folded <> ''"
    ).selectExpr("folded AS known", "player_id")

    known_names = known_players.select("known").distinct()
    unmatched_names = (
        match_names.filter("folded <> ''")
        .selectExpr("folded AS known")
        .distinct()
        .join(known_names, "known", "anti")
    )
    fuzzy_links = lookup_join(
        known_players,
        find_pairs_one_edit_apart(unmatched_names, known_names),
        ["known"],
    )
    links = (
        known_players.selectExpr("known AS folded", "0 AS distance", "player_id")
        .union(fuzzy_links.selectExpr("text", "1", "player_id"))
        .groupBy("folded", "distance")
        .agg(*named(candidates="count(DISTINCT player_id)", least_id="min(player_id)"))
    )
    return lookup_join(match_names, links, ["folded"], "left").select(
        "name",
        "distance",
        *named(
            candidates="coalesce(candidates, 0)",
            player_id="if(candidates = 1, least_id, NULL)",
        ),
    )
