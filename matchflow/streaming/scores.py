"""Live tables updated from incoming score snapshots, each of which contains a match's full score history so far."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchflow.functions.columns import named
from matchflow.functions.scores import point_count
from matchflow.layers.bronze import unnest_points
from matchflow.layers.scoring import compute_set_results, parse_scores, wins_match
from matchflow.schemas import FETCH_ORDER, POINT_KEY
from matchflow.settings import BEST_OF_THREE
from matchflow.sources.files import spread
from matchflow.sources.merging import append_unseen, keep_latest
from matchflow.sources.tables import Table
from matchflow.sources.warehouse import Warehouse


def get_scoreboard_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "live/scoreboard",
        """match_id BIGINT, doc_seq BIGINT, fetched_at TIMESTAMP_NTZ, entries BIGINT,
           set_number INT, game_number INT, game_score STRING, point_score STRING""",
    )


def point_log(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "live/point_log",
        """match_id BIGINT, set_number INT, game_number INT, game_score_start STRING,
           point_number INT, point_score_start STRING""",
    )


def get_alerts_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "live/match_point_alerts",
        "match_id BIGINT, set_number INT, game_number INT, point_number INT, team INT",
    )


def update_scoreboard(
    warehouse: Warehouse, score_docs: DataFrame, batch_id: int
) -> None:
    """Upsert the last entry of each match's latest non-empty snapshot. Late-arriving older snapshots are ignored."""
    has_points = "game -> array_size(game.points) > 0"
    last_set = f"try_element_at(filter(sets, one_set -> exists(one_set.games, {has_points})), -1)"
    scoreboard_df = (
        score_docs.select("*", *named(last_set=last_set))
        .select(
            "*",
            *named(
                last_game=f"try_element_at(filter(last_set.games, {has_points}), -1)"
            ),
        )
        .select(
            *named(match_id="id"),
            *("doc_seq", "fetched_at"),
            *named(entries=point_count("sets")),
            *("last_set.set_number", "last_game.game_number", "last_game.game_score"),
            *named(point_score="try_element_at(last_game.points, -1)"),
        )
    )
    keep_latest(
        get_scoreboard_table(warehouse),
        scoreboard_df.filter("entries > 0"),
        "match_id",
        FETCH_ORDER,
    )


def log_new_points(warehouse: Warehouse, score_docs: DataFrame, batch_id: int) -> None:
    """Append point entries, deduplicated across snapshots. A corrected score counts as a new entry."""
    append_unseen(
        point_log(warehouse), unnest_points(spread(score_docs, "doc_seq")), "match_id"
    )


def raise_alerts(
    warehouse: Warehouse,
    score_docs: DataFrame,
    batch_id: int,
    sets_to_win: int = BEST_OF_THREE,
) -> None:
    """Append one alert per match point. Snapshots are evaluated independently, and alerts are never retracted."""
    documents = spread(score_docs, "doc_seq")
    entries = unnest_points(
        documents,
        doc_seq="doc_seq",
        set_index="set_index",
        game_index="game_index",
        game_length="size(game.points)",
    )
    # Only a game's last entry can decide a set, and a set point requires a team to have won at least five games.
    is_candidate = r"point_number = game_length OR game_score_start RLIKE r'[5-9]|\d\d'"
    set_results = compute_set_results(
        parse_scores(
            entries.dropna(subset=["set_number", "game_number"]).filter(is_candidate)
        ),
        match_key=["match_id", "doc_seq"],
        tie_break=["set_index", "game_index"],
        set_points="collect_list(if(is_set_point, struct(game_number, point_number, leader, is_set_point), NULL))",
    )
    match_points = set_results.selectExpr("*", "inline(set_points)").filter(
        wins_match(sets_to_win)
    )
    append_unseen(
        get_alerts_table(warehouse),
        match_points.select(*POINT_KEY, *named(team="leader")),
        "match_id",
    )
