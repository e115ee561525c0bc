"""Builders for small test input tables. All names, scores and payloads are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchflow.schemas import NAME_COLUMNS
from matchflow.sources.datasets import DATASET_SCHEMAS

LOADED_AT = datetime(2024, 3, 1)
POINT_LABELS = ["0", "15", "30", "40", "A"]


def make_arrow_table(ddl: str, rows: Iterable[dict | tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from rows. `schema` is a DDL string or an input table name; missing fields are null."""
    ddl = DATASET_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def write_tables(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to `output_dir` as Parquet. Omitted tables are written empty."""
    for name, ddl in DATASET_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def match_row(match_id: int, names: Iterable[str | None] = "ABCD", **fields) -> dict:
    defaults = {
        "played_at": "2024-02-29",
        "category": "men",
        "winner": "team_1",
        "created_at": LOADED_AT,
    }
    return {"id": match_id, **dict(zip(NAME_COLUMNS, names)), **defaults, **fields}


def make_point_row(
    match_id,
    set_number,
    game_number,
    point_number,
    game_score,
    point_score,
    created_at=LOADED_AT,
) -> dict:
    return {
        "match_id": match_id,
        "set_number": set_number,
        "game_number": game_number,
        "point_number": point_number,
        "game_score_start": game_score,
        "point_score_start": point_score,
        "created_at": created_at,
    }


def make_single_game_sets(*points: str | None, games: str = "0 - 0") -> list[dict]:
    """Build the `sets` field of a score document containing a single game."""
    return [
        {
            "set_number": 1,
            "games": [{"game_number": 1, "game_score": games, "points": list(points)}],
        }
    ]


def make_file_rows(*bodies, first_id: int = 1) -> list[dict]:
    """Build landed file rows. Lists get a JSON `data` envelope, dicts are serialized as is, and strings pass through."""
    rows = []
    for file_id, body in enumerate(bodies, first_id):
        body = {"data": body} if isinstance(body, list) else body
        text = json.dumps(body) if isinstance(body, dict) else body
        rows.append({"file_id": file_id, "landed_at": LOADED_AT, "body": text})
    return rows


def make_match_files_df(spark: SparkSession, *bodies, first_id: int = 1) -> DataFrame:
    return make_df(spark, "match_files", make_file_rows(*bodies, first_id=first_id))


def simulate_match(
    match_id: int,
    rng: random.Random,
    point_win_probability=lambda set_number: 0.5,
    sets_to_win: int = 2,
) -> tuple[list[dict], dict]:
    """Simulate a match with no data errors. Return its point rows, each with a `winner`, and the match result."""
    rows, set_scores, sets = [], [], [0, 0]
    while max(sets) < sets_to_win:
        games = [0, 0]
        while max(games) < 7 and (max(games) < 6 or abs(games[0] - games[1]) < 2):
            is_tiebreak, points = games == [6, 6], [0, 0]
            while (
                max(points) < (7 if is_tiebreak else 4)
                or abs(points[0] - points[1]) < 2
            ):
                deuce_offset = max(min(points) - 3, 0)
                score = (
                    "{}-{}".format(*points)
                    if is_tiebreak
                    else ":".join(
                        POINT_LABELS[count - deuce_offset] for count in points
                    )
                )
                winner_index = int(rng.random() >= point_win_probability(sum(sets) + 1))
                point_key = (sum(sets) + 1, sum(games) + 1, sum(points) + 1)
                rows.append(
                    {
                        **make_point_row(
                            match_id, *point_key, "{} - {}".format(*games), score
                        ),
                        "winner": winner_index + 1,
                    }
                )
                points[winner_index] += 1
            games[winner_index] += 1
        sets[winner_index] += 1
        set_scores.append("{}-{}".format(*games))
    return rows, {"score": " ".join(set_scores), "winner": f"team_{winner_index + 1}"}
