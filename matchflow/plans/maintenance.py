"""Table maintenance: small-file compaction, point deduplication and sorting points into playing order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchflow.functions.columns import named
from matchflow.operators.checkpoints import checkpoint
from matchflow.operators.joins import lookup_join
from matchflow.operators.latest import get_latest_records
from matchflow.operators.sequences import assign_row_numbers, sort_with_markers
from matchflow.schemas import POINT_KEY
from matchflow.session import small_tasks
from matchflow.sources.tables import Table
from matchflow.sources.warehouse import Warehouse


def repack(table: Table) -> None:
    """Compact small files from appends and streams into evenly sized ones, preserving rows and progress markers."""
    table.rearrange(lambda df: df.hint("rebalance"))


def compact_points(warehouse: Warehouse) -> DataFrame:
    """Deduplicate bronze points, keeping the latest row per key. Return the duplicated keys with their `copies` count.

    Matches without duplicates are left untouched and are not marked as changed.
    """
    table = warehouse.bronze_points
    with small_tasks(warehouse.spark):
        duplicates = checkpoint(
            table.read()
            .groupBy(*POINT_KEY)
            .agg(*named(copies="count(*)"))
            .filter("copies > 1")
        )
        if not duplicates.isEmpty():
            affected_ids = duplicates.select("match_id").distinct()
            table.replace_keys(
                affected_ids,
                get_latest_records(
                    table.read_keys(affected_ids), POINT_KEY, ["created_at"]
                ),
            )
    return duplicates


def write_sorted_points(warehouse: Warehouse, points: DataFrame) -> DataFrame:
    """Write the points sorted by point key and load time, and return them with row numbers.

    `seq` is the global row number and `match_seq` the row number within a match. Both are derived from
    the sorted files, so no single task has to process the whole table or its largest match.
    """
    table = warehouse.table("gold/ordered_points")
    table.replace(sort_with_markers(points, [*POINT_KEY, "created_at"]))
    numbered, _ = assign_row_numbers(table.read(), "seq")
    match_offsets = numbered.groupBy("match_id").agg(*named(first_seq="min(seq)"))
    return lookup_join(numbered, match_offsets, ["match_id"]).select(
        "seq", *named(match_seq="seq - first_seq + 1"), *points.columns
    )
