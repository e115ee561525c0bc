"""Resumable load of a document archive in yearly batches. Safe to interrupt at any point."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from matchflow.functions.columns import timestamp_literal
from matchflow.layers.bronze import flatten_matches, get_latest_scores, unnest_points
from matchflow.sources.tables import Table
from matchflow.sources.warehouse import Warehouse


@dataclass(frozen=True)
class BatchWrite:
    """An append of one batch to one table. The rows and the batch's progress marker are committed atomically."""

    table: Table
    batch: str
    rows: DataFrame

    def is_done(self) -> bool:
        return self.batch in self.table.version().progress

    def run(self) -> None:
        self.table.append(self.rows, {self.batch: "loaded"})


def plan_yearly_writes(
    warehouse: Warehouse, match_docs: DataFrame, score_docs: DataFrame
) -> Iterator[BatchWrite]:
    """Yield the writes in execution order: points and then matches for each fetch year.

    A match's points come from its latest score document in the same year. `created_at` is set to the
    document's fetch time, so the output does not depend on when or how often the job runs.
    """
    years = match_docs.selectExpr("year(fetched_at) AS year").distinct().collect()
    for year in sorted(row.year for row in years):
        # A range predicate on the raw column is pushed down to the Parquet scan; a filter on year() is not.
        year_start = timestamp_literal(datetime(year, 1, 1))
        year_filter = f"fetched_at >= {year_start} AND fetched_at < {year_start} + INTERVAL 1 YEAR"
        matches = match_docs.filter(year_filter)
        scores = get_latest_scores(
            matches, score_docs.filter(year_filter), ["doc_seq"], "fetched_at"
        )
        batch_id = f"fetched_in_{year}"
        yield BatchWrite(
            warehouse.bronze_points,
            batch_id,
            unnest_points(scores, created_at="fetched_at"),
        )
        yield BatchWrite(
            warehouse.bronze_matches,
            batch_id,
            flatten_matches(matches, created_at="fetched_at"),
        )


def load_by_year(
    warehouse: Warehouse, match_docs: DataFrame, score_docs: DataFrame
) -> None:
    """Append each year that has not been loaded yet. Loaded years are never reprocessed, so pass complete years."""
    for write in plan_yearly_writes(warehouse, match_docs, score_docs):
        if not write.is_done():
            write.run()
