"""Locations, schemas and partitioning of the tables under a warehouse root folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from matchflow import schemas
from matchflow.session import new_scratch_path
from matchflow.sources.changes import TrackedTable
from matchflow.sources.partitions import Partitioning
from matchflow.sources.tables import Table

_DECLARED_SCHEMAS = {
    "bronze/fact_match": schemas.BRONZE_MATCH,
    "bronze/fact_point": schemas.BRONZE_POINT,
    "bronze/players": "id BIGINT",
    "silver/fact_match": schemas.SILVER_MATCH,
    "silver/fact_point": schemas.SILVER_POINT,
    "gold/match_summary": schemas.MATCH_SUMMARY,
    "quality/missing_scores": schemas.MISSING_SCORE,
}

# Tables that grow with the data are range-partitioned on their merge key. Those that are also queried by time
# are partitioned by month as well. The silver match table is small and backfilled by day, so it is partitioned
# by month only and sorted by id.
_ID_COLUMNS = {
    "bronze/fact_match": "id",
    "bronze/fact_point": "match_id",
    "silver/fact_point": "match_id",
    "silver/player_history": "player_id",
    "star/dim_player": "player_id",
    "star/fact_appearance": "match_id",
    "live/scoreboard": "match_id",
    "live/point_log": "match_id",
    "live/match_point_alerts": "match_id",
    "live/poll_sessions": "match_id",
    "live/finished_matches": "id",
    "state/last_matches": "id",
    "state/last_scores": "id",
    "state/match_digests": "id",
    "state/score_digests": "id",
    "state/live_matches": "id",
    "state/summarised_matches": "id",
    "state/score_fetches": "id",
    "state/player_sightings": "player_id",
    "state/line_ups": "id",
}
_MONTH_COLUMNS = {
    "silver/fact_match": "played_at",
    "gold/current_summary": "played_at",
    "live/match_summary": "played_at",
    "live/finished_matches": "fetched_at",
    "live/load_rates": "hour_start",
    "state/live_matches": "played_at",
    "state/summarised_matches": "played_at",
    "state/score_fetches": "fetched_at",
    "state/matches_by_hour": "hour_start",
}
_SORTED_IDS = {"silver/fact_match": "id"}


@dataclass(frozen=True)
class Warehouse:
    """The tables, reports and streaming checkpoints of one deployment.

    A table keeps the `ids_per_partition` with which it was first written.
    """

    spark: SparkSession
    root: str
    ids_per_partition: int = 1 << 16

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str, schema: str | None = None) -> Table:
        """Return the table for a name of the form `layer/name`."""
        columns = (
            column_by_table.get(name)
            for column_by_table in (_ID_COLUMNS, _MONTH_COLUMNS, _SORTED_IDS)
        )
        partitioning = Partitioning(*columns, self.ids_per_partition)
        table_class = (
            TrackedTable
            if name.startswith("bronze/") and partitioning.id_column
            else Table
        )
        return table_class(
            self.spark,
            self.path(name),
            schema or _DECLARED_SCHEMAS.get(name),
            partitioning,
        )

    def quarantine(self, job: str) -> Table:
        """Return the table of a job's rejected records and their rejection reasons."""
        return self.table(f"quarantine/{job}", schemas.QUARANTINE)

    @property
    def bronze_matches(self) -> TrackedTable:
        return self.table("bronze/fact_match")

    @property
    def bronze_points(self) -> TrackedTable:
        return self.table("bronze/fact_point")

    @property
    def silver_matches(self) -> Table:
        return self.table("silver/fact_match")

    @property
    def silver_points(self) -> Table:
        return self.table("silver/fact_point")

    @property
    def match_summary(self) -> Table:
        return self.table("gold/match_summary")

    @property
    def players(self) -> Table:
        return self.table("bronze/players")

    @property
    def missing_scores(self) -> Table:
        return self.table("quality/missing_scores")

    @property
    def ingested_lines(self) -> Table:
        return self.table("quality/ingested_lines")
