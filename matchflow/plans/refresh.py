"""End-to-end full refresh of the pipeline."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from matchflow.plans.ingest import ingest
from matchflow.plans.refine import refine
from matchflow.plans.summarise import export_summary, summarise
from matchflow.settings import RunSettings
from matchflow.sources.warehouse import Warehouse


def refresh_all(
    warehouse: Warehouse,
    match_files: DataFrame,
    score_files: DataFrame,
    settings: RunSettings,
) -> None:
    """Rebuild bronze, silver, the summary and the report from landed files.

    A failed stage aborts the downstream stages. Every stage overwrites its output, so reruns are safe.
    Silver is rebuilt whenever bronze is overwritten, even if the feed contains no points.
    """
    settings = replace(settings, append=False)
    loaded_count = ingest(warehouse, match_files, score_files, settings)
    matches = warehouse.bronze_matches.read()
    points = warehouse.bronze_points.read()
    refine(warehouse, matches, points, settings, even_if_empty=loaded_count > 0)
    summarise(warehouse, matches, settings)
    export_summary(warehouse, warehouse.match_summary.read())
