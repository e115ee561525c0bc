"""Jobs that build the summary tables, the dashboard table and the CSV report."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from matchflow.analytics.matches import match_facts
from matchflow.functions.columns import named
from matchflow.functions.times import duration_minutes
from matchflow.layers.summary import SUMMARY_KEY, daily_summary
from matchflow.settings import RunSettings
from matchflow.sources.merging import keep_latest_and_summary
from matchflow.sources.reports import write_report
from matchflow.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

ALL_MATCHES_SQL = "SELECT category, played_at, duration FROM {matches}"


def summarise(
    warehouse: Warehouse,
    matches: DataFrame,
    settings: RunSettings,
    sql: str = ALL_MATCHES_SQL,
) -> None:
    """Overwrite the summary table by aggregating the rows `sql` selects from `{matches}`. Skip if there are none."""
    selected = warehouse.spark.sql(sql, matches=matches)
    if selected.isEmpty():
        logger.warning("No match to summarise; the summary is left as it is")
    else:
        warehouse.match_summary.replace(daily_summary(selected, settings.run_day))


def export_summary(warehouse: Warehouse, summary: DataFrame) -> str:
    """Replace the warehouse's CSV report with the summary rows. Returns the report's folder."""
    output_dir = warehouse.path("reports/match_summary")
    write_report(summary.sortWithinPartitions(*SUMMARY_KEY), output_dir)
    return output_dir


def refresh_current_summary(warehouse: Warehouse, matches: DataFrame) -> DataFrame:
    """Incrementally merge bronze match rows into a daily summary, counting only the latest row per match.

    Only the groups that a new or corrected match enters or leaves are recomputed. Returns the summary.
    """
    summary = warehouse.table("gold/current_summary")
    keep_latest_and_summary(
        warehouse.table("state/summarised_matches"),
        summary,
        matches.select(
            "id", "created_at", *SUMMARY_KEY, *named(minutes=duration_minutes())
        ),
        key="id",
        order=["created_at"],
        group_by=SUMMARY_KEY,
        aggregates={"match_count": "count(*)", "avg_duration_minutes": "avg(minutes)"},
    )
    return summary.read()


def build_match_facts(
    warehouse: Warehouse, matches: DataFrame, points: DataFrame
) -> DataFrame:
    """Overwrite the dashboard table with one denormalised row per match and return it."""
    table = warehouse.table("gold/match_facts")
    table.replace(match_facts(matches, points))
    return table.read()
