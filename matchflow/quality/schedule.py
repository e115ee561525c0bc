"""Data quality checks on start times, durations and the order of play."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchflow.analytics.matches import get_matches_with_duration
from matchflow.functions.columns import named
from matchflow.functions.times import duration_minutes, match_day, parse_minute_of_day
from matchflow.layers.bronze import get_latest_documents
from matchflow.operators.checkpoints import checkpoint
from matchflow.operators.graphs import find_roots
from matchflow.operators.intervals import find_overlapping_pairs
from matchflow.operators.joins import lookup_join

MATCH_PATH = "/v1/matches/"
_MINUTES_PER_DAY = 24 * 60


def court_overlaps(match_docs: DataFrame) -> DataFrame:
    """Return pairs of matches that overlap on the same tournament court, with the overlap in minutes."""
    intervals_df = get_latest_documents(
        match_docs,
        "connections.tournament",
        "court",
        f"bigint(unix_date({match_day()})) * {_MINUTES_PER_DAY} + {parse_minute_of_day('started_time')} AS start",
        f"{duration_minutes()} AS length",
    )
    pairs_df = find_overlapping_pairs(
        intervals_df.dropna().filter("length > 0"), ["tournament", "court"]
    )
    return pairs_df.withColumnRenamed("overlap", "overlap_minutes")


def court_chains(match_docs: DataFrame) -> DataFrame:
    """Return each match with the first match in its court's order of play (`root_id`) and its `depth`.

    Both are null for matches in or downstream of a cycle.
    """
    prev_id_expr = (
        f"try_cast(substring(connections.prev, {len(MATCH_PATH) + 1}) AS BIGINT)"
    )
    parent_expr = f"if(connections.prev = concat('{MATCH_PATH}', {prev_id_expr}), {prev_id_expr}, NULL) AS parent"
    edges_df = get_latest_documents(match_docs, parent_expr).withColumnRenamed(
        "id", "node"
    )
    return find_roots(edges_df).selectExpr(
        "node AS id", "root AS root_id", "int(depth) AS depth"
    )


def find_duration_outliers(
    matches: DataFrame, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return matches whose duration is more than `iqr_multiplier` IQRs outside their category's exact quartiles.

    Quartiles are computed from counts per distinct duration, so no task processes every match in a category.
    """
    durations_df = checkpoint(
        get_matches_with_duration(matches, "category").filter("category IS NOT NULL")
    )
    quartiles_df = (
        durations_df.groupBy("category", "duration_minutes")
        .agg(*named(matches="count(*)"))
        .select(
            "*",
            *named(
                up_to_here="sum(matches) OVER (PARTITION BY category ORDER BY duration_minutes)",
                total="sum(matches) OVER (PARTITION BY category)",
            ),
        )
        .groupBy("category")
        .agg(
            *named(
                **{
                    f"q{k}": f"min(duration_minutes) FILTER (WHERE 4 * up_to_here >= {k} * total)"
                    for k in (1, 3)
                }
            )
        )
    )
    direction_expr = f"""CASE WHEN duration_minutes < q1 - {iqr_multiplier}D * (q3 - q1) THEN 'short'
                         WHEN duration_minutes > q3 + {iqr_multiplier}D * (q3 - q1) THEN 'long' END"""
    return (
        lookup_join(durations_df, quartiles_df, ["category"])
        .select(
            "id",
            "category",
            "duration_minutes",
            "q1",
            "q3",
            *named(direction=direction_expr),
        )
        .filter("direction IS NOT NULL")
    )
