"""Audit an externally built silver points table against the bronze rows it should be derived from."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, IntegerType

from matchflow.functions.columns import named, quoted, sum_columns
from matchflow.layers.bronze import union_batches
from matchflow.layers.silver import refine_points
from matchflow.operators.joins import find_hot_keys
from matchflow.schemas import POINT_KEY
from matchflow.session import run_concurrently, small_tasks
from matchflow.settings import RunSettings
from matchflow.sources.files import staging_area
from matchflow.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

FINDINGS_TABLE = "quality/silver_audit"
DIFFERENCES_TABLE = "quality/silver_differences"

_ROW_COUNT_AGGREGATES = {
    "agreeing_rows": "sum(least(inherited_copies, expected_copies))",
    "missing_rows": "sum(greatest(expected_copies - inherited_copies, 0))",
    "doubled_rows": "sum(if(expected_copies > 0, greatest(inherited_copies - expected_copies, 0), 0))",
    "wrong_rows": "sum(if(expected_copies = 0, inherited_copies, 0))",
}


def count_row_occurrences(actual_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Count each distinct row in both tables as `inherited_copies` and `expected_copies`, ignoring `created_at`.

    Uses an aggregation instead of a join, so the comparison is null-safe and heavily reloaded matches (hot keys) are
    pre-aggregated before the shuffle. Other matches are repartitioned by `match_id`, with integer and boolean columns
    packed into one short string. Adjacent rows then differ by only a few bytes, so the shuffle compresses well.
    """
    compare_cols = [name for name in expected_df.columns if name != "created_at"]
    combined_df = actual_df.select(*compare_cols, *named(is_inherited="true"))
    combined_df = combined_df.union(
        expected_df.select(*compare_cols, *named(is_inherited="false"))
    )
    count_aggs = named(
        inherited_copies="count_if(is_inherited)",
        expected_copies="count_if(NOT is_inherited)",
    )
    packed_fields = [
        field
        for field in combined_df.schema[:-1]
        if isinstance(field.dataType, (BooleanType, IntegerType))
    ]
    pack_sql = ", ".join(
        f"ifnull(string(int({quoted(field.name)})), '')" for field in packed_fields
    )
    unpack_exprs = {
        field.name: f"CAST(int(nullif(_numbers[{index}], '')) AS {field.dataType.simpleString()})"
        for index, field in enumerate(packed_fields)
    }
    other_cols = [name for name in compare_cols if name not in unpack_exprs]
    packed_df = combined_df.select(
        *other_cols, "is_inherited", *named(_packed=f"concat_ws(',', {pack_sql})")
    )

    hot_keys_df = find_hot_keys(combined_df.select("match_id").dropna())
    hot_match_ids = (
        [] if hot_keys_df is None else [row.match_id for row in hot_keys_df.collect()]
    )
    is_hot_key = col("match_id").isNull() | col("match_id").isin(hot_match_ids)
    split_dfs = packed_df.filter(is_hot_key), packed_df.filter(~is_hot_key).repartition(
        "match_id"
    )
    return (
        union_batches(
            *(df.groupBy(*other_cols, "_packed").agg(*count_aggs) for df in split_dfs)
        )
        .select("*", *named(_numbers="split(_packed, ',')"))
        .select("*", *named(**unpack_exprs))
        .select(*compare_cols, "inherited_copies", "expected_copies")
    )


def summarise_diffs_by_match(row_counts_df: DataFrame) -> DataFrame:
    """Aggregate `count_row_occurrences` output into matching, missing, duplicate and unexpected rows per `match_id`.

    `false_match_points` counts the audited table's match points at positions where none is expected. Only match
    points are grouped by position for this; all other rows are pre-aggregated to one per match before the shuffle.
    """
    expects_match_point = "bool_or(is_match_point IS TRUE AND expected_copies > 0)"
    aggs = _ROW_COUNT_AGGREGATES | {
        "false_match_points": f"if({expects_match_point}, 0, sum(if(is_match_point, inherited_copies, 0)))"
    }
    position_cols = named(
        **{name: f"if(is_match_point, {name}, NULL)" for name in POINT_KEY[1:]}
    )
    return (
        row_counts_df.groupBy("match_id", *position_cols)
        .agg(*named(**aggs))
        .groupBy("match_id")
        .agg(*sum_columns(*aggs))
    )


def audit_silver_points(
    output: Warehouse, silver_df: DataFrame, bronze_df: DataFrame, settings: RunSettings
) -> DataFrame:
    """Compare silver points with those recomputed from bronze, without modifying either table.

    Writes the rows whose counts differ and the `summarise_diffs_by_match` result to `output`. Logs the totals and
    returns the per-match summary.
    """
    findings_table = output.table(FINDINGS_TABLE)
    differences_table = output.table(DIFFERENCES_TABLE)
    with staging_area(output.spark) as stage, small_tasks(output.spark):
        row_counts_df = stage(
            count_row_occurrences(silver_df, stage(refine_points(bronze_df, settings)))
        )
        run_concurrently(
            output.spark,
            lambda: differences_table.replace(
                row_counts_df.filter("inherited_copies <> expected_copies")
            ),
            lambda: findings_table.replace(summarise_diffs_by_match(row_counts_df)),
        )
    findings_df = findings_table.read()
    logger.info(
        "Audited %s",
        findings_df.agg(
            *named(matches="count(*)"), *sum_columns(*findings_df.columns[1:])
        )
        .first()
        .asDict(),
    )
    return findings_df
