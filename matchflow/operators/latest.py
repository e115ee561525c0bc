"""Deduplicate records, keeping the latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchflow.functions.columns import listed, named, quoted


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the latest record for each key according to `order_by`, plus any `aggregates` over the key's rows.

    Implemented as an aggregation, so each task reduces a hot key to one row before the shuffle. Ties are
    broken by the remaining columns, which keeps the result deterministic across retries. Select only
    the columns you need first, because the whole row is shuffled.
    """
    struct_columns = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    grouped = df.groupBy(*keys).agg(
        *named(_latest=f"max(struct({listed(struct_columns)}))", **aggregates)
    )
    output_columns = [
        quoted(name) if name in keys else f"_latest.{quoted(name)}"
        for name in df.columns
    ]
    return grouped.selectExpr(*output_columns, *aggregates)


def compare_versions(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest incoming record per key, with its `stored` row as a struct (or null) and an `is_newer` flag."""
    stored_version = ", ".join(f"stored.{quoted(name)}" for name in order_by)
    return (
        get_latest_records(incoming, keys, order_by)
        .join(stored.select(*keys, *named(stored="struct(*)")), list(keys), "left")
        .select(
            "*",
            *named(
                is_newer=f"stored IS NULL OR struct({listed(order_by)}) > struct({stored_version})"
            ),
        )
    )
