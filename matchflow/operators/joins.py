"""Join a large, possibly skewed table to a lookup table with one row per key.

Adaptive query execution splits a skewed join only when both inputs come directly from a shuffle. Lookup
tables here are usually aggregates on the join key, which rules that out, so the strategy is chosen
explicitly: broadcast the lookup if its measured size is small, and otherwise salt the hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.types import AtomicType, StringType

from matchflow.functions.columns import named, quoted
from matchflow.operators.checkpoints import checkpoint_with_metrics

BROADCAST_LIMIT_SETTING = "spark.matchflow.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Hot keys are split into salt buckets this many times smaller than an average shuffle partition, so that
# a few buckets can hash to the same partition without causing a straggler.
_BUCKETS_PER_PARTITION = 4
_MIN_ROWS_PER_TASK = 25_000
_MIN_HOT_KEY_ROWS = 100
_MAX_RANGES = 32
# Every broadcast passes through the driver, so this many loop iterations share one broadcast limit.
_LOOP_STEPS = 256
_ROW_COUNT_AGGREGATES = {
    "total": "coalesce(sum(_rows), 0)",
    "most": "coalesce(max(_rows), 0)",
}


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum lookup size to broadcast, in bytes, or -1 if the session disables broadcasts."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def estimate_size_in_bytes(rows: DataFrame) -> str:
    """Return a SQL aggregate estimating in-memory size: 8 bytes per row and per field, plus variable-length data."""
    sizes = [f"{8 * (len(rows.columns) + 1)}L"]
    for column in rows.schema:
        if isinstance(column.dataType, StringType):
            sizes.append(f"coalesce(octet_length({quoted(column.name)}), 0)")
        elif not isinstance(column.dataType, AtomicType):
            sizes.append(
                f"coalesce(8L * octet_length(to_json({quoted(column.name)})), 0)"
            )
    return f"coalesce(sum({' + '.join(sizes)}), 0)"


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input whose size Spark would underestimate.

    Spark's estimate is based on file sizes and ignores compression and explodes.
    """
    return rows.hint("merge")


def find_hot_keys(
    keys_df: DataFrame, min_rows: int = _MIN_HOT_KEY_ROWS
) -> DataFrame | None:
    """Return the keys too large for one salt bucket, with the bucket count (`_slices`) each needs, or None.

    The total number of buckets is fixed, and fewer keys than that can exceed the bucket size. The result is
    therefore bounded by the session's shuffle partition count, regardless of data volume.
    """
    key_counts = keys_df.groupBy(*keys_df.columns).agg(*named(_rows="count(*)"))
    key_counts, metrics = checkpoint_with_metrics(key_counts, **_ROW_COUNT_AGGREGATES)
    return _filter_hot_keys(key_counts, metrics, min_rows)


def _filter_hot_keys(
    key_counts: DataFrame, metrics: Mapping[str, int], min_rows: int = _MIN_HOT_KEY_ROWS
) -> DataFrame | None:
    """Like `find_hot_keys`, but from precomputed `_rows` counts and their `_ROW_COUNT_AGGREGATES` metrics."""
    num_buckets = _BUCKETS_PER_PARTITION * _get_shuffle_partitions(
        key_counts.sparkSession
    )
    rows_per_bucket = max(metrics["total"] // num_buckets, min_rows)
    if metrics["most"] <= rows_per_bucket:
        return None
    hot_keys = key_counts.filter(f"_rows > {rows_per_bucket}")
    return hot_keys.select(
        "*", *named(_slices=f"int(ceil(_rows / {rows_per_bucket}))")
    ).drop("_rows")


@dataclass(frozen=True)
class LookupJoin:
    """A join strategy, chosen once so that a loop can reuse it for each new version of its lookup."""

    is_small: bool
    hot: DataFrame | None = None

    @classmethod
    def choose(cls, keys_df: DataFrame, lookup_bytes: int) -> LookupJoin:
        """Choose a strategy from the lookup's measured size. `keys_df` holds the large side's join key columns."""
        is_small = lookup_bytes <= get_broadcast_limit(keys_df.sparkSession)
        return cls(is_small, None if is_small else find_hot_keys(keys_df))

    @classmethod
    def for_loop(cls, keys_df: DataFrame, lookup_bytes: int) -> LookupJoin:
        """Choose a strategy for a lookup that changes every iteration and would be rebroadcast each time."""
        return cls.choose(keys_df, lookup_bytes * _LOOP_STEPS)

    def __call__(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        return self._join(self._salted(rows, keys), lookup, keys, how)

    @contextmanager
    def pinned(
        self, edges: DataFrame, key: str, group_by: str
    ) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a function that inner-joins the checkpointed `edges` to a lookup without reshuffling the edges.

        The edges are partitioned once and cached; partitions on a lost executor are rebuilt from the checkpoint.
        If the lookup is small, so is every node's neighbourhood, and the edges are instead partitioned by
        their other endpoint, `group_by`, for the downstream aggregation.
        """
        partition_columns = [group_by] if self.is_small else self._join_columns([key])
        num_partitions = min(
            _get_shuffle_partitions(edges.sparkSession),
            edges.count() // _MIN_ROWS_PER_TASK + 1,
        )
        partitioned = (
            self._salted(edges, [key])
            .repartition(num_partitions, *partition_columns)
            .sortWithinPartitions(*partition_columns)
        )
        # Spark only uses a cache's partitioning once the cache is materialised.
        partitioned.persist().count()
        try:
            yield lambda lookup: self._join(partitioned, lookup, [key], "inner")
        finally:
            partitioned.unpersist()

    def _join_columns(self, keys: Sequence[str]) -> list[str]:
        return list(keys) if self.hot is None else [*keys, "_salt"]

    def _with_salt(self, rows: DataFrame, keys: Sequence[str], salt: str) -> DataFrame:
        if self.hot is None:
            return rows
        with_bucket_counts = rows.join(
            broadcast(self.hot.toDF(*keys, "_slices")), list(keys), "left"
        )
        return with_bucket_counts.select("*", *named(_salt=salt)).drop("_slices")

    def _salted(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        # Hashing the partition ID spreads duplicate rows and, unlike a random salt, is stable across task retries.
        row_hash = "hash(spark_partition_id(), *)"
        has_null_key = " OR ".join(f"{quoted(key)} IS NULL" for key in keys)
        salt = f"CASE WHEN {has_null_key} THEN {row_hash} WHEN _slices > 1 THEN pmod({row_hash}, _slices) ELSE 0 END"
        return self._with_salt(rows, keys, salt)

    def _join(
        self, salted: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        if self.is_small:
            return salted.join(broadcast(lookup), list(keys), how)
        replicated_lookup = self._with_salt(
            lookup, keys, "explode(sequence(0, coalesce(_slices, 1) - 1))"
        )
        return salted.join(
            disable_broadcast(replicated_lookup), self._join_columns(keys), how
        ).drop("_salt")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed `rows` to a `lookup` with few rows per key, using an inner, left, semi or anti join.

    The lookup is materialised eagerly to measure its size. The join keys come first in the result.
    """
    lookup, metrics = checkpoint_with_metrics(
        lookup, size=estimate_size_in_bytes(lookup)
    )
    return LookupJoin.choose(rows.select(*keys), metrics["size"])(
        rows, lookup, keys, how
    )


def join_counted_aggregate(
    rows: DataFrame, aggregate: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `lookup_join`, but reuse the aggregate's per-key `_rows` counts to avoid an extra scan for hot keys."""
    lookup_size = estimate_size_in_bytes(aggregate.drop("_rows"))
    aggregate, metrics = checkpoint_with_metrics(
        aggregate, size=lookup_size, **_ROW_COUNT_AGGREGATES
    )
    is_small = metrics["size"] <= get_broadcast_limit(rows.sparkSession)
    hot_keys = (
        None
        if is_small
        else _filter_hot_keys(aggregate.select(*keys, "_rows"), metrics)
    )
    return LookupJoin(is_small, hot_keys)(rows, aggregate.drop("_rows"), keys, how)


class KeyFilter:
    """A table of distinct keys, materialised and measured once, used to filter rows with semi and anti joins."""

    def __init__(self, keys: DataFrame) -> None:
        self.columns = keys.columns
        self._ranged = {
            key.name: key.dataType
            for key in keys.schema
            if not isinstance(key.dataType, StringType)
        }
        bounds = {
            f"{agg}_{name}": f"string({agg}({quoted(name)}))"
            for name in self._ranged
            for agg in ("min", "max")
        }
        self.keys, self._figures = checkpoint_with_metrics(
            keys, size=estimate_size_in_bytes(keys), **bounds
        )
        self.is_small = self._figures["size"] <= get_broadcast_limit(keys.sparkSession)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match a key. Min/max bounds of non-string keys are pushed down for Parquet data skipping."""
        for name, key_type in self._ranged.items():
            lower_bound, upper_bound = (
                lit(self._figures[f"{agg}_{name}"]).cast(key_type)
                for agg in ("min", "max")
            )
            rows = rows.filter(col(name).between(lower_bound, upper_bound))
        return self.join(rows, self.columns, "semi").select(*map(quoted, rows.columns))

    def discard(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match none of the keys."""
        return self.join(rows, self.columns, "anti").select(*map(quoted, rows.columns))

    def join(self, rows: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Join `rows` to the keys using the same strategy as `lookup_join`."""
        return LookupJoin.choose(rows.select(*on), self._figures["size"])(
            rows, self.keys, on, how
        )

    def spans(self, column: str) -> Column:
        """Return a predicate on an integer column, made of a few ranges that together cover all its keys.

        It is pushed down so Parquet can skip files, row groups and pages outside the ranges. Ranges are split at the
        widest gaps, so one outlier does not defeat pruning. Keys too numerous to sort in one task get a single range.
        """
        if self._figures[f"min_{column}"] is None:
            return lit(False)
        key, gaps = quoted(column), []
        if self.is_small:
            adjacent_keys = self.keys.coalesce(1).select(
                *named(low=f"lag({key}) OVER (ORDER BY {key})", high=key)
            )
            gaps = (
                adjacent_keys.filter("low < high")
                .orderBy(expr("double(low) - double(high)"))
                .take(_MAX_RANGES - 1)
            )
        lower_bounds = [
            self._figures[f"min_{column}"],
            *sorted(gap.high for gap in gaps),
        ]
        upper_bounds = [
            *sorted(gap.low for gap in gaps),
            self._figures[f"max_{column}"],
        ]
        return expr(
            " OR ".join(
                f"({key} >= {low} AND {key} <= {high})"
                for low, high in zip(lower_bounds, upper_bounds)
            )
        )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
