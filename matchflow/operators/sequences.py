"""Skew-resistant row numbering, rolling aggregates and cumulative aggregates.

A standard window sends all rows of a key to one task. These operators range-partition and sort the table
instead, which splits hot keys across partitions, and derive row numbers from the partition sizes. Windows
then run over small blocks of consecutive rows, and blocks exchange only the state needed at their boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame

from matchflow.functions.columns import listed, named
from matchflow.operators.checkpoints import checkpoint

# monotonically_increasing_id() stores the row offset in this many low bits and the partition ID above them.
_ROW_BITS = 33
_MIN_BLOCK_ROWS = 64
_COMBINE = {"sum": "coalesce({0} + {1}, {0}, {1})", "max": "greatest({0}, {1})"}


def sort_with_markers(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort the rows and encode each row's partition ID and offset in `sort_mark`.

    Every action resamples the range boundaries, so materialise the result before using the markers.
    """
    # Use the input partition ID as the last sort key so that many identical rows can also be split across partitions.
    sorted_df = df.select("*", *named(_task="spark_partition_id()")).orderBy(
        *order_by, "_task"
    )
    return sorted_df.select(
        *df.columns, *named(sort_mark="monotonically_increasing_id()")
    )


def assign_row_numbers(marked_df: DataFrame, output_col: str) -> tuple[DataFrame, int]:
    """Replace materialised sort markers with 1-based row numbers. Return the DataFrame and its row count."""
    partition_sql = f"int(shiftright(sort_mark, {_ROW_BITS}))"
    sizes = dict(marked_df.groupBy(*named(partition=partition_sql)).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=1,
        )
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_sql}]"
    )
    numbered = marked_df.select(
        "*",
        *named(**{output_col: f"{offset_sql} + (sort_mark & {(1 << _ROW_BITS) - 1})"}),
    )
    return numbered.drop("sort_mark"), offsets[-1] - 1


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key and split into blocks for window aggregation. Keys must not be null.

    Example:
        Timeline.of(results, ["player"], ["day", "id"]).look_back(10, form="avg(won)").rows()
    """

    blocks: DataFrame
    keys: tuple[str, ...]
    block_rows: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Timeline:
        """Eagerly sort and number the rows, splitting n rows into about sqrt(n) blocks of sqrt(n) rows."""
        numbered, row_count = assign_row_numbers(
            checkpoint(sort_with_markers(df, [*keys, *order_by])), "_number"
        )
        block_rows = max(_MIN_BLOCK_ROWS, math.isqrt(row_count))
        return cls(
            numbered.select("*", *named(_block=f"_number DIV {block_rows}")),
            tuple(keys),
            block_rows,
        )

    def look_back(self, window_size: int, **aggregates: str) -> Timeline:
        """Add rolling aggregates over up to `window_size` preceding rows of the same key; use `last(x)` for a lag.

        The last `window_size` rows of each block are replicated into the next block and dropped after aggregation.
        """
        if not 1 <= window_size <= _MIN_BLOCK_ROWS:
            raise ValueError(
                f"A look-back reaches from 1 to {_MIN_BLOCK_ROWS} rows, not {window_size}"
            )
        is_overlap = f"_number % {self.block_rows} >= {self.block_rows - window_size}"
        source_block = f"_number DIV {self.block_rows}"
        overlapping = self.blocks.drop("_block").select(
            "*",
            *named(
                _block=f"explode(sequence({source_block}, {source_block} + int({is_overlap})))"
            ),
        )
        window = self._block_window(f"{window_size} PRECEDING AND 1 PRECEDING")
        windowed = overlapping.select(
            "*", *named(**{name: f"{sql} {window}" for name, sql in aggregates.items()})
        )
        return replace(self, blocks=windowed.filter(f"_block = {source_block}"))

    def running(self, **aggregates: tuple[str, str]) -> Timeline:
        """Add cumulative `("sum", sql)` or `("max", sql)` aggregates per key, including the current row."""
        keys = list(self.keys)
        prior_blocks = f"OVER (PARTITION BY {listed(keys)} ORDER BY _block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        running_window = self._block_window("UNBOUNDED PRECEDING AND CURRENT ROW")
        block_aggs = {}
        carry_aggs = {}
        running_aggs = {}
        combined_exprs = {}
        for name, (function, expr) in aggregates.items():
            block_aggs[name] = f"{function}({expr})"
            carry_aggs[f"_carried_{name}"] = f"{function}({name}) {prior_blocks}"
            running_aggs[name] = f"{function}({expr}) {running_window}"
            combined_exprs[name] = _COMBINE[function].format(name, f"_carried_{name}")

        # At most one key spans each block boundary, so this has at most one row per block.
        carry_over = (
            self.blocks.groupBy(*keys, "_block")
            .agg(*named(**block_aggs))
            .select(
                *keys,
                "_block",
                *named(**carry_aggs, _blocks_before=f"count(*) {prior_blocks}"),
            )
            .filter("_blocks_before > 0")
        )
        joined = self.blocks.select("*", *named(**running_aggs)).join(
            carry_over, [*keys, "_block"], "left"
        )
        return replace(
            self, blocks=joined.select(*self.blocks.columns, *named(**combined_exprs))
        )

    def rows(self) -> DataFrame:
        return self.blocks.drop("_number", "_block")

    def _block_window(self, frame: str) -> str:
        return f"OVER (PARTITION BY {listed(self.keys)}, _block ORDER BY _number ROWS BETWEEN {frame})"
