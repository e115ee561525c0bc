"""Table partitioning by id range, by month, or by both."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, concat_ws, lit

from matchflow.functions.columns import named
from matchflow.functions.times import format_month

ID_RANGE, MONTH = "id_range", "year_month"

# Id ranges wrap around modulo this limit, which bounds the partition count when ids are sparse.
_MAX_ID_RANGES = 1 << 14
_SMALL_TASK_COUNT = 32


@dataclass(frozen=True)
class Partitioning:
    """The source columns from which a table's partition columns, `id_range` and `year_month`, are derived.

    Attributes:
        sorted_id: An id column to sort files by rather than partition by, so Parquet statistics allow data skipping.
    """

    id_column: str | None = None
    time_column: str | None = None
    sorted_id: str | None = None
    ids_per_partition: int = 1 << 16

    def columns(
        self, available_columns: Collection[str] | None = None
    ) -> dict[str, str]:
        """Return SQL for each partition column, or only for those derivable from `available_columns`."""
        definitions = {
            ID_RANGE: (
                self.id_column,
                f"pmod({self.id_column} DIV {self.ids_per_partition}, {_MAX_ID_RANGES})",
            ),
            MONTH: (
                self.time_column,
                rf"regexp_extract({format_month(self.time_column)}, r'\d{{4}}-\d\d', 0)",
            ),
        }
        return {
            name: f"coalesce(nullif(string({expression}), ''), 'none')"
            for name, (source_column, expression) in definitions.items()
            if source_column
            and (available_columns is None or source_column in available_columns)
        }

    def folder_name(self) -> Column:
        """Return a row's relative partition path, built from its partition columns."""
        return concat_ws(
            "/", *(concat(lit(f"{name}="), name) for name in self.columns())
        )

    def lay_out(self, df: DataFrame, retained_df: DataFrame | None = None) -> DataFrame:
        """Add the partition columns, then rebalance and sort the rows for writing as needed.

        Many tasks that each write to many partitions produce many small files, so the rows are rebalanced
        first. Rebalancing also splits a skewed partition, such as the featured match's, across tasks.
        `retained_df` is read directly from its partitions' files, so it is unioned in without a shuffle.
        """
        columns = self.columns()
        output_df = df.select("*", *named(**columns))
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        if len(columns) > 1 or (columns and shuffle_partitions > _SMALL_TASK_COUNT):
            output_df = output_df.hint("rebalance", *columns)
        if retained_df is not None:
            output_df = retained_df.select("*", *named(**columns)).unionByName(
                output_df
            )
        return (
            output_df.sortWithinPartitions(*columns, self.sorted_id)
            if self.sorted_id
            else output_df
        )
