"""Change tracking: tables that log the ids each write affects, so downstream layers can update incrementally."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matchflow.sources.tables import (
    WRITE_ID,
    StagedWrite,
    Progress,
    Table,
    TableVersion,
)

_TRACKED_WRITES_KEY = "noted_writes"
# A consumer that lags by more than this many writes falls back to a full table read.
_MAX_TRACKED_WRITES = 4096


class TrackedTable(Table):
    """A table with a plain Parquet change log under `changes/`, holding the changed ids partitioned by `write_id`.

    A write id is added to the table's progress only on publish, so log entries from failed writes are ignored.
    """

    @property
    def id_column(self) -> str:
        return self._declared_partitioning.id_column

    @staticmethod
    def last_write(version: TableVersion) -> str | None:
        """Return this version's latest write id, which a consumer passes to its next `changed_ids` call."""
        return version.progress.get(_TRACKED_WRITES_KEY, [None])[-1]

    def changed_ids(
        self, after_write_id: str | None, end_version: TableVersion
    ) -> DataFrame | None:
        """Return the ids appended or replaced after `after_write_id`, up to `end_version`.

        Returns None if the change log does not cover that range, in which case any row may have changed.
        """
        if after_write_id == self.last_write(end_version):
            return self.spark.range(0).toDF(self.id_column)
        write_ids = end_version.progress.get(_TRACKED_WRITES_KEY, [])
        if after_write_id not in write_ids:
            return None
        changes_df = self.spark.read.schema(
            f"{self.id_column} BIGINT, {WRITE_ID} STRING"
        ).parquet(f"{self.path}/changes")
        return changes_df.filter(
            col(WRITE_ID).isin(write_ids[write_ids.index(after_write_id) + 1 :])
        ).drop(WRITE_ID)

    def publish(
        self,
        staged_write: StagedWrite,
        *,
        append: bool = False,
        progress: Progress | None = None,
    ) -> None:
        super().publish(
            staged_write,
            append=append,
            progress=self._note(
                self.read_draft(staged_write) if append else None, progress
            ),
        )

    def replace_keys(
        self, keys_df: DataFrame, df: DataFrame, progress: Progress | None = None
    ) -> None:
        super().replace_keys(
            keys_df,
            df,
            self._note(
                keys_df if self.id_column in keys_df.columns else None, progress
            ),
        )

    def replace_where(
        self, condition: str, df: DataFrame, progress: Progress | None = None
    ) -> None:
        super().replace_where(condition, df, self._note(None, progress))

    def _note(
        self, changed_df: DataFrame | None, progress: Progress | None
    ) -> Progress:
        """Log the changed ids and return the updated progress. If they are unknown, invalidate earlier log entries."""
        write_id = uuid.uuid4().hex
        previous_write_ids = (
            []
            if changed_df is None
            else self.version().progress.get(_TRACKED_WRITES_KEY, [])
        )
        if previous_write_ids:
            changed_df.select(col(self.id_column).cast("long")).write.parquet(
                f"{self.path}/changes/{WRITE_ID}={write_id}"
            )
        return {
            **(progress or {}),
            _TRACKED_WRITES_KEY: [*previous_write_ids[-_MAX_TRACKED_WRITES:], write_id],
        }
