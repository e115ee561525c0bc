"""Partitioned Parquet tables with atomic commits.

Spark's built-in overwrite deletes the old files before the new ones exist. Here every change is an ordinary
partitioned write to a new folder under `data/`, committed by a small JSON manifest under `versions/` that maps
each partition to its current folders. A job that fails before the commit leaves the table unchanged, and a
reader keeps the snapshot it opened. A version also stores the writer's `progress`, so rows and their load
progress are committed together. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StringType, StructField, StructType

from matchflow.functions.columns import named
from matchflow.operators.checkpoints import checkpoint
from matchflow.operators.joins import KeyFilter
from matchflow.session import small_tasks
from matchflow.sources.files import Folder
from matchflow.sources.partitions import Partitioning

logger = logging.getLogger(__name__)

WRITE_ID = "write_id"

# Duplicate rows compress so well that an uncapped file could fit any number of them in one split, read by one task.
_MAX_ROWS_PER_FILE = 1_000_000
_FILES_PER_PARTITION_THRESHOLD = 8

Progress = Mapping[str, Any]
Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableVersion:
    """A committed table snapshot. `writes` maps each partition to its write ids. Version 0 is an unwritten table."""

    number: int
    partitioning: Partitioning
    schema: dict[str, Any] | None = None
    writes: Mapping[str, Sequence[str]] = field(default_factory=dict)
    progress: Progress = field(default_factory=dict)


@dataclass(frozen=True)
class StagedWrite:
    """Rows that have been written but not yet committed to their table."""

    write: str
    schema: StructType
    partitions: Sequence[str]
    row_count: int


class Table:
    """A versioned Parquet table at `path`.

    Args:
        schema: The schema of the empty DataFrame that `read` returns before the first write.
        partitioning: The partitioning applied when the table is first written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partitioning: Partitioning = Partitioning(),
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._declared_schema = schema
        self._declared_partitioning = partitioning
        self._versions = Folder(spark, f"{self.path}/versions")

    def version(self) -> TableVersion:
        """Return the current version."""
        if not (
            name := next(
                (name for name in self._versions.names() if name.endswith(".json")),
                None,
            )
        ):
            return TableVersion(0, self._declared_partitioning)
        manifest = json.loads(self._versions.read_text(name))
        return TableVersion(
            **manifest | {"partitioning": Partitioning(**manifest["partitioning"])}
        )

    def exists(self) -> bool:
        return self.version().number > 0

    def folders(self, version: TableVersion | None = None) -> list[str]:
        """Return the table's data folders, which any Parquet reader can read."""
        writes = (version or self.version()).writes
        return sorted(
            self._folder(write_id, partition)
            for partition in writes
            for write_id in writes[partition]
        )

    def read(self, version: TableVersion | None = None) -> DataFrame:
        version = version or self.version()
        return self._read_folders(self._schema_of(version), self.folders(version))

    def read_near(self, keys: DataFrame) -> DataFrame:
        """Read all rows of the partitions that could contain `keys`. Spark prunes the other partitions."""
        current = self.version()
        return _prune_partitions(self._scan(current), current, keys).drop(
            *current.partitioning.columns()
        )

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read the rows that match `keys`, which must be distinct."""
        current = self.version()
        if not current.writes:
            return self.read(current)
        key_filter = KeyFilter(keys)
        df = _filter_by_keys(self._scan(current), current, key_filter).drop(
            *current.partitioning.columns()
        )
        # Callers read the result more than once, so checkpoint it to avoid repeating a shuffle.
        return df if key_filter.is_small else checkpoint(df)

    def read_draft(self, staged: StagedWrite) -> DataFrame:
        return self._read_folders(
            staged.schema, [self._folder(staged.write)] if staged.row_count else []
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Reorder and cast the columns to match the declared schema, if the table has one."""
        return (
            df.to(StructType.fromDDL(self._declared_schema))
            if self._declared_schema
            else df
        )

    def write_draft(
        self, df: DataFrame, retained_df: DataFrame | None = None
    ) -> StagedWrite:
        """Stage `df`, plus any `retained_df` rows from a scan of this table, without committing."""
        schema = (df if retained_df is None else retained_df.unionByName(df)).schema
        write_id = uuid.uuid4().hex
        partitioning = self.version().partitioning
        observation = Observation()
        observed_df = partitioning.lay_out(df, retained_df).observe(
            observation, *named(rows="count(*)")
        )
        writer = observed_df.write.option("maxRecordsPerFile", _MAX_ROWS_PER_FILE)
        writer.partitionBy(*partitioning.columns()).parquet(self._folder(write_id))
        partitions = Folder(self.spark, self._folder(write_id)).partitions(
            partitioning.columns()
        )
        row_count = observation.get["rows"] if partitions else 0
        return StagedWrite(write_id, schema, partitions if row_count else [], row_count)

    def publish(
        self,
        staged: StagedWrite,
        *,
        append: bool = False,
        progress: Progress | None = None,
    ) -> None:
        """Commit a staged write as an overwrite or an append. An overwrite discards earlier progress."""
        current = self.version()
        self._publish_change(
            current if append else TableVersion(current.number, current.partitioning),
            staged,
            (),
            progress,
        )
        logger.info(
            "%s %s: %d rows",
            "Appended to" if append else "Replaced",
            self.path,
            staged.row_count,
        )

    def replace(self, df: DataFrame, progress: Progress | None = None) -> None:
        self.publish(self.write_draft(df), progress=progress)

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        self.publish(self.write_draft(df), append=True, progress=progress)

    def load(
        self, df: DataFrame, *, append: bool = False, even_if_empty: bool = False
    ) -> DataFrame:
        """Overwrite or append, and return the written rows. By default, empty input leaves the table unchanged."""
        staged = self.write_draft(df)
        if staged.row_count or even_if_empty:
            self.publish(staged, append=append)
        else:
            logger.warning("No rows for %s; the table is left as it is", self.path)
        return self.read_draft(staged)

    def rearrange(self, apply_layout: Transform) -> None:
        """Rewrite the same rows in the layout produced by `apply_layout`. Fails if the table changes concurrently."""
        current = self.version()
        self._publish_change(
            current,
            self.write_draft(apply_layout(self.read(current))),
            current.writes,
            None,
        )

    def replace_where(
        self, condition: str, df: DataFrame, progress: Progress | None = None
    ) -> None:
        """Replace the rows matching a SQL condition with `df`. Predicates on partition columns enable pruning."""
        current = self.version()
        scan = self._scan(current)
        retain_condition = f"({condition}) IS NOT TRUE"
        self._rewrite(
            current,
            scan,
            scan.filter(condition),
            lambda existing_df: existing_df.filter(retain_condition),
            df,
            progress,
        )

    def replace_keys(
        self, keys: DataFrame, df: DataFrame, progress: Progress | None = None
    ) -> None:
        """Replace all rows matching `keys` with `df`. The keys must be distinct and non-null."""
        current = self.version()
        if not current.writes:
            self.append(df, progress)
            return
        scan = self._scan(current)
        key_filter = KeyFilter(keys)
        deleted_df = _filter_by_keys(scan, current, key_filter)
        self._rewrite(
            current,
            scan,
            deleted_df,
            key_filter.discard,
            df,
            progress,
            scatters=not key_filter.is_small,
        )

    def _rewrite(
        self,
        base: TableVersion,
        scan: DataFrame,
        deleted_df: DataFrame,
        filter_retained: Transform,
        df: DataFrame,
        progress: Progress | None,
        scatters: bool = False,
    ) -> None:
        """Rewrite the partitions containing `deleted_df` rows, keeping what `filter_retained` returns, and add `df`.

        Retained rows are rebalanced only if the filter shuffles them (`scatters`) or small files have accumulated.
        """
        partition_path = base.partitioning.folder_name()
        affected_partitions = {
            name for (name,) in deleted_df.select(partition_path).distinct().collect()
        }
        retained_df = filter_retained(
            scan.filter(partition_path.isin(affected_partitions))
        ).drop(*base.partitioning.columns())
        if scatters or len(scan.inputFiles()) > _FILES_PER_PARTITION_THRESHOLD * len(
            base.writes
        ):
            df = retained_df.unionByName(df)
            retained_df = None
        with small_tasks(self.spark):
            staged = self.write_draft(df, retained_df)
        self._publish_change(base, staged, affected_partitions, progress)

    def _publish_change(
        self,
        base: TableVersion,
        staged: StagedWrite,
        dropped_partitions: Collection[str],
        progress: Progress | None,
    ) -> None:
        schema = StructType.fromJson(base.schema) if base.schema else staged.schema
        if unexpected_columns := _column_signatures(staged.schema) - _column_signatures(
            schema
        ):
            raise ValueError(f"{self.path} has no columns {sorted(unexpected_columns)}")
        writes = {
            name: write_ids
            for name, write_ids in base.writes.items()
            if name not in dropped_partitions
        }
        writes |= {
            name: [*writes.get(name, ()), staged.write] for name in staged.partitions
        }
        progress = {**base.progress, **(progress or {})}
        self._publish(
            TableVersion(
                base.number + 1, base.partitioning, schema.jsonValue(), writes, progress
            )
        )

    def _publish(self, version: TableVersion) -> None:
        self._versions.publish_text(
            f"{version.number:012d}.json", json.dumps(asdict(version), indent=1)
        )

    def _schema_of(self, version: TableVersion) -> StructType:
        if version.schema:
            return StructType.fromJson(version.schema)
        if self._declared_schema is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return StructType.fromDDL(self._declared_schema)

    def _folder(self, write_id: str, partition: str = "") -> str:
        return f"{self.path}/data/{WRITE_ID}={write_id}/{partition}".rstrip("/")

    def _scan(self, version: TableVersion) -> DataFrame:
        """Read a version's rows, including the partition columns."""
        return self._read_folders(
            self._schema_of(version),
            self.folders(version),
            version.partitioning.columns(),
        )

    def _read_folders(
        self,
        schema: StructType,
        folders: Sequence[str],
        partition_columns: Collection[str] = (),
    ) -> DataFrame:
        full_schema = StructType(
            [*schema, *(StructField(name, StringType()) for name in partition_columns)]
        )
        if not folders:
            return self.spark.createDataFrame([], full_schema).limit(0)
        if not partition_columns:
            return self.spark.read.schema(schema).parquet(
                *folders, recursiveFileLookup=True
            )
        reader = self.spark.read.schema(full_schema.add(WRITE_ID, "string")).option(
            "basePath", f"{self.path}/data"
        )
        return reader.parquet(*folders).drop(WRITE_ID)


def _prune_partitions(
    scan: DataFrame, version: TableVersion, keys: DataFrame
) -> DataFrame:
    """Semi join on each partition column to trigger dynamic partition pruning.

    Spark applies it only when the other side is filtered and broadcast. The format of the partition values bounds
    their cardinality, so they are safe to broadcast.
    """
    if len(version.writes) > 1:
        for name, expression in version.partitioning.columns(keys.columns).items():
            partition_values = (
                keys.select(*named(**{name: expression}))
                .filter(f"{name} > ''")
                .distinct()
            )
            scan = scan.join(broadcast(partition_values), name, "semi")
    return scan


def _filter_by_keys(
    scan: DataFrame, version: TableVersion, key_filter: KeyFilter
) -> DataFrame:
    if version.partitioning.sorted_id in key_filter.columns:
        scan = scan.filter(key_filter.spans(version.partitioning.sorted_id))
    return key_filter.keep(_prune_partitions(scan, version, key_filter.keys))


def _column_signatures(schema: StructType) -> set[str]:
    return {column.simpleString() for column in schema}
