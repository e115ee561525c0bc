"""Helpers around Spark's file readers and writers, for any Hadoop file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager

from py4j.java_collections import JavaArray
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from matchflow.session import get_shared_dir


class Folder:
    """A folder accessed through the Hadoop FileSystem API, for the few file operations that bypass Spark."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._system.isDirectory(self._path)

    def names(self) -> Iterator[str]:
        """Yield the folder's entry names in descending order, or the file name if the path is a file."""
        if self._system.exists(self._path):
            # Unlike a plain listing, glob results are sorted, so names can be fetched lazily from the JVM.
            statuses = self._glob("/*" if self.exists() else "")
            yield from (
                statuses[index].getPath().getName()
                for index in reversed(range(len(statuses)))
            )

    def partitions(self, columns: Collection[str]) -> list[str]:
        """List the relative partition paths for `columns`. With no columns, the only path is the empty string."""
        statuses = self._glob("".join(f"/{column}=*" for column in columns)) or []
        return [
            "/".join(status.getPath().toString().rsplit("/", len(columns))[1:])
            for status in statuses
        ]

    def move_to(self, path: str) -> None:
        """Rename the folder to `path`, which must not exist."""
        target = self._new_path(path)
        self._system.mkdirs(self._system.makeQualified(target).getParent())
        if self._system.exists(target) or not self._system.rename(self._path, target):
            raise OSError(f"{self._path.toString()} could not be moved to {path}")

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a text file, raising `FileExistsError` if it already exists."""
        target = self._new_path(self._path, name)
        temp_path = self._new_path(self._path, f"{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target) or not self._system.rename(temp_path, target):
            self._system.delete(temp_path, False)
            raise FileExistsError(
                f"Another writer has already published {target.toString()}"
            )

    def _glob(self, pattern: str) -> JavaArray | None:
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._path.toString())
        return self._system.globStatus(self._new_path(escaped_path + pattern))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan by `keys` if it would leave most cores idle. Large scans are returned unchanged.

    Spark splits files by size, but this data compresses well and is expensive to parse.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *keys) if 2 * df.rdd.getNumPartitions() < cores else df


def configure_file_stream(
    reader: DataStreamReader, files_per_batch: int | None
) -> DataStreamReader:
    """Configure a file stream to process every file once. By default Spark skips files a week older than the newest."""
    reader = reader.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique path that starts with `prefix`, and delete it recursively on exit."""
    path = f"{prefix}-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function that materializes a DataFrame as Parquet in the shared directory and reads it back.

    Use it for wide DataFrames that are expensive to compute when several steps each read only a few columns.
    The staging area is a new temporary folder that is deleted on exit.
    """
    with temporary_folder(
        spark, f"{get_shared_dir(spark).rstrip('/')}/matchflow-staging"
    ) as path:

        def stage(df: DataFrame, *partition_by: str) -> DataFrame:
            target = f"{path}/{uuid.uuid4().hex}"
            df.write.partitionBy(*partition_by).parquet(target)
            return spark.read.schema(df.schema).parquet(target)

        yield stage
