"""Spark session helpers: configuration, the shared scratch directory and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from matchflow.settings import SettingsError

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single streaming micro-batch needs more entries than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Lets a task that writes to only a few table partitions skip sorting its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}
_SMALL_SPLIT_BYTES = 8 * 1024 * 1024
_SMALL_SHUFFLE_READ_BYTES = 32 * 1024 * 1024

# Per (session, config key): the active overrides, newest first, followed by the original value.
_setting_values: dict[tuple[SparkSession, str], list[str | None]] = {}
_setting_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If `master` is omitted, the one set by spark-submit is used."""
    builder = SparkSession.builder.appName("matchflow").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory that all executors can access and that survives executor loss.

    On a cluster it must be set in `spark.checkpoint.dir`. Only local mode falls back to a
    temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise SettingsError(
                f"Set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="matchflow-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/matchflow-{label}-{uuid.uuid4().hex}"


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a SQL config for actions run inside the block. Blocks in different threads may exit in any order."""
    with _setting_lock:
        value_stack = _setting_values.get((spark, key)) or [spark.conf.get(key, None)]
        spark.conf.set(key, value)
        _setting_values[spark, key] = [value, *value_stack]
    try:
        yield
    finally:
        with _setting_lock:
            value_stack = _setting_values.pop((spark, key))
            value_stack.remove(value)
            if len(value_stack) > 1:
                _setting_values[spark, key] = value_stack
            if value_stack[0] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value_stack[0])


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap the input split size and advisory shuffle partition size for actions run inside the block.

    Spark sizes tasks by compressed bytes. A point compresses to about three bytes, so a default-sized split holds tens
    of millions of rows, which take gigabytes to sort or group. A split is never smaller than a Parquet row group.
    """
    sql_conf = spark._jsparkSession.sessionState().conf()
    split_bytes = min(sql_conf.filesMaxPartitionBytes(), _SMALL_SPLIT_BYTES)
    advisory_bytes = sql_conf.getConf(
        spark._jvm.org.apache.spark.sql.internal.SQLConf.ADVISORY_PARTITION_SIZE_IN_BYTES()
    )
    shuffle_read_bytes = min(advisory_bytes, _SMALL_SHUFFLE_READ_BYTES)
    with (
        session_setting(spark, "spark.sql.files.maxPartitionBytes", str(split_bytes)),
        session_setting(
            spark,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            str(shuffle_read_bytes),
        ),
    ):
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so straggler tasks in one do not leave the cluster idle.

    Returns the results in argument order. Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
