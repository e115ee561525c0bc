"""Materialise intermediate results so that a job's peak disk usage is that of its largest step, not of all steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from matchflow.session import new_scratch_path, session_setting
from matchflow.sources.files import staging_area


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark deletes an action's shuffle files as soon as the action finishes."""
    return session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def materialize_to_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` as Parquet to the shared scratch directory and read it back.

    The files are left in place because lazily evaluated results depend on them.
    """
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, purpose)
    with eager_shuffle_cleanup(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staged_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that stages a DataFrame in the shared scratch directory and cleans up its shuffle files.

    Staged data is deleted on exit, so checkpoint the result inside the `with` block.
    """
    with staging_area(spark) as materialise:

        def stage(df: DataFrame) -> DataFrame:
            with eager_shuffle_cleanup(spark):
                return materialise(df)

        yield stage
