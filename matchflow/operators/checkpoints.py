"""Truncate lineage by checkpointing to shared storage, so losing an executor reruns a task, not the whole job."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, Observation

from matchflow.functions.columns import named
from matchflow.session import get_shared_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` and return the checkpointed DataFrame."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and return the result with global `aggregates` computed in the same pass.

    If `rows` only selects columns from an existing checkpoint, the metrics are computed without writing it again.
    """
    if not aggregates:
        return checkpoint(rows), {}
    observation = Observation()
    observed = rows.observe(observation, *named(**aggregates))
    if not _is_checkpoint(rows):
        return checkpoint(observed), observation.get
    observed.write.format("noop").mode("append").save()
    return rows, observation.get


def checkpoint_iteration(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint an iterative algorithm's state with `checkpoint_with_metrics` and reset its plan statistics.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates. With self-joins,
    the number of digits in the estimate doubles every iteration until planning stalls, so the
    result is wrapped in a new DataFrame without statistics. The data stays in the JVM.
    """
    checkpointed, metrics = checkpoint_with_metrics(rows, **aggregates)
    spark = checkpointed.sparkSession
    java_df = spark._jsparkSession.createDataFrame(
        checkpointed._jdf.rdd(), checkpointed._jdf.schema()
    )
    return DataFrame(java_df, spark), metrics


def _is_checkpoint(rows: DataFrame) -> bool:
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() == "Project" and plan.outputSet().subsetOf(
        plan.child().outputSet()
    ):
        plan = plan.child()
    return plan.nodeName() == "LogicalRDD" and plan.rdd().isCheckpointed()
