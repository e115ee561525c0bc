"""Shared classifier utilities: bounded sampling of labelled documents, an Adam optimiser and batch scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, crc32, xxhash64

from matchflow.llm.arrays import iter_text_slices
from matchflow.llm.memory import release_memory
from matchflow.llm.words import WORD_PATTERN, sanitise_utf8
from matchflow.operators.joins import disable_broadcast


def is_held_out(num_folds: int = 5) -> Column:
    """Return whether a row's `doc_id` hashes to the holdout fold."""
    return crc32(col("doc_id").cast("string")) % num_folds == 0


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return the `text` and binary `label` of up to `max_rows` labelled documents, sampled by a hash of `doc_id`.

    Null ids, null labels and texts with no words are dropped. Rows are deduplicated by id, keeping the
    lexicographically smallest text and the majority label (1 on a tie).
    """
    doc_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(
        (avg("label") >= 0.5).cast("int").alias("label")
    )
    matched_labels = doc_labels.join(
        disable_broadcast(docs.select("doc_id").distinct()), "doc_id"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    texts = docs.select("doc_id", sanitise_utf8("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    texts = texts.filter(col("text").rlike(WORD_PATTERN))
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def collect_vectors(df: DataFrame, vector_col: str) -> dict[str, np.ndarray]:
    """Collect a bounded numeric DataFrame as NumPy arrays, unpacking the float32 bytes in `vector_col` into a matrix."""
    table = df.toArrow()
    columns = {
        name: np.array(table[name]) for name in table.column_names if name != vector_col
    }
    packed = b"".join(item.as_buffer() for item in table[vector_col])
    columns[vector_col] = np.frombuffer(packed, np.float32).reshape(
        len(table), -1 if packed else 0
    )
    del table
    return release_memory(columns)


def apply_text_scorer(score_fn: Callable[[pa.Array], np.ndarray]) -> Column:
    """Apply `score_fn` to the `text` column in slices of a few megabytes."""

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return release_memory(
            pa.array(
                np.concatenate(
                    [
                        score_fn(texts[text_slice])
                        for text_slice in iter_text_slices(texts)
                    ]
                ),
                pa.float64(),
            )
        )

    # Mark the UDF nondeterministic, or Catalyst would copy it into a filter on its result and score every text twice.
    return score_texts.asNondeterministic()(sanitise_utf8("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def run_adam_steps(
    parameters: list[np.ndarray],
    gradient_fn: Callable[[], list[np.ndarray]],
    num_steps: int,
    learning_rate: float,
) -> Iterator[None]:
    """Update `parameters` in place using Adam with linear learning rate decay, yielding after each step."""
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, first_moment, second_moment in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        yield
