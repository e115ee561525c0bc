"""Fuzzy string matching at edit distance 1, using blocking keys to avoid a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchflow.functions.columns import named
from matchflow.operators.joins import disable_broadcast

# Strings up to this length are masked one character at a time; longer ones are split into this many segments.
_MAX_SEGMENTS = 32


def find_pairs_one_edit_apart(
    input_df: DataFrame, reference_df: DataFrame
) -> DataFrame:
    """Return all (`text`, `known`) pairs of an input and a reference string with a Levenshtein distance of 1.

    Both inputs must be a single column of distinct, non-empty strings. One insertion, deletion or
    substitution affects one segment of the reference string and leaves its prefix and suffix unchanged.
    Both sides are therefore keyed by the string with one segment masked, and compared only where keys match.
    """
    reference_keys = _build_blocking_keys(
        reference_df.toDF("text").selectExpr("text", "length(text) AS known_length")
    )
    input_keys = _build_blocking_keys(
        input_df.toDF("text").selectExpr(
            "text",
            "explode(sequence(greatest(length(text) - 1, 1), length(text) + 1)) AS known_length",
        )
    )
    return (
        input_keys.join(
            disable_broadcast(reference_keys.withColumnRenamed("text", "known")), "key"
        )
        .filter("levenshtein(text, known, 1) = 1")
        .select("text", "known")
        .distinct()
    )


def _build_blocking_keys(df: DataFrame) -> DataFrame:
    num_segments = f"least(known_length, {_MAX_SEGMENTS})"
    prefix_len = f"int(bigint(stretch) * known_length DIV {num_segments})"
    suffix_len = (
        f"int(known_length - bigint(stretch + 1) * known_length DIV {num_segments})"
    )
    return df.select(
        "*", *named(stretch=f"explode(sequence(0, {num_segments} - 1))")
    ).select(
        "text",
        *named(
            key=f"xxhash64(known_length, stretch, left(text, {prefix_len}), right(text, {suffix_len}))"
        ),
    )
