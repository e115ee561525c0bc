"""Word vectors built by random indexing (Kanerva, Kristofersson and Holst, 2000), with per-document pooling.

Every word has a sparse random *index vector*. Its *context vector* is the sum of the index vectors of its
neighbours across the corpus, so words used in similar contexts get similar vectors. Words are hashed into a
fixed number of slots, which bounds the table size for any corpus. Each word shape (the set of character classes
in a word) also has a slot, whose vector is added to the word's so that rare and unseen words still carry signal.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchflow.functions.columns import sum_columns
from matchflow.llm.arrays import (
    sizes_to_segment_ids,
    pack_matrix_rows,
    iter_text_slices,
)
from matchflow.llm.training import collect_vectors
from matchflow.llm.words import TokenisedTexts, mix, split_words

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()-",
)
_NUM_WORD_SHAPES = 256
_NUM_NONZEROS = 2
_POOLING_BATCH_WORDS = 1 << 14


def _build_char_class_bits() -> np.ndarray:
    """Build a byte lookup table with one bit per character class, one for other ASCII symbols and one for non-ASCII."""
    bits = np.repeat(np.array([1 << 6, 1 << 7], np.uint8), 128)
    bits[list(string.whitespace.encode())] = 0
    for bit_index, characters in enumerate(_CHARACTER_CLASSES):
        bits[list(characters.encode())] = 1 << bit_index
    return bits


_CHAR_CLASS_BITS = _build_char_class_bits()


def build_context_vectors(
    docs: DataFrame, num_slots: int = 1 << 15, dim: int = 48, window_radius: int = 2
) -> np.ndarray:
    """Build a unit-length context vector for each shape and word slot from neighbours within `window_radius` words.

    Each task computes partial sums, which Spark then aggregates by slot. Only the final table is collected to
    the driver, already normalised and cast to float32.
    """
    num_rows = _NUM_WORD_SHAPES + num_slots
    dim_columns = [f"x{i}" for i in range(dim)]
    random_values = mix(np.arange(num_rows * _NUM_NONZEROS, dtype=np.uint64)).reshape(
        _NUM_NONZEROS, num_rows
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Index vectors are stored as the indices of their non-zero entries; an index >= `dim` encodes a value of -1.
        nonzero_indices = (random_values % np.uint64(2 * dim)).astype(np.int32)
        counts = np.zeros(num_rows * 2 * dim, np.int64)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                words = split_words(batch["text"][text_slice])
                for cells in _iter_neighbour_cells(
                    words,
                    _compute_word_slots(words, num_slots),
                    nonzero_indices,
                    2 * dim,
                    window_radius,
                ):
                    np.add.at(counts, cells, 1)
        positive, negative = counts.reshape(num_rows, 2, dim).transpose(1, 2, 0)
        used_slots = np.flatnonzero(counts.reshape(num_rows, -1).any(axis=1))
        yield pa.record_batch(
            [used_slots, *(positive[:, used_slots] - negative[:, used_slots])],
            names=["slot", *dim_columns],
        )

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.column_stack([batch[name].to_numpy() for name in dim_columns])
            unit_vectors = sums / np.maximum(
                np.linalg.norm(sums, axis=1, keepdims=True), 1
            )
            yield batch.select(["slot"]).append_column(
                "unit", pack_matrix_rows(unit_vectors.astype(np.float32))
            )

    partial_sums_df = docs.select("text").mapInArrow(
        compute_partial_sums,
        ", ".join(f"{name} long" for name in ["slot", *dim_columns]),
    )
    sums_df = partial_sums_df.groupBy("slot").agg(*sum_columns(*dim_columns))
    collected = collect_vectors(
        sums_df.mapInArrow(normalise, "slot long, unit binary"), "unit"
    )
    vectors = np.zeros((num_rows, dim), np.float32)
    vectors[collected["slot"]] = collected["unit"].reshape(-1, dim)
    return vectors


def pool_texts(texts: pa.Array, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a pooled feature vector and a word count for each text.

    The features concatenate the mean word vector, which captures the kind of words in the text, with the mean
    absolute difference between consecutive word vectors, which captures word-to-word variation.
    """
    words = split_words(texts)
    shape_slots, word_slots = _compute_word_slots(
        words, len(vectors) - _NUM_WORD_SHAPES
    )
    sums, abs_diff_sums = np.zeros((2, len(texts), vectors.shape[1]), np.float32)
    for text_index, (text_start, text_end) in enumerate(
        pairwise(words.offsets.tolist())
    ):
        for start in range(text_start, text_end, _POOLING_BATCH_WORDS):
            word_slice = slice(start, min(start + _POOLING_BATCH_WORDS + 1, text_end))
            word_vectors = vectors.take(shape_slots[word_slice], axis=0) + vectors.take(
                word_slots[word_slice], axis=0
            )
            sums[text_index] += word_vectors[:_POOLING_BATCH_WORDS].sum(axis=0)
            abs_diff_sums[text_index] += np.abs(
                word_vectors[1:] - word_vectors[:-1]
            ).sum(axis=0)
    counts = words.counts[:, None]
    return (
        np.hstack(
            [sums / np.maximum(counts, 1), abs_diff_sums / np.maximum(counts - 1, 1)]
        ),
        words.counts,
    )


def _compute_word_slots(words: TokenisedTexts, num_slots: int) -> np.ndarray:
    """Return a two-row array with each word's shape slot and its hashed word slot."""
    shapes = np.bitwise_or.reduceat(_CHAR_CLASS_BITS[words.data], words.starts)
    return np.stack(
        [
            shapes.astype(np.int32),
            _NUM_WORD_SHAPES + (words.hashes() % np.uint64(num_slots)).astype(np.int32),
        ]
    )


def _iter_neighbour_cells(
    words: TokenisedTexts,
    slots: np.ndarray,
    nonzero_indices: np.ndarray,
    row_size: int,
    window_radius: int,
) -> Iterator[np.ndarray]:
    """Yield the flat table indices for all pairs of a word's slot and a non-zero entry in a neighbour's index vector."""
    doc_indices = sizes_to_segment_ids(words.counts)
    row_offsets = slots * row_size
    column_indices = nonzero_indices[:, slots].reshape(
        2 * _NUM_NONZEROS, len(doc_indices)
    )
    for distance in range(1, window_radius + 1):
        left_indices = np.flatnonzero(doc_indices[:-distance] == doc_indices[distance:])
        for word_indices, neighbour_indices in (
            (left_indices, left_indices + distance),
            (left_indices + distance, left_indices),
        ):
            neighbour_columns = column_indices.take(neighbour_indices, axis=1)
            for word_row_offsets in row_offsets.take(word_indices, axis=1):
                yield (word_row_offsets + neighbour_columns).ravel()
