"""Build word shingle sets ordered by ascending document frequency, and compute their pairwise overlap."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from matchflow.llm.arrays import (
    count_pairs,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)
from matchflow.llm.blocks import DocumentBlocks, KeyCounts
from matchflow.llm.words import hash_windows, split_words

_HASH_BITS = 56
_RANKS_PER_DOUBLING = 3
_SUFFIX_PIVOTS = 16


def build_ordered_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return each row's `key` and `n_shingles`, plus `shingles` and their `fingerprint` for match candidates.

    Each shingle is encoded as an integer whose high bits increase with document frequency, so sorting puts rare
    shingles first and gives the same order in every set. Shingles unique to one document are dropped, since they
    would sort first and never match. `shingles` is null if too few remain to reach `threshold` with any other set.
    """
    blocks = DocumentBlocks(docs, block_bytes)
    shingler = _Shingler(shingle_words, threshold)
    doc_frequencies = blocks.count_keys(shingler.keys, pa.uint32())
    result_schema = StructType.fromDDL(
        "n_shingles long, fingerprint binary, shingles array<long>"
    )
    return blocks.apply(
        shingler.sets, StructType([docs.schema["key"], *result_schema]), doc_frequencies
    )


def count_overlaps(pairs: DataFrame) -> DataFrame:
    """Replace `x_shingles` and `y_shingles` with their intersection size `n_common`, which is null if below `needed`."""
    passthrough_schema = pairs.drop("x_shingles", "y_shingles").schema
    passthrough_columns = passthrough_schema.names

    def append_overlap_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = (
                (shingles.values.to_numpy() for shingles in batch[name])
                for name in ("x_shingles", "y_shingles")
            )
            overlap_counts = list(
                map(overlap, *shingle_sets, batch["needed"].to_pylist())
            )
            yield batch.select(passthrough_columns).append_column(
                "n_common", pa.array(overlap_counts, pa.int64())
            )

    return pairs.mapInArrow(
        append_overlap_counts,
        StructType([*passthrough_schema, StructField("n_common", LongType())]),
    )


def overlap(x: np.ndarray, y: np.ndarray, needed: int) -> int | None:
    """Return the intersection size of two sets sorted in ascending order, or None if it is less than `needed`."""
    if suffix_filter_bound(x, y) < needed:
        return None
    n_common = int(np.count_nonzero(y.take(np.searchsorted(y, x), mode="clip") == x))
    return n_common if n_common >= needed else None


def suffix_filter_bound(x: np.ndarray, y: np.ndarray) -> int:
    """Return the suffix filter's upper bound on the overlap, using a few binary searches.

    Pivots from `x` split both sets at the same values. Only corresponding segments can intersect, and each pair
    contributes at most the size of the smaller segment.
    """
    x_splits = np.arange(0, len(x), len(x) // _SUFFIX_PIVOTS + 1)
    y_splits = np.searchsorted(y, x[x_splits])
    return int(
        np.minimum(
            np.diff(x_splits, append=len(x)), np.diff(y_splits, append=len(y))
        ).sum()
    )


@dataclass(frozen=True)
class _Shingler:
    """Two passes over a block: count its shingles, then sort each document's shingles by document frequency."""

    shingle_words: int
    threshold: Fraction

    def keys(self, docs: pa.Table) -> KeyCounts:
        hashes, _, shingle_indices = self._shingles(docs)
        return KeyCounts(hashes, hashes.astype(np.uint32), np.bincount(shingle_indices))

    def sets(self, docs: pa.Table, doc_frequencies: pa.Table) -> pa.Table:
        hashes, doc_indices, shingle_indices = self._shingles(docs)
        ranks = (
            _RANKS_PER_DOUBLING
            * np.log2(doc_frequencies["total"].to_numpy().astype(float))
            + 1e-9
        ).astype(np.int64)
        shingle_ids = (ranks << _HASH_BITS) | (hashes >> 64 - _HASH_BITS).astype(
            np.int64
        )

        set_sizes = np.bincount(doc_indices, minlength=len(docs))
        is_shared = ranks[shingle_indices] > 0
        shared_counts = np.bincount(doc_indices[is_shared], minlength=len(docs))
        offsets = sizes_to_offsets(set_sizes)
        fingerprints = [None] * len(docs)
        shingles = [None] * len(docs)
        numerator, denominator = self.threshold.as_integer_ratio()
        for doc_index in np.flatnonzero(
            (set_sizes > 0) & (shared_counts * denominator >= set_sizes * numerator)
        ):
            sorted_ids = np.sort(
                shingle_ids[
                    shingle_indices[offsets[doc_index] : offsets[doc_index + 1]]
                ]
            )
            fingerprints[doc_index], shingles[doc_index] = (
                xxhash.xxh3_128_digest(sorted_ids),
                sorted_ids[-shared_counts[doc_index] :],
            )

        columns = [
            docs["key"],
            set_sizes,
            pa.array(fingerprints, pa.binary()),
            pa.array(shingles, pa.list_(pa.int64())),
        ]
        return pa.table(columns, names=["key", "n_shingles", "fingerprint", "shingles"])

    def _shingles(self, docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block's distinct shingle hashes and its distinct (document, shingle) index pairs as two arrays."""
        words = split_words(pc.ascii_lower(docs["text"]))
        shingle_lengths = np.minimum(words.counts, self.shingle_words)
        shingle_counts = np.where(
            shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
        )
        doc_indices = sizes_to_segment_ids(shingle_counts)
        hashes = hash_windows(
            words.hashes(),
            concat_ranges(words.offsets[:-1], shingle_counts),
            shingle_lengths[doc_indices],
        )
        hashes, shingle_indices = np.unique(hashes, return_inverse=True)
        return hashes, *count_pairs(doc_indices, shingle_indices)[:2]
