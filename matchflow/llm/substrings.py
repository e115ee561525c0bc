"""Exact substring deduplication: remove passages that occur more than once, using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions, shifted by the same offset
of less than one period, can both land in the set. Short *anchor* windows are hashed only at positions in the set,
so two occurrences of a long passage always share an anchor at the same relative offset, wherever each one
starts. Each shared anchor is then extended in both directions to the full-length windows that contain it.

Extended windows are matched by counting hashes rather than by pairwise comparison, so a passage shared by a third
of the corpus costs no more than the same amount of other text. Text without a shared anchor is never extended.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from matchflow.functions.columns import quoted
from matchflow.llm.arrays import (
    ranges_to_mask,
    flatten_bytes,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    strings,
)
from matchflow.llm.blocks import BLOCK_BYTES, DocumentBlocks, KeyCounts
from matchflow.llm.words import TokenisedTexts, hash_windows, mix, split_words

# Perfect difference sets keyed by period. Each is the smallest possible cover for its period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start long, end long>>"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove from `text` every word covered by a window of `min_words` words that occurs more than once in the corpus.

    Repeats within a document count, and all occurrences are removed. Windows are matched on the original input,
    ignoring whitespace differences between words. Adds `n_words` (before removal), `n_removed` and `removed_spans`
    (half-open ranges of word indices). The remaining text keeps its original whitespace.

    All rows are preserved, regardless of `doc_id`. A duplicate row counts as another occurrence of its text. Null,
    empty and short texts are unchanged.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    other_columns = [quoted(name) for name in docs.columns if name != "text"]
    input_df = docs.select("doc_id", "text", struct(*other_columns).alias("others"))
    finder = _RepeatFinder.for_windows_of(min_words)
    blocks = DocumentBlocks(input_df, block_bytes)

    anchor_totals = blocks.count_keys(finder.anchor_keys, pa.uint32())
    window_totals = blocks.count_keys(finder.window_keys, pa.uint64(), anchor_totals)
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    deduplicated_df = blocks.apply(
        finder.cut,
        StructType([*result_schema, input_df.schema["others"]]),
        anchor_totals,
        window_totals,
    )

    retained_names = [
        name for name in docs.columns if name.lower() not in result_schema.names[1:]
    ]
    columns = [
        col(name) if name == "text" else col("others")[name].alias(name)
        for name in retained_names
    ]
    return deduplicated_df.select(*columns, *result_schema.names[1:])


@dataclass(frozen=True)
class _RepeatFinder:
    """Three passes over a block: count anchors, count the windows around shared anchors, and remove repeated spans."""

    window: int
    period: int

    @classmethod
    def for_windows_of(cls, window: int) -> _RepeatFinder:
        """Choose the sparsest cover whose anchors span at least a third of the window, to keep chance matches rare."""
        return cls(
            window,
            max(
                period
                for period in DIFFERENCE_COVERS
                if 3 * (window - period + 1) >= window
            ),
        )

    def anchor_keys(self, docs: pa.Table) -> KeyCounts:
        words = split_words(docs["text"])
        _, hashes = self._anchors(words, words.hashes())
        hashes, counts = np.unique(hashes, return_counts=True)
        return KeyCounts(hashes, hashes.astype(np.uint32), counts)

    def window_keys(self, docs: pa.Table, anchor_totals: pa.Table) -> KeyCounts:
        words = split_words(docs["text"])
        word_hashes = words.hashes()
        starts, hashes = self._extensions(words, word_hashes, anchor_totals)
        hashes, first_indices, counts = np.unique(
            hashes, return_index=True, return_counts=True
        )
        return KeyCounts(
            hashes,
            hash_windows(mix(word_hashes), starts[first_indices], self.window),
            counts,
        )

    def cut(
        self, docs: pa.Table, anchor_totals: pa.Table, window_totals: pa.Table
    ) -> pa.Table:
        words = split_words(docs["text"])
        starts = _filter_repeated_starts(
            *self._extensions(words, words.hashes(), anchor_totals), window_totals
        )
        doc_indices = sizes_to_segment_ids(words.counts)[starts]

        # Merge adjacent or overlapping windows in the same document into a single span.
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (np.diff(starts) > self.window) | (np.diff(doc_indices) > 0)
        span_starts = starts[is_span_start]
        span_ends = starts[np.roll(is_span_start, -1)] + self.window
        doc_indices = doc_indices[is_span_start]

        doc_offsets = words.offsets[doc_indices]
        spans = pa.StructArray.from_arrays(
            [span_starts - doc_offsets, span_ends - doc_offsets], ["start", "end"]
        )
        columns = {
            "text": _remove_spans(
                docs["text"], words, span_starts, span_ends, doc_indices
            ),
            "n_words": words.counts,
            "n_removed": np.bincount(
                doc_indices, span_ends - span_starts, len(docs)
            ).astype(np.int64),
            "removed_spans": pa.ListArray.from_arrays(
                sizes_to_offsets(np.bincount(doc_indices, minlength=len(docs))), spans
            ),
            "others": docs["others"],
        }
        return pa.table(columns)

    def _anchors(
        self, words: TokenisedTexts, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of the anchors."""
        anchor_length = self.window - self.period + 1
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        candidate_counts = np.maximum(words.counts - anchor_length + 1, 0)
        starts = concat_ranges(words.offsets[:-1], candidate_counts)[
            in_cover[concat_ranges(0, candidate_counts) % self.period]
        ]
        return starts, hash_windows(word_hashes, starts, anchor_length)

    def _extensions(
        self, words: TokenisedTexts, word_hashes: np.ndarray, anchor_totals: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of the full-length windows that contain a shared anchor."""
        anchor_starts = _filter_repeated_starts(
            *self._anchors(words, word_hashes), anchor_totals
        )
        doc_indices = sizes_to_segment_ids(words.counts)[anchor_starts]
        min_starts = np.maximum(
            anchor_starts - self.period + 1, words.offsets[doc_indices]
        )
        max_starts = np.minimum(
            anchor_starts, words.offsets[doc_indices + 1] - self.window
        )
        is_valid = min_starts <= max_starts
        starts = np.flatnonzero(
            ranges_to_mask(
                min_starts[is_valid], max_starts[is_valid] + 1, len(word_hashes)
            )
        )
        return starts, hash_windows(word_hashes, starts, self.window)


def _filter_repeated_starts(
    starts: np.ndarray, hashes: np.ndarray, totals: pa.Table
) -> np.ndarray:
    """Return the start positions whose hash occurs more than once in the corpus."""
    _, hash_indices = np.unique(hashes, return_inverse=True)
    return starts[totals["total"].to_numpy()[hash_indices] > 1]


def _remove_spans(
    texts: pa.ChunkedArray,
    words: TokenisedTexts,
    span_starts: np.ndarray,
    span_ends: np.ndarray,
    doc_indices: np.ndarray,
) -> pa.Array:
    """Remove each span and its trailing whitespace, up to the next word or the end of the text."""
    text_bytes, byte_offsets = flatten_bytes(texts)
    span_byte_starts = words.starts[span_starts]
    span_byte_sizes = (
        np.minimum(
            np.append(words.starts, len(text_bytes))[span_ends],
            byte_offsets[doc_indices + 1],
        )
        - span_byte_starts
    )
    remaining_sizes = np.diff(byte_offsets) - np.bincount(
        doc_indices, span_byte_sizes, len(texts)
    ).astype(np.int64)
    remaining_texts = strings(
        np.delete(text_bytes, concat_ranges(span_byte_starts, span_byte_sizes)),
        sizes_to_offsets(remaining_sizes),
    )
    return remaining_texts.take(
        pa.array(np.arange(len(texts)), mask=texts.is_null().to_numpy())
    ).cast(pa.string())
