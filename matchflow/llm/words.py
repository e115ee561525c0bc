"""Vectorised word tokenisation and hashing for batches of texts.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
)

from matchflow.llm.arrays import flatten_bytes, sizes_to_offsets, concat_ranges, strings

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


def tokenise_column(text: Column) -> Column:
    """Split a text column into an array of words. Null text gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def sanitise_utf8(text_col: str) -> Column:
    """Make a text column safe to decode in Python: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(text_col), lit("")))


@dataclass(frozen=True)
class TokenisedTexts:
    """The words of a batch of texts, as byte ranges of `data`. Text `i` has words `offsets[i]` to `offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        byte_offsets = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        return strings(self.data, byte_offsets).take(2 * np.arange(len(self.starts)))

    def hashes(self) -> np.ndarray:
        return _hash_byte_ranges(self.data, self.starts, self.ends - self.starts)


def split_words(texts: pa.Array | pa.ChunkedArray) -> TokenisedTexts:
    data, text_offsets = flatten_bytes(texts)
    in_word = (data > 0x0D) & (data != 0x20) | (data < 0x09)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return TokenisedTexts(data, starts, ends, np.searchsorted(starts, text_offsets))


def normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing punctuation and whitespace."""
    return pc.utf8_lower(pc.ascii_trim(words, string.punctuation + string.whitespace))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values + np.uint64(_GAMMA)
    values ^= values >> 30
    values *= np.uint64(_FIRST_FACTOR)
    values ^= values >> 27
    values *= np.uint64(_SECOND_FACTOR)
    values ^= values >> 31
    return values


def hash_strings(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    return _hash_byte_ranges(data, offsets[:-1], np.diff(offsets))


def hash_windows(
    word_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """A 64-bit hash of each run of words, wherever it stands. The cost does not depend on the run's length."""
    powers = np.cumprod(np.full(len(word_hashes), _GAMMA, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(word_hashes), pow(_GAMMA, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(word_hashes * powers)]
    )
    return mix(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte range, reading it in eight-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)

    long_range_ids = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_range_ids] - 1) // 8
    range_ids = np.repeat(long_range_ids, extra_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
    chunks = (
        uint64_view[starts[range_ids] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - chunk_offsets, 8)]
    )
    hashes[long_range_ids] += np.add.reduceat(
        mix(mix(chunks) + chunk_offsets.astype(np.uint64)),
        sizes_to_offsets(extra_chunk_counts)[:-1],
    )
    return mix(hashes)
