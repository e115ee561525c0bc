"""Compute exact counts of a corpus's frequent phrases without materializing the rare ones as strings.

Nearly all n-grams occur only once, so each is first reduced to a Rabin-Karp fingerprint (the difference of two prefix
polynomials over its block's words) and shuffled with its count and a pointer to one occurrence. Buckets sum the
counts by fingerprint and return the pointers of the candidates that reach the threshold. Only those candidates are
read from the text and recounted by exact string.

Hash collisions therefore do not affect the result. Within a block, occurrences share a pointer only after their words
have been compared. Across blocks, a collision can only inflate a total, which the exact recount corrects.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from matchflow.llm.arrays import (
    to_binary_array,
    distinct,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    sort_hashes,
    combine_chunks,
)
from matchflow.llm.blocks import BLOCK_BYTES, DocumentBlocks
from matchflow.llm.staging import staged_steps
from matchflow.llm.words import (
    hash_strings,
    hash_windows,
    mix,
    sanitise_utf8,
    split_words,
)
from matchflow.operators.checkpoints import checkpoint

UNKNOWN_LANGUAGE = "und"
# Phrases never span these characters.
PHRASE_DELIMITERS = ".,;:!?\n\x0b\x0c\r"

_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + PHRASE_DELIMITERS).encode(),
    (string.ascii_lowercase + "\n" * len(PHRASE_DELIMITERS)).encode(),
)
# A fingerprint's upper half selects the bucket, so only the lower half is shuffled. `start` and `words` form the pointer.
_NGRAM_SCHEMA = pa.schema(
    {
        "fingerprint": pa.uint32(),
        "count": pa.int32(),
        "start": pa.int32(),
        "words": pa.uint8(),
    }
)
_PHRASE_COUNT_SCHEMA = pa.schema(
    {"lang": pa.large_string(), "phrase": pa.large_string(), "count": pa.int32()}
)


def frequent_phrases(
    docs: DataFrame,
    least_count: int = 100,
    most_words: int = 5,
    passes: int = 2,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find every `phrase` of up to `most_words` words that occurs at least `least_count` times within a `lang`.

    Returns `lang`, `phrase` and its exact `count`, including overlapping occurrences. ASCII letters are lowercased,
    words are split on spaces and tabs and joined with a single space, and `PHRASE_DELIMITERS` end a phrase. The empty
    phrase holds the total word count.

    Every row is counted, including duplicates and rows with a null `doc_id`. A null text is treated as empty and a null
    language as `und`. A very long text gets its own block and needs about 30 times its size in memory.

    Args:
        passes: Number of passes to distribute the phrase lengths over. More passes need proportionally less scratch
            disk. The passes run eagerly.
    """
    if least_count < 1 or passes < 1 or not 1 <= most_words <= 255:
        raise ValueError(
            "least_count and passes must be positive, and most_words from 1 to 255"
        )
    lang = make_valid_utf8(coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)))
    texts_df = docs.select(
        "doc_id", lang.alias("lang"), sanitise_utf8("text").alias("text")
    )
    blocks = DocumentBlocks(texts_df, block_bytes, compress=True)

    def count_phrases(lengths: Sequence[int]) -> DataFrame:
        ngrams = blocks.ask(partial(_emit_ngrams, lengths), _NGRAM_SCHEMA)
        candidates = blocks.sift(ngrams, partial(_may_be_frequent, least_count))
        phrases = blocks.ask(
            partial(_spell, 1 in lengths), _PHRASE_COUNT_SCHEMA, candidates
        )
        count_exact = partial(_count_frequent_phrases, least_count)
        return blocks.gather(
            phrases, count_exact, "lang string, phrase string, count long"
        ).drop("bucket")

    with staged_steps(docs.sparkSession) as stage:
        pass_dfs = [
            stage(count_phrases(range(pass_idx + 1, most_words + 1, passes)))
            for pass_idx in range(min(passes, most_words))
        ]
        return checkpoint(reduce(DataFrame.union, pass_dfs))


class _BlockWords:
    """A block's lowercased `words`, each with its language and the length (`reach`) of the longest phrase starting there."""

    def __init__(self, docs: pa.Table) -> None:
        # Rows that differ only in language must have a deterministic order every time the block is read.
        docs = docs.sort_by("lang")
        data, text_offsets = flatten_bytes(docs["text"])
        normalized = np.frombuffer(
            data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        word_spans = split_words(to_binary_array(normalized, text_offsets))
        self.words = word_spans.strings()
        self.langs, doc_lang_ids = distinct(combine_chunks(docs["lang"]))
        self.lang_of = np.repeat(doc_lang_ids, word_spans.counts)
        boundaries = np.sort(
            np.append(np.flatnonzero(normalized == ord("\n")), text_offsets)
        )
        segment_starts = np.searchsorted(word_spans.starts, boundaries)
        self.reach = np.repeat(segment_starts[1:], np.diff(segment_starts)) - np.arange(
            len(self.words)
        )


def _emit_ngrams(lengths: Sequence[int], docs: pa.Table) -> tuple[np.ndarray, list]:
    """Emit a fingerprint, count and pointer for the block's n-grams of the given lengths, sorted by fingerprint."""
    block = _BlockWords(docs)
    vocabulary, word_ids = distinct(block.words)
    coefficients = mix(
        hash_strings(vocabulary)[word_ids] + hash_strings(block.langs)[block.lang_of]
    )
    starts_by_length = [
        np.flatnonzero(block.reach >= length).astype(np.int32) for length in lengths
    ]
    starts = np.concatenate(starts_by_length)
    sizes = np.repeat(np.uint8(lengths), [len(group) for group in starts_by_length])
    fingerprints = hash_windows(coefficients, starts, sizes)

    routing_keys, order = sort_hashes(fingerprints)
    starts, sizes = starts[order], sizes[order]
    word_lang_keys = word_ids.astype(np.int64) * len(block.langs) + block.lang_of
    duplicates = (
        np.flatnonzero(
            (routing_keys[1:] == routing_keys[:-1]) & (sizes[1:] == sizes[:-1])
        )
        + 1
    )
    for position in range(max(lengths)):
        offsets = np.minimum(position, sizes[duplicates] - 1)
        duplicates = duplicates[
            word_lang_keys[starts[duplicates] + offsets]
            == word_lang_keys[starts[duplicates - 1] + offsets]
        ]

    first_indices = np.delete(np.arange(len(starts)), duplicates)
    counts = np.diff(first_indices, append=len(starts)).astype(np.int32)
    return routing_keys[first_indices], [
        fingerprints[order[first_indices]].astype(np.uint32),
        counts,
        starts[first_indices],
        sizes[first_indices],
    ]


def _may_be_frequent(least_count: int, sightings: pa.Table) -> np.ndarray:
    _, group_ids = distinct(combine_chunks(sightings["fingerprint"]))
    return (
        np.bincount(group_ids, sightings["count"].to_numpy())[group_ids] >= least_count
    )


def _spell(
    with_word_counts: bool, docs: pa.Table, sightings: pa.Table
) -> tuple[np.ndarray, list]:
    """Resolve n-gram pointers to phrase strings, optionally adding each language's word count as the empty phrase."""
    block = _BlockWords(docs)
    starts, sizes, counts = (
        sightings[name].to_numpy().astype(np.int64)
        for name in ("start", "words", "count")
    )
    lang_ids = block.lang_of[starts]
    words = block.words.take(concat_ranges(starts, sizes))
    if with_word_counts:
        word_counts = np.bincount(block.lang_of)
        lang_ids = np.append(lang_ids, np.arange(len(word_counts)))
        counts = np.append(counts, word_counts)
        sizes = np.append(sizes, np.zeros_like(word_counts))
    phrases = pc.binary_join(
        pa.LargeListArray.from_arrays(sizes_to_offsets(sizes), words),
        pa.scalar(" ", words.type),
    )
    routing_keys, order = sort_hashes(hash_strings(phrases))
    return routing_keys, [
        block.langs.take(lang_ids[order]),
        phrases.take(order),
        counts[order],
    ]


def _count_frequent_phrases(least_count: int, spellings: pa.Table) -> pa.Table:
    totals = spellings.group_by(["lang", "phrase"], use_threads=False).aggregate(
        [("count", "sum")]
    )
    frequent = totals.filter(pc.greater_equal(totals["count_sum"], least_count))
    key_columns = [frequent[name].cast(pa.string()) for name in ("lang", "phrase")]
    return pa.table(
        [*key_columns, frequent["count_sum"]], names=["lang", "phrase", "count"]
    )
