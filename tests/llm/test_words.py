"""Tests for batched word splitting and hashing, and for key counts across blocks. Texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchflow.llm.arrays import iter_text_slices
from matchflow.llm.blocks import DocumentBlocks, KeyCounts
from matchflow.llm.words import hash_strings, hash_windows, split_words
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words, words


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text(" \n\t\x0bab\x00é😀", max_size=40), max_size=6))
def test_split_words_matches_regex_and_hashes_without_collisions(texts):
    actual = split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words(text)]
    assert actual.strings().to_pylist() == expected
    assert actual.counts.tolist() == [len(words(text)) for text in texts]
    assert (
        actual.hashes().tolist()
        == hash_strings(pa.array(expected, pa.string())).tolist()
    )
    assert len(set(actual.hashes())) == len(set(expected))


def test_window_hashes_match_only_for_identical_windows():
    tokens = random.Random(1).choices("ab", k=3000)
    starts = np.arange(len(tokens) - 11)
    hashes = hash_windows(
        split_words(pa.array([" ".join(tokens)])).hashes(), starts, 12
    )
    windows = [tuple(tokens[start : start + 12]) for start in starts]
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes)))
        < len(windows)
    )


def test_slices_cover_every_text_exactly_once():
    texts = pa.array(EDGE_CASE_TEXTS)
    assert [
        text
        for text_slice in iter_text_slices(texts, 20)
        for text in texts[text_slice].to_pylist()
    ] == EDGE_CASE_TEXTS


@pytest.mark.parametrize("compress", [False, True])
def test_each_block_receives_global_counts_for_its_keys(spark, compress):
    rng = random.Random(2)
    texts = (
        [" ".join(generate_words(rng, 30)) for _ in range(60)]
        + ["the same text"] * 30
        + EDGE_CASE_TEXTS
    )

    def count_block_keys(docs):
        hashes, counts = np.unique(
            split_words(docs["text"]).hashes(), return_counts=True
        )
        return KeyCounts(hashes, hashes, counts)

    def attach_totals(docs, global_counts):
        block_words = split_words(docs["text"])
        _, first_indices = np.unique(block_words.hashes(), return_index=True)
        return pa.table(
            {
                "word": block_words.strings().take(first_indices).cast(pa.string()),
                "total": global_counts["total"],
            }
        )

    blocks = DocumentBlocks(
        documents(spark, texts), block_bytes=1500, compress=compress
    )
    counts_df = blocks.apply(
        attach_totals,
        "word string, total float",
        blocks.count_keys(count_block_keys, pa.uint64()),
    ).distinct()
    assert blocks.count > blocks.tasks
    assert_rows_equal(
        counts_df, Counter(word for text in texts for word in words(text)).items()
    )
