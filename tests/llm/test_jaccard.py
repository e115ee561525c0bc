"""Tests for the Jaccard similarity join against a brute-force all-pairs reference on synthetic texts."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchflow.llm import jaccard
from matchflow.llm.shingles import overlap, suffix_filter_bound
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words, words


def shingles(text, size):
    tokens = [word.encode().lower() for word in words(text)]
    return frozenset(
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, 1))
        if tokens
    )


def find_similar_pairs_reference(shingle_sets, threshold):
    pairs = (
        (i, j, len(x & y), len(x | y))
        for (i, x), (j, y) in combinations(enumerate(shingle_sets), 2)
    )
    return [
        (i, j, n_common, n_common / n_union)
        for i, j, n_common, n_union in pairs
        if n_common and n_common >= threshold * n_union
    ]


def group_near_duplicates_reference(texts, threshold=Fraction(3, 4), shingle_size=5):
    shingle_sets, groups = [shingles(text, shingle_size) for text in texts], list(
        range(len(texts))
    )
    for i, j, _, _ in find_similar_pairs_reference(shingle_sets, threshold):
        low, high = sorted((groups[i], groups[j]))
        groups = (
            groups
            if low == high
            else [low if group == high else group for group in groups]
        )
    return [
        (doc_id, len(shingle_set), group)
        for doc_id, (shingle_set, group) in enumerate(zip(shingle_sets, groups))
    ]


def edited(rng, tokens, n_edits):
    tokens = list(tokens)
    for _ in range(n_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2)
        )
    return tokens


@pytest.fixture(scope="module")
def families():
    """Return near-duplicate clusters around the threshold, a transitive chain, and pairs exactly at and below it."""
    rng = random.Random(6)
    bases = [generate_words(rng, rng.randrange(20, 120)) for _ in range(8)]
    texts = [edited(rng, base, rng.randrange(6)) for base in bases for _ in range(20)]
    chain_words = generate_words(rng, 400)
    unique_words = [f"w{i}" for i in range(44)]
    texts += [
        chain_words[start : start + 80] for start in rng.sample(range(0, 300, 10), 30)
    ]
    texts += [
        unique_words,
        unique_words[:34],
        unique_words[::-1],
        unique_words[::-1][:33],
    ]
    return [*map(" ".join, texts), *EDGE_CASE_TEXTS, "TWO\nWORDS", "É", "é"]


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 90), min_size=1), st.sets(st.integers(0, 90), min_size=1))
def test_suffix_filter_has_no_false_negatives(x, y):
    n_common = len(x & y)
    arrays = [np.array(sorted(side)) for side in (x, y)]
    assert (overlap(*arrays, n_common), overlap(*arrays, n_common + 1)) == (
        n_common,
        None,
    )


def test_suffix_filter_prunes_sets_sharing_only_a_prefix():
    assert suffix_filter_bound(np.arange(100), np.r_[0:10, 500:590]) < 20


def test_groups_match_brute_force(spark, families):
    assert_rows_equal(
        jaccard.group_near_duplicates(documents(spark, families), block_bytes=30_000),
        group_near_duplicates_reference(families),
    )


@pytest.mark.parametrize(
    ("threshold", "size"), [(Fraction(3, 4), 5), (Fraction(3, 5), 2)]
)
def test_pairs_match_brute_force(spark, families, threshold, size):
    shingle_sets = [shingles(text, size) for text in families]
    class_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    actual = jaccard.find_similar_pairs(
        documents(spark, families), float(threshold), size
    )
    assert_rows_equal(
        actual.members, zip(range(len(shingle_sets)), map(len, shingle_sets), class_ids)
    )
    assert_rows_equal(
        actual.links,
        [
            pair
            for pair in find_similar_pairs_reference(shingle_sets, threshold)
            if set(pair[:2]) <= set(class_ids)
        ],
    )


def test_large_near_duplicate_cluster_verifies_few_pairs_and_each_only_once(
    spark, monkeypatch
):
    rng = random.Random(7)
    verified_pairs = []
    count_overlaps = jaccard.count_overlaps

    def count_overlaps_spy(pairs_df):
        verified_pairs.extend(pairs_df.select("x", "y").collect())
        return count_overlaps(pairs_df)

    base = generate_words(rng, 150)
    texts = [" ".join(edited(rng, base, 2)) for _ in range(500)] + [
        " ".join(base)
    ] * 200
    monkeypatch.setattr(jaccard, "count_overlaps", count_overlaps_spy)
    groups_df = jaccard.group_near_duplicates(documents(spark, texts))
    assert_rows_equal(groups_df.groupBy("component_id").count(), [(0, 700)])
    assert len(set(verified_pairs)) == len(verified_pairs) < 10 * 500


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = " ".join(generate_words(random.Random(8), 60))
    expected = [
        (2, text, "a", 1),
        (3, None, "b", 2),
        (4, None, None, None),
        (None, "no id", "c", 3),
    ]
    duplicates = [
        (2, text, "z", 1),
        (5, f"{text} more", "d", 4),
        (None, text.upper(), "e", 5),
        (3, None, "b", 2),
    ]
    docs_df = make_df(
        spark, "doc_id long, text string, key string, row int", duplicates + expected
    )
    assert_rows_equal(jaccard.drop_near_duplicates(docs_df), expected)
