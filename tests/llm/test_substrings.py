"""Tests for repeated passage removal against brute-force window counts on synthetic texts."""

import random
from collections import Counter

import pytest

from matchflow.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words, words


def find_duplicate_positions(texts, window_size):
    windows = [
        [
            tuple(tokens[start : start + window_size])
            for start in range(len(tokens) - window_size + 1)
        ]
        for tokens in map(words, texts)
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    return [
        {
            start + i
            for start, window in enumerate(doc_windows)
            if counts[window] > 1
            for i in range(window_size)
        }
        for doc_windows in windows
    ]


def assert_removal_matches_brute_force(spark, texts, window_size):
    rows = sorted(
        remove_repeated_passages(
            documents(spark, texts), window_size, block_bytes=20_000
        ).collect()
    )
    for row, text, removed in zip(
        rows, texts, find_duplicate_positions(texts, window_size), strict=True
    ):
        assert {
            position for span in row.removed_spans for position in range(*span)
        } == removed
        assert words(row.text) == [
            word for position, word in enumerate(words(text)) if position not in removed
        ]
        assert (row.n_words, row.n_removed) == (len(words(text)), len(removed))
        assert removed or row.text == text


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_covers_generate_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_removes_window_length_passages_at_all_offset_pairs_and_keeps_shorter_ones(
    spark,
):
    rng = random.Random(5)
    texts = list(EDGE_CASE_TEXTS)
    for left_offset in range(21):
        for right_offset in range(21):
            passage = generate_words(rng, 35)
            texts += [
                " ".join(generate_words(rng, left_offset) + passage),
                "\n".join(
                    generate_words(rng, right_offset) + passage + generate_words(rng, 3)
                ),
            ]
        short_passage = generate_words(rng, 34)
        texts += [
            " ".join([f"{side}{left_offset}", *short_passage, f"{side}{left_offset}"])
            for side in "xy"
        ]
    assert_removal_matches_brute_force(spark, texts, 35)


@pytest.mark.parametrize("size", [1, 4, 13, 50])
def test_handles_overlapping_repeats_duplicate_documents_and_long_text(spark, size):
    rng = random.Random(size)
    shared_words = generate_words(rng, 90)
    long_doc_words = generate_words(rng, 30_000)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(40)]
    texts += [
        " ".join(
            generate_words(rng, 9)
            + shared_words[rng.randrange(30) : rng.randrange(60, 90)]
        )
        for _ in range(40)
    ]
    texts += [" ".join(generate_words(rng, 60))] * 30 + [
        "la " * 51,
        "lu " * 50,
        " ".join(long_doc_words + long_doc_words[7:70]),
        *EDGE_CASE_TEXTS,
    ]
    assert_removal_matches_brute_force(spark, texts, size)


def test_preserves_whitespace_and_passthrough_columns_with_any_name(spark):
    schema = (
        "block string, doc_id long, text string, N_WORDS string, others int, `a.b` int"
    )
    rows = [
        ("x", 1, "Keep\tthis\nA B C\nand  this ", "old", 1, 2),
        ("y", None, "A  B C", None, None, None),
    ]
    rows += [("z", 2, "d e f", "old", 3, 4)] * 2
    deduplicated_df = remove_repeated_passages(make_df(spark, schema, rows), 3).drop(
        "removed_spans"
    )
    expected = [
        ("x", 1, "Keep\tthis\nand  this ", 1, 2, 7, 3),
        ("y", None, "", None, None, 3, 3),
    ]
    assert_rows_equal(deduplicated_df, expected + [("z", 2, "", 3, 4, 3, 3)] * 2)


def test_text_shuffle_is_reused_across_all_three_passes(spark, sample_dir, capsys):
    deduplicated_df = remove_repeated_passages(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).select("n_removed")
    deduplicated_df.collect()
    deduplicated_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert final_plan.count("FileScan") == 1 and "ReusedExchange" in final_plan
