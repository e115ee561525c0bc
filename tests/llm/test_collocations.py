"""Test phrase counts and collocation ranks against reference implementations. All texts are synthetic."""

import random
import re
import string
from collections import Counter

import pytest

from matchflow.llm import phrase_counts, words
from matchflow.llm.collocations import rank_collocations
from matchflow.llm.phrase_counts import frequent_phrases
from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words

DOCUMENTS_SCHEMA = "doc_id long, lang string, text string"
PHRASES_SCHEMA = "lang string, phrase string, count long"
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_corpus_rows() -> list[tuple]:
    rng = random.Random(30)
    phrases = [
        "New York",
        "new\tYORK  city hall",
        "salt and pepper",
        "ÉTÉ été 😀 ￮",
        "a b c d e f g",
        "no\xa0break it",
    ]
    texts = [
        " ".join(rng.choice([*phrases, *generate_words(rng, 12)]) for _ in range(30))
        for _ in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS * 4,
        "la " * 20_000,
        *(f"left{delimiter}right " * 5 for delimiter in ".,;:!?\n\x0b\x0c\r"),
    ]
    rows = [
        (doc_id, rng.choice(["en", "en", "fr", "und", None]), text)
        for doc_id, text in enumerate(texts)
    ]
    return (
        rows
        + rows[:3]
        + [(None, lang, "same id same text") for lang in ("en", "fr") for _ in range(4)]
    )


def count_phrases_reference(
    rows: list[tuple], min_count: int, max_words: int
) -> dict[tuple[str, str], int]:
    counts = Counter()
    for _, lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWERCASE_TABLE)
        ):
            tokens = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(tokens)):
                ends = range(start, min(start + max_words, len(tokens)) + 1)
                counts.update(
                    (lang or "und", " ".join(tokens[start:end])) for end in ends
                )
    return {key: count for key, count in counts.items() if count >= min_count}


def rank_phrases_reference(
    counts: dict[tuple[str, str], int], top_k: int, nested_percent: int
) -> list[tuple]:
    scored = []
    for (lang, phrase), count in counts.items():
        enclosing_counts = (
            n
            for (other_lang, other), n in counts.items()
            if other_lang == lang and f" {phrase} " in f" {other} "
        )
        if (
            " " not in phrase
            or sum(100 * n >= nested_percent * count for n in enclosing_counts) > 1
        ):
            continue
        tokens, total = phrase.split(" "), counts[lang, ""]
        splits = range(1, len(tokens))
        split_counts = [
            (k, counts[lang, " ".join(tokens[:k])], counts[lang, " ".join(tokens[k:])])
            for k in splits
        ]
        score, split, head, tail = min(
            (1000 * count * total // (head * tail), k, head, tail)
            for k, head, tail in split_counts
        )
        scored.append((lang, phrase, count, head, tail, total, split, score))
    scored.sort(key=lambda row: (-row[-1], -row[2], row[1].encode()))
    by_language = (
        [row for row in scored if row[0] == lang][:top_k]
        for lang in {row[0] for row in scored}
    )
    return [
        (row[0], rank, *row[1:])
        for lang_rows in by_language
        for rank, row in enumerate(lang_rows, 1)
    ]


@pytest.mark.parametrize(("least", "most_words", "passes"), [(4, 5, 2), (1, 2, 3)])
def test_phrase_counts_match_reference(spark, least, most_words, passes):
    phrases_df = frequent_phrases(
        make_df(spark, DOCUMENTS_SCHEMA, make_corpus_rows()),
        least,
        most_words,
        passes,
        block_bytes=8000,
    )
    assert_rows_equal(
        phrases_df,
        [
            (*key, count)
            for key, count in count_phrases_reference(
                make_corpus_rows(), least, most_words
            ).items()
        ],
    )


def test_hash_collisions_do_not_affect_counts(spark, monkeypatch):
    hash_windows, mix = words.hash_windows, words.mix
    monkeypatch.setattr(
        phrase_counts, "hash_windows", lambda *args: mix(hash_windows(*args) % 7)
    )
    phrases_df = frequent_phrases(
        make_df(spark, DOCUMENTS_SCHEMA, make_corpus_rows()),
        4,
        passes=1,
        block_bytes=8000,
    )
    assert_rows_equal(
        phrases_df,
        [
            (*key, count)
            for key, count in count_phrases_reference(make_corpus_rows(), 4, 5).items()
        ],
    )


def test_materializes_text_only_for_frequent_phrases(spark, monkeypatch):
    materialized_count = spark.sparkContext.accumulator(0)
    materialize = phrase_counts._spell

    def count_and_materialize(with_word_counts, docs, occurrences):
        materialized_count.add(len(occurrences))
        return materialize(with_word_counts, docs, occurrences)

    monkeypatch.setattr(phrase_counts, "_spell", count_and_materialize)
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, "en", f"first{n} salt and pepper last{n}") for n in range(500)],
    )
    assert (
        frequent_phrases(docs_df, passes=1).count() == 7
        and materialized_count.value == 6
    )


@pytest.mark.parametrize(("top", "nested_percent"), [(2000, 100), (3, 60)])
def test_collocation_ranks_match_reference(spark, top, nested_percent):
    counts = count_phrases_reference(make_corpus_rows(), 4, 5)
    phrases_df = make_df(
        spark, PHRASES_SCHEMA, [(*key, count) for key, count in counts.items()]
    )
    assert_rows_equal(
        rank_collocations(phrases_df, top, nested_percent),
        rank_phrases_reference(counts, top, nested_percent),
    )


def test_scores_are_exact_beyond_64_bits_and_ties_break_by_byte_order(spark):
    large_count = 10**15 + 7
    counts = {
        "": 3 * large_count - 1,
        "a": large_count,
        "😀": large_count,
        "￮": large_count,
        "a 😀": large_count,
        "a ￮": large_count,
    }
    ranked_df = rank_collocations(
        make_df(spark, PHRASES_SCHEMA, [("en", *pair) for pair in counts.items()])
    )
    assert collect_rows(ranked_df.orderBy("rank").select("phrase", "score")) == [
        ("a ￮", 2999),
        ("a 😀", 2999),
    ]


def test_handles_column_name_collisions_texts_without_words_and_empty_input(spark):
    schema = f"{DOCUMENTS_SCHEMA}, block string, phrase int, count int"
    docs_df = make_df(
        spark,
        schema,
        [
            (1, "en", "a b", "x", 1, 2),
            (2, "de", "...", "x", 1, 2),
            (3, "fr", None, "x", 1, 2),
        ],
    )
    assert_rows_equal(
        rank_collocations(frequent_phrases(docs_df, 1)),
        [("en", 1, "a b", 1, 1, 1, 2, 1, 2000)],
    )
    assert (
        frequent_phrases(docs_df.filter("doc_id > 1"), 1).isEmpty()
        and frequent_phrases(docs_df.limit(0)).isEmpty()
    )
    with pytest.raises(ValueError, match="least_count"):
        frequent_phrases(docs_df, 0)
