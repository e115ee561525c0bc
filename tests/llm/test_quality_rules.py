"""Tests for quality metrics against a Python reference, and for quality rules on synthetic good and bad texts."""

import random
from collections import Counter

from matchflow.llm.quality_rules import QualityRule, apply_quality_rules
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words, words


def compute_reference_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(3)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "# "], [9, 5, 2, 1], k=size))
        for size in range(60)
    ]
    long_doc_words = generate_words(rng, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a " * 8,
        "a " * 9,
        " ".join(long_doc_words + long_doc_words[:20]),
    ]
    result_df = apply_quality_rules(documents(spark, texts))
    metrics_df = result_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_rows_equal(
        metrics_df,
        [
            (doc_id, *compute_reference_metrics(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_each_default_rule_flags_only_its_target_defect(spark):
    clean_words = generate_words(random.Random(4), 120)
    text_by_rule = {
        None: " ".join(clean_words),
        "too_short": " ".join(clean_words[:19]),
        "repeated_phrases": " ".join(clean_words + clean_words[:30]),
        "word_length": " ".join(
            word if len(word) < 4 else word * 6 for word in clean_words
        ),
        "symbols": " | ".join(clean_words),
        "capitals": " ".join(clean_words).upper(),
        "few_stop_words": " ".join(word for word in clean_words if len(word) > 3),
        "duplicate_lines": " ".join(clean_words) + "\nShare this" * 4,
        "short_lines": "\n".join(clean_words),
    }
    result_df = apply_quality_rules(documents(spark, text_by_rule.values())).select(
        "broken_rules", "kept"
    )
    assert_rows_equal(
        result_df, [([name], False) if name else ([], True) for name in text_by_rule]
    )


def test_custom_rules_and_stop_words_with_column_name_collisions_and_duplicate_rows(
    spark,
):
    rows = [(None, "Ja, ja c++ nej", "x", 1, 2)] * 2 + [
        (1, "nej", "y", 3, 4),
        (2, None, None, None, None),
    ]
    docs_df = make_df(
        spark, "doc_id long, text string, KEPT string, n_words int, `a.b` int", rows
    )
    result_df = apply_quality_rules(
        docs_df,
        [QualityRule("stop", "n_stop_words", per="n_words", least=0.75)],
        ["ja", "c++"],
    )
    assert result_df.columns[:4] == ["doc_id", "text", "a.b", "n_words"]
    assert_rows_equal(
        result_df.select("`a.b`", "n_stop_words", "kept"),
        [(2, 3, True)] * 2 + [(4, 0, False), (None, 0, True)],
    )


def test_filtered_plan_has_no_shuffle_python_udf_or_recomputed_metrics(
    spark, sample_dir, capsys
):
    result_df = apply_quality_rules(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    result_df.filter("kept").explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "Exchange" not in plan
        and "Python" not in plan
        and plan.count("AS n_words") <= 1
    )
    assert "regexp" not in "".join(
        line for line in plan.splitlines() if line.startswith("Condition")
    )
