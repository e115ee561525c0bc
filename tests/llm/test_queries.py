"""Tests for the corpus queries on sample and empty tables."""

import html
import re
from pathlib import Path

import pytest

from matchflow.definitions import build_sql_definition
from matchflow.llm import queries
from matchflow.llm.datasets import read_corpus_table
from tests.compare import assert_rows_equal
from tests.llm.corpora import run_corpus_sql, write_corpus

QUERIES_WITH_SQL = {
    "quality_measures": queries.quality_rule_verdicts,
    "near_duplicate_components": queries.near_duplicate_components,
    "repeated_passage_removal": queries.repeated_passage_removal,
    "nearest_embeddings": queries.nearest_embeddings,
    "top_collocations": queries.top_collocations,
}
QUERIES_WITHOUT_SQL = (
    queries.packed_pieces,
    queries.sentence_piece_round_trip,
    queries.page_main_texts,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.document_token_counts,
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, sample_dir, name):
    expected = run_corpus_sql(sample_dir, build_sql_definition(name))
    assert_rows_equal(
        QUERIES_WITH_SQL[name](spark, sample_dir).select(expected.column_names),
        expected,
    )


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [
        (queries.toxicity_scores, "toxic", 0.95),
        (queries.quality_scores, "quality", 0.97),
    ],
)
def test_held_out_accuracy(spark, sample_dir, query, label, least):
    held_out_df = (
        query(spark, sample_dir)
        .filter("held_out")
        .join(read_corpus_table(spark, sample_dir, "labels"), "doc_id")
    )
    assert held_out_df.selectExpr(f"avg(int(predicted = {label}))").first()[0] >= least


@pytest.mark.parametrize(
    ("query", "label", "rejected", "least_recall"),
    [
        (queries.toxicity_scores, "toxic", 1, 0.85),
        (queries.quality_scores, "quality", 0, 0.97),
    ],
)
def test_held_out_recall_and_false_positive_rate(
    spark, sample_dir, query, label, rejected, least_recall
):
    large_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    held_out_df = (
        query(spark, large_sample_dir)
        .filter("held_out")
        .join(read_corpus_table(spark, large_sample_dir, "labels"), "doc_id")
    )
    rejection_rates = dict(
        held_out_df.selectExpr(label, f"int(predicted = {rejected}) AS out")
        .groupBy(label)
        .avg("out")
        .collect()
    )
    assert (
        rejection_rates[rejected] >= least_recall
        and rejection_rates[1 - rejected] <= 0.005
    )


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page: str) -> str:
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (row.page_id, extract_article(row.html))
        for row in read_corpus_table(spark, sample_dir, "pages").collect()
    ]
    assert_rows_equal(
        queries.page_main_texts(spark, sample_dir).select("page_id", "text"), expected
    )


@pytest.mark.parametrize("query", [*QUERIES_WITH_SQL.values(), *QUERIES_WITHOUT_SQL])
def test_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
