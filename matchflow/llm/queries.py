"""Queries that run each corpus operator over its full input table. Each takes `(spark, data_dir)`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    lit,
    sha2,
    size,
)

from matchflow.llm.collocations import rank_collocations
from matchflow.llm.datasets import (
    BYTE_BPE_FILE,
    PIECE_MODEL_FILE,
    read_corpus_table,
    resolve_tokenizer_path,
    read_training_labels,
)
from matchflow.llm.html_text import extract_main_text
from matchflow.llm.jaccard import group_near_duplicates
from matchflow.llm.packing import pack_by_retrieval
from matchflow.llm.phrase_counts import frequent_phrases
from matchflow.llm.piece_models import PieceModel
from matchflow.llm.quality_model import (
    QUALITY_THRESHOLD,
    fit_quality_model,
    score_quality,
)
from matchflow.llm.quality_rules import BASE_RULES, apply_quality_rules
from matchflow.llm.sentence_pieces import decode_pieces, encode_pieces
from matchflow.llm.substrings import remove_repeated_passages
from matchflow.llm.token_counts import count_tokens
from matchflow.llm.toxicity import (
    TOXICITY_THRESHOLD,
    fit_toxicity_model,
    score_toxicity,
)
from matchflow.llm.training import is_held_out
from matchflow.llm.vector_search import quantise_vectors, top_k_inner_products
from matchflow.llm.words import tokenise_column
from matchflow.sources.files import spread


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it is too short or too repetitive, and the result of all rules."""
    evaluated_df = apply_quality_rules(_read_documents(spark, data_dir))
    base_failed = arrays_overlap(
        "broken_rules", lit([rule.name for rule in BASE_RULES])
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select(
        "doc_id",
        *metric_columns,
        base_failed.alias("base_failed"),
        "kept",
        "broken_rules",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    packed_df = pack_by_retrieval(
        docs, resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    )
    checksum = crc32("token_bytes").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and the text they decode to."""
    model = PieceModel(resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    encoded_df = encode_pieces(read_corpus_table(spark, data_dir, "documents"), model)
    return encoded_df.withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "decoded": decode_pieces(col("ids"), model),
        }
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using five-word shingles and a Jaccard similarity of at least 0.75."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return each document's word counts and a hash of the remaining words."""
    deduplicated_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(array_join(tokenise_column(col("text")), " "), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = spread(read_corpus_table(spark, data_dir, "pages"), "page_id")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training split and return each document's probability of being toxic."""
    docs = _read_documents(spark, data_dir)
    model = fit_toxicity_model(docs, read_training_labels(spark, data_dir))
    return _select_predictions(score_toxicity(docs, model), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training split and return each document's probability of being high quality."""
    docs = _read_documents(spark, data_dir)
    model = fit_quality_model(docs, read_training_labels(spark, data_dir))
    return _select_predictions(score_quality(docs, model), QUALITY_THRESHOLD)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 50, return the top five other vectors by quantised inner product."""
    vectors = quantise_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language among two- to five-word phrases occurring at least 100 times.

    `a` is the phrase count, `l` and `r` are the counts of the left and right parts of its weakest split, and `n`
    is the language's total word count.
    """
    phrases = frequent_phrases(
        read_corpus_table(spark, data_dir, "documents"), least_count=100, most_words=5
    )
    count_exprs = (
        "count AS a",
        "head_count AS l",
        "tail_count AS r",
        "word_count AS n",
    )
    return rank_collocations(phrases, top=2000).selectExpr(
        "lang", "rank", "phrase", *count_exprs, "score"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 1,024-token sequence length."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts_df = count_tokens(docs, resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    return counts_df.withColumn("over_limit", col("n_tokens") > 1024)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        "doc_id",
    )


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
