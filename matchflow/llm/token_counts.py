"""Count tokens per document without materialising token sequences.

A text's token count is the sum of its pre-tokens' piece counts, and a corpus has few distinct pre-tokens relative
to its size. Each distinct pre-token is therefore tokenised once, in its hash bucket. The piece count is sent back
to the blocks containing that pre-token, which join it to their per-document pre-token frequencies and sum.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length, zeroifnull

from matchflow.llm.arrays import (
    count_pairs,
    distinct,
    invert_permutation,
    sizes_to_segment_ids,
    sort_hashes,
    combine_chunks,
)
from matchflow.llm.blocks import BLOCK_BYTES, DocumentBlocks
from matchflow.llm.piece_models import PieceModel
from matchflow.llm.piece_words import PieceWordSplitter
from matchflow.llm.pre_tokens import PreTokenizer
from matchflow.llm.words import hash_strings, sanitise_utf8

Splitter = PreTokenizer | PieceWordSplitter


def count_tokens(
    docs: DataFrame, tokenizer_path: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's `doc_id` with the `n_bytes` and `n_tokens` of its full `text`.

    `tokenizer_path` points to a SentencePiece `.model` file or a `tokenizers` file, and is read on the driver.
    Counts match the corresponding library's without added tokens, truncation or padding. A special token that appears
    literally in a text therefore counts as one token for `tokenizers`, and as ordinary text for SentencePiece.

    Null or empty text has zero bytes and tokens, and invalid UTF-8 is counted as U+FFFD. Duplicate rows and null
    ids are preserved. A very long text gets its own block and needs about 30 times its size in memory.
    """
    splitter = _load_splitter(docs.sparkSession, tokenizer_path)
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    input_df = docs.select(
        "doc_id", n_bytes.alias("n_bytes"), sanitise_utf8("text").alias("text")
    )
    blocks = DocumentBlocks(input_df, block_bytes, compress=True)

    requests = blocks.ask(
        partial(_emit_pre_tokens, splitter), pa.schema({"pre_token": pa.large_string()})
    )
    responses = blocks.answer(
        requests, partial(_count_pieces, splitter), pa.schema({"pieces": pa.int32()})
    )
    schema = f"doc_id {dict(input_df.dtypes)['doc_id']}, n_bytes long, n_tokens long"
    return blocks.apply(partial(_sum_token_counts, splitter), schema, responses)


def _load_splitter(spark: SparkSession, path: str) -> Splitter:
    return (
        PieceWordSplitter.of(spark, PieceModel(path))
        if path.endswith(".model")
        else PreTokenizer.load(spark, path)
    )


def _emit_pre_tokens(splitter: Splitter, docs: pa.Table) -> tuple[np.ndarray, list]:
    vocabulary, _ = distinct(splitter.split(docs["text"]).strings)
    hashes, order = sort_hashes(hash_strings(vocabulary))
    return hashes, [vocabulary.take(order)]


def _count_pieces(splitter: Splitter, questions: pa.Table) -> list:
    vocabulary, vocab_indices = distinct(combine_chunks(questions["pre_token"]))
    return [splitter.count_pieces(vocabulary)[vocab_indices]]


def _sum_token_counts(
    splitter: Splitter, docs: pa.Table, answers: pa.Table
) -> pa.Table:
    split_result = splitter.split(docs["text"])
    vocabulary, vocab_indices = distinct(split_result.strings)
    _, request_order = sort_hashes(hash_strings(vocabulary))
    piece_counts = answers["pieces"].to_numpy()[invert_permutation(request_order)]
    doc_indices, pre_token_indices, frequencies = count_pairs(
        sizes_to_segment_ids(split_result.counts), vocab_indices
    )
    n_tokens = (
        np.bincount(
            doc_indices, frequencies * piece_counts[pre_token_indices], len(docs)
        ).astype(np.int64)
        + split_result.special_counts
    )
    return docs.select(["doc_id", "n_bytes"]).append_column(
        "n_tokens", pa.array(n_tokens)
    )
