"""Tests for token counts against the tokenizer libraries. Texts are synthetic, and some are deliberately malformed."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from matchflow.llm.datasets import (
    BYTE_BPE_FILE,
    PIECE_MODEL_FILE,
    resolve_tokenizer_path,
)
from matchflow.llm.pre_tokens import PreTokenizer
from matchflow.llm.token_counts import count_tokens
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words

EDGE_CASE_FRAGMENTS = [
    *"'stremldvS 1.\n\t\xa0\x85\x1c²é日",
    "'ll",
    "'re",
    "  ",
    "<|",
    "|>",
]
SPECIAL_TOKEN_TEXTS = [
    "<|endoftext|>",
    "a  <|endoftext|><|endoftext|>'s <|endoftext| <|startoftext|>",
    "<|ENDOFTEXT|> ",
]


@pytest.fixture(scope="module")
def splitter(spark):
    return PreTokenizer.load(spark, resolve_tokenizer_path(BYTE_BPE_FILE))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=12
        ).map("".join),
        min_size=1,
    )
)
def test_pre_tokens_match_tokenizers_library(splitter, texts):
    pre_tokenize = splitter.tokenizer.value.pre_tokenizer.pre_tokenize_str
    expected = [
        [text[start:end] for _, (start, end) in pre_tokenize(text)] for text in texts
    ]
    actual = splitter.split(pa.array(texts, pa.string()))
    assert actual.strings.to_pylist() == sum(
        expected, []
    ) and actual.counts.tolist() == list(map(len, expected))


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_counts_match_tokenizers_library(spark, name):
    rng = random.Random(31)
    texts = [
        *EDGE_CASE_TEXTS,
        *SPECIAL_TOKEN_TEXTS,
        *(" ".join(generate_words(rng, size)) for size in [30] * 40 + [20_000]),
    ]
    texts += ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=40)) for _ in range(100)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    encode = Tokenizer.from_file(resolve_tokenizer_path(name)).encode
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(
        count_tokens(
            make_df(spark, "doc_id long, text string", rows),
            resolve_tokenizer_path(name),
            10_000,
        ),
        expected,
    )


def test_counts_match_sentencepiece(spark):
    rng = random.Random(32)
    path = resolve_tokenizer_path(PIECE_MODEL_FILE)
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> a </s><unk>",
        "  ▁two  spaces ",
        "𝔘𝔫😀",
        "e" * 10_000,
        " ".join(generate_words(rng, 20_000)),
    ]
    texts += ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=40)) for _ in range(100)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    encode = SentencePieceProcessor(model_file=path).encode
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    docs_df = make_df(spark, "doc_id long, text string", rows)
    assert_rows_equal(count_tokens(docs_df, path, 10_000), expected)
    assert_rows_equal(
        count_tokens(documents(spark, [None, ""]), path), [(0, 0, 0), (1, 0, 0)]
    )
    assert count_tokens(docs_df.limit(0), path).isEmpty()


def test_each_distinct_pre_token_is_encoded_once(spark, monkeypatch):
    encoded_count = spark.sparkContext.accumulator(0)
    count_pieces = PreTokenizer.count_pieces

    def count_pieces_spy(pre_tokenizer, pre_tokens):
        encoded_count.add(len(pre_tokens))
        return count_pieces(pre_tokenizer, pre_tokens)

    monkeypatch.setattr(PreTokenizer, "count_pieces", count_pieces_spy)
    counts_df = count_tokens(
        documents(spark, ["the cat and the cat"] * 200),
        resolve_tokenizer_path(BYTE_BPE_FILE),
        2000,
    )
    assert [row.n_tokens for row in counts_df.collect()] == [
        5
    ] * 200 and encoded_count.value == 4


def test_handles_column_name_collisions_invalid_utf8_and_empty_input(spark):
    path = resolve_tokenizer_path(BYTE_BPE_FILE)
    docs_df = spark.sql(
        "SELECT 'a' AS doc_id, string(x'6869FF') AS text, 'x' AS n_tokens, 'y' AS block, 7 AS n_bytes"
    )
    assert_rows_equal(
        count_tokens(docs_df, path),
        [("a", 3, len(Tokenizer.from_file(path).encode("hi�")))],
    )
    assert_rows_equal(
        count_tokens(documents(spark, [None, ""]), path), [(0, 0, 0), (1, 0, 0)]
    )
    assert count_tokens(docs_df.limit(0), path).isEmpty()


def test_rejects_tokenizer_that_crosses_pre_token_boundaries(spark, tmp_path):
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path(BYTE_BPE_FILE)).read_text(encoding="utf-8")
    )
    tokenizer_config["added_tokens"][0]["rstrip"] = True
    (tmp_path / "stripping.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="wherever it stands"):
        count_tokens(documents(spark, ["a"]), str(tmp_path / "stripping.json"))
