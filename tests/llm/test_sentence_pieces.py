"""Tests that lattice token IDs match SentencePiece and decode to the original text. Texts are synthetic."""

import random
import struct

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from matchflow.llm.datasets import PIECE_MODEL_FILE, resolve_tokenizer_path
from matchflow.llm.lattice import segment_words
from matchflow.llm.piece_models import PieceModel
from matchflow.llm.sentence_pieces import decode_pieces, encode_pieces
from matchflow.llm.token_counts import count_tokens
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words


@pytest.fixture(scope="module")
def model():
    return PieceModel(resolve_tokenizer_path(PIECE_MODEL_FILE))


def write_unigram_model(path, scores: dict[str, float]) -> PieceModel:
    """Write and load a minimal unigram model: <unk> followed by the given pieces, with no byte fallback."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [
        encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        for piece, score in scores.items()
    ]
    path.write_bytes(
        b"".join(
            encode_field(1, payload)
            for payload in [encode_field(1, b"<unk>") + b"\x18\x02", *pieces]
        )
    )
    return PieceModel(str(path))


def test_bpe_ids_match_sentencepiece_and_round_trip(spark, model):
    rng = random.Random(11)
    pieces = [piece.replace("▁", " ") for piece in model.ids]
    concatenated = ["".join(rng.choices(pieces, k=12)) for _ in range(300)]
    char_runs = [
        "".join(rng.choice(" -=a.*l0") * rng.randrange(40) for _ in range(4))
        for _ in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *concatenated,
        *char_runs,
        "q" + "er" * 200,
        " ".join(generate_words(rng, 5000)),
    ]
    encoded_df = encode_pieces(documents(spark, texts), model, block_bytes=30_000)
    expected = [
        (doc_id, model.processor.encode(text or ""), text or "")
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        encoded_df.withColumn("text", decode_pieces(col("ids"), model)), expected
    )


def test_lattice_segments_words_of_any_length(spark, model):
    rng = random.Random(13)
    alpha_pieces = [piece for piece in model.ids if piece.isascii() and piece.isalpha()]
    concatenated = "".join(rng.choices(alpha_pieces, k=4000))
    long_words = [
        *(concatenated[:size] for size in (254, 255, 256, 511, 512, 10_000)),
        "=" * 3000,
        "a" * 1000 + "🦩",
    ]
    actual_df = segment_words(
        make_df(spark, "word string", [(f"▁{word}",) for word in long_words]), model
    )
    assert_rows_equal(
        actual_df, [(f"▁{word}", model.processor.encode(word)) for word in long_words]
    )


def test_piece_table_is_small_enough_to_serialize_with_tasks(spark, model):
    single_row_df = model.piece_table(spark).agg(collect_list(F.struct("*")))
    (row,) = single_row_df._jdf.queryExecution().executedPlan().executeCollect()
    assert row.getSizeInBytes() < 300 * len(model.ids)


def test_unigram_ids_match_sentencepiece(spark, tmp_path):
    rng = random.Random(12)
    pieces = {
        "▁",
        *"abc",
        *(
            rng.choice(["", "▁"]) + "".join(rng.sample("abc", rng.randint(2, 3)))
            for _ in range(20)
        ),
    }
    model = write_unigram_model(
        tmp_path / "unigram.model",
        {piece: -rng.randrange(64, 999) / 64 for piece in sorted(pieces)},
    )
    texts = ["".join(rng.choices("aaabbbccc xy", k=size)) for size in range(80)] + [
        "abcba" * 200
    ]
    assert not model.is_bpe
    assert_rows_equal(
        encode_pieces(documents(spark, texts), model),
        enumerate(model.processor.encode(texts)),
    )
    counts_df = count_tokens(
        documents(spark, texts), str(tmp_path / "unigram.model")
    ).select("doc_id", "n_tokens")
    assert_rows_equal(counts_df, enumerate(map(len, model.processor.encode(texts))))


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark, model):
    rows = [(1, "a", "x", 1)] * 2 + [(None, None, None, None), (2, "", None, None)]
    docs_df = make_df(spark, "doc_id long, text string, ids string, block int", rows)
    encoded_df = encode_pieces(docs_df, model, block_bytes=40)
    assert_rows_equal(
        encoded_df, [(1, model.processor.encode("a"))] * 2 + [(None, []), (2, [])]
    )


def test_decode_handles_nulls_invalid_ids_and_truncated_utf8(spark, model):
    hello_ids = model.processor.encode("Hello")
    lead_byte_id = model.byte_ids[0xC3]
    cases = [
        (None, None),
        ([], ""),
        ([1, *hello_ids, None, -1, 10**6, 2], "Hello"),
        ([*hello_ids, lead_byte_id], "Hello�"),
    ]
    cases_df = make_df(spark, "ids array<int>, text string", cases)
    assert_rows_equal(cases_df.select("ids", decode_pieces(col("ids"), model)), cases)
