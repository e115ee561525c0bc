"""Tests that sequence packing emits every token exactly once and groups related documents. Texts are synthetic."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from matchflow.llm import bm25, chains, corpus_index, packing
from matchflow.llm.arrays import count_pairs
from matchflow.llm.bm25 import (
    MAX_DOC_NUMBER,
    TopKHits,
    CorpusStats,
    QueryBatch,
    ShardIndex,
)
from matchflow.llm.corpus_index import CorpusIndex
from matchflow.llm.datasets import BYTE_BPE_FILE, resolve_tokenizer_path
from matchflow.llm.packing import assemble_sequences, pack_by_retrieval
from tests.builders import make_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words


def get_token_ids(row):
    return np.frombuffer(row.token_bytes, "<u4").tolist()


def test_pieces_match_tokenizer_ids_and_fill_sequences(spark):
    rng = random.Random(9)
    random_texts = [
        "".join(rng.choices([*"  \n\ta1.'s\xa0\x85 　é", "<|endoftext|>"], k=30))
        for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *(" ".join(generate_words(rng, size)) for size in (*range(80), 20_000)),
    ]
    packed_df = pack_by_retrieval(
        documents(spark, texts),
        resolve_tokenizer_path(BYTE_BPE_FILE),
        64,
        shard_bytes=60_000,
    )
    packed_df = packed_df.checkpoint()
    pieces = packed_df.collect()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))

    tokens_by_doc = defaultdict(list)
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.length) == (
            len(tokens_by_doc[piece.doc_id]),
            len(get_token_ids(piece)),
        )
        tokens_by_doc[piece.doc_id] += get_token_ids(piece)
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert tokens_by_doc == dict(enumerate(expected))

    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (piece.offset, piece.doc_tokens) == (
            len(sequences[piece.sequence_id]),
            len(tokens_by_doc[piece.doc_id]),
        )
        sequences[piece.sequence_id] += get_token_ids(piece)
    chain_ids = {sequence_id >> 32 for sequence_id in sequences}
    assert len(chain_ids) > 1 and max(map(len, sequences.values())) == 64
    assert sum(len(ids) < 64 for ids in sequences.values()) <= len(chain_ids)
    assert {
        row.sequence_id: get_token_ids(row)
        for row in assemble_sequences(packed_df).collect()
    } == sequences


def test_most_sequences_contain_a_single_topic(spark):
    rng = random.Random(10)
    topics = [
        [f"{letter * 2}{suffix}" for suffix in "abcdefghijklmnop"]
        for letter in "qrstuv"
    ]
    texts = [
        " ".join(rng.choices(topics[doc_id % 6] + ["the"] * 8, k=20))
        for doc_id in range(300)
    ]
    packed_df = pack_by_retrieval(
        documents(spark, texts), resolve_tokenizer_path(BYTE_BPE_FILE), 128
    )
    topic_counts = Counter(
        len({doc_id % 6 for doc_id in row.doc_ids})
        for row in assemble_sequences(packed_df).collect()
    )
    assert topic_counts[1] > 0.9 * topic_counts.total()


def test_bm25_scores_use_corpus_document_frequencies():
    postings = count_pairs(np.array([0, 0, 1, 1, 2, 3]), np.array([0, 1, 0, 0, 1, 2]))
    lengths = np.array([2, 2, 1, 1])
    doc_freqs = np.array([10.0, 500.0, 1.0])
    index = ShardIndex.build(
        postings, np.arange(3), doc_freqs, lengths, lengths, CorpusStats(1000, 2)
    )
    idf = [
        math.log(1 + (1000 - doc_freq + 0.5) / (doc_freq + 0.5))
        for doc_freq in (10, 500)
    ]
    expected = [idf[0] * 2 * 2.2 / (2 + 1.2), idf[1] * 2.2 / (1 + 1.2 * 0.625), 0]
    query = QueryBatch.of([index.terms([0])[0]])
    assert next(index.without([0]).scores(query)) == pytest.approx(expected)
    shards = [
        ShardIndex.from_bytes(index.without(excluded).to_bytes())
        for excluded in ([0, 2, 3], [0, 1, 2, 3], [0, 1])
    ]
    assert next(ShardIndex.merge(shards).scores(query)) == pytest.approx(expected)

    top_k = TopKHits(query, 2)
    top_k.add(shards[2])
    assert (np.sort(top_k.hits) & MAX_DOC_NUMBER).tolist() == [[2, 3]]


def test_posting_lists_with_dense_matrix_match_reference_scores_and_top_k(monkeypatch):
    monkeypatch.setattr(bm25, "_ROWS_AT_ONCE", 100)
    rng = np.random.default_rng(12)
    term_freqs = rng.poisson(8 / np.arange(1, 1501), (700, 1500))
    term_freqs[5, 900], term_freqs[6] = 300, 0
    docs, terms = term_freqs.nonzero()
    doc_freqs = np.count_nonzero(term_freqs, axis=0)
    lengths = term_freqs.sum(1)
    postings = (docs, terms, term_freqs[docs, terms])
    corpus_stats = CorpusStats(700, lengths.mean())
    index = ShardIndex.build(
        postings, np.arange(1500), doc_freqs, lengths, lengths, corpus_stats
    )

    idf = np.log(1 + (700 - doc_freqs + 0.5) / (doc_freqs + 0.5)) * (doc_freqs > 1)
    weights = (
        idf
        * term_freqs
        * 2.2
        / (term_freqs + 1.2 * (0.25 + 0.75 * lengths / lengths.mean())[:, None])
    )
    expected = (term_freqs[:300] > 0) @ weights.T
    queries = QueryBatch.of([np.flatnonzero(row) for row in term_freqs[:300]])
    np.testing.assert_allclose(list(index.scores(queries)), expected, rtol=1e-5)

    top_k = TopKHits(queries, 10)
    for excluded in (
        np.arange(4, 700),
        np.r_[:4, 400:700],
        np.arange(400),
        np.arange(700),
    ):
        top_k.add(index.without(excluded))
    top_docs = np.sort(top_k.hits) & MAX_DOC_NUMBER
    np.testing.assert_allclose(
        np.take_along_axis(expected, top_docs, 1),
        -np.sort(-expected)[:, :10],
        rtol=1e-5,
    )
    assert top_docs[6].tolist() == [*range(10)]


def test_executor_weights_use_canonical_dtype_for_numpy_fast_path(spark):
    postings = count_pairs(np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1]))
    lengths = np.array([2, 2])
    serialized = ShardIndex.build(
        postings, np.arange(2), np.array([2, 2]), lengths, lengths, CorpusStats(2, 2)
    ).to_bytes()

    def has_canonical_dtype(shard):
        _, weights = ShardIndex.from_bytes(shard)._padded(np.arange(2))
        return weights.dtype is np.dtype(np.float32)

    assert spark.sparkContext.parallelize([serialized], 1).map(
        has_canonical_dtype
    ).collect() == [True]


def collect_packed_pieces(spark, texts, sequence_length, **options):
    packed_df = pack_by_retrieval(
        documents(spark, texts),
        resolve_tokenizer_path(BYTE_BPE_FILE),
        sequence_length,
        **options,
    )
    return sorted(
        packed_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


def generate_texts_and_scorer():
    rng = random.Random(11)
    vocabulary = [first + second for first in "bcdfghjklm" for second in "aeiouy"]
    texts = [
        " ".join(rng.choices(vocabulary, range(1, 61), k=rng.randint(2, 20)))
        for _ in range(150)
    ]
    term_freqs = [Counter(text.split()) for text in texts]
    avg_length = sum(map(len, texts)) / len(texts)
    doc_freqs = Counter(term for doc_terms in term_freqs for term in doc_terms)
    idf = {
        term: math.log(
            1 + (len(texts) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        for term in doc_freqs
    }

    def score(seed, doc):
        length_norm = 1.2 * (0.25 + 0.75 * len(texts[doc]) / avg_length)
        return sum(
            idf[term]
            * term_freqs[doc][term]
            * 2.2
            / (term_freqs[doc][term] + length_norm)
            for term in term_freqs[seed]
        )

    return texts, score


def test_concurrent_chains_select_best_unused_document_with_bounded_state(
    spark, monkeypatch
):
    (texts, score), sequence_length, assignments, requests = (
        generate_texts_and_scorer(),
        48,
        [],
        [],
    )
    limits = {
        "_SEQUENCES_PER_CHAIN": 4,
        "_LEAST_DEPTH": 6,
        "_MOST_PENDING": 40,
        "_MOST_SEED_TOKENS": 200,
    }
    for limit, value in limits.items():
        monkeypatch.setattr(chains, limit, value)
    monkeypatch.setattr(corpus_index, "_MOST_HITS_COLLECTED", 0)
    neighbours = CorpusIndex.neighbours

    def neighbours_spy(index, seeds, used_docs, depth):
        requests.append((len(seeds), len(used_docs)))
        return neighbours(index, seeds, used_docs, depth)

    def chain_documents_spy(*args):
        for batch in chains.chain_documents(*args):
            assignments.extend(batch.tolist())
            yield batch

    monkeypatch.setattr(CorpusIndex, "neighbours", neighbours_spy)
    monkeypatch.setattr(packing, "chain_documents", chain_documents_spy)
    pieces = collect_packed_pieces(spark, texts, sequence_length, shard_bytes=700)
    seed_by_sequence = {
        piece.sequence_id: piece.doc_id for piece in pieces if piece.offset == 0
    }
    start_by_doc = {
        piece.doc_id: (piece.sequence_id, piece.offset)
        for piece in pieces
        if piece.start == 0
    }

    unused = set(range(len(texts)))
    for doc_number, chain_id, chain_offset in assignments:
        assert start_by_doc[doc_number - 1] == (
            (chain_id << 32) + chain_offset // sequence_length,
            chain_offset % sequence_length,
        )
        if chain_offset:
            seed = seed_by_sequence[
                (chain_id << 32) + (chain_offset - 1) // sequence_length
            ]
            assert score(seed, doc_number - 1) == pytest.approx(
                max(score(seed, doc) for doc in unused)
            )
        unused.remove(doc_number - 1)
    chain_count, (seed_counts, used_counts) = len(
        {chain_id for _, chain_id, _ in assignments}
    ), zip(*requests)
    assert (
        not unused
        and 5 < min(seed_counts) < chain_count
        and max(used_counts) < 40 + chain_count
    )


def test_selects_best_unused_neighbour_across_shards(spark):
    texts, score = generate_texts_and_scorer()
    seed, unused = 0, set(range(1, len(texts)))
    for piece in collect_packed_pieces(spark, texts, 256, shard_bytes=700)[1:]:
        if piece.start == 0:
            assert score(seed, piece.doc_id) == pytest.approx(
                max(score(seed, doc) for doc in unused)
            )
            unused.remove(piece.doc_id)
        if piece.offset == 0:
            seed = piece.doc_id
    assert not unused


def test_retrieves_next_best_neighbours_when_seed_hits_are_exhausted(spark):
    pieces = collect_packed_pieces(
        spark, ["red fox", "blue whale"] * 150, 4096, shard_bytes=2000
    )
    assert [piece.doc_id for piece in pieces] == [*range(0, 300, 2), *range(1, 300, 2)]


def test_lowest_weight_term_of_long_seed_retrieves_neighbour(spark):
    high_weight_text = " ".join(
        first + second for first in "bcdfghjklm" for second in "aeiouy"
    )
    pieces = collect_packed_pieces(
        spark,
        [
            f"{high_weight_text} {high_weight_text} light",
            "unrelated",
            "light",
            high_weight_text,
        ],
        1024,
    )
    assert [piece.doc_id for piece in pieces] == [0, 3, 2, 1]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [(1, "a", 7, 7)] * 2 + [(None, None, None, None)]
    docs_df = make_df(spark, "doc_id long, text string, block int, offset int", rows)
    pieces = pack_by_retrieval(docs_df, resolve_tokenizer_path(BYTE_BPE_FILE)).collect()
    assert [(piece.doc_id, piece.offset, piece.length) for piece in pieces] == [
        (1, 0, 2),
        (1, 2, 2),
        (None, 4, 1),
    ]
    assert (
        pack_by_retrieval(
            docs_df.filter("text IS NULL"), resolve_tokenizer_path(BYTE_BPE_FILE)
        ).count()
        == 1
    )


def test_rejects_tokenizer_that_cannot_encode_words_independently(spark):
    with pytest.raises(ValueError, match="not a plain byte-level tokenizer"):
        pack_by_retrieval(
            documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )
