"""Pack documents into training sequences so that each sequence contains lexically related texts.

Each shard of a BM25 inverted index covers a few document blocks; document frequencies and the mean document
length are computed over the whole corpus. Each sequence starts with a seed document. All shards are searched for its
nearest unused neighbours, which fill the window in rank order. The neighbour that overflows the window is split, and
its remainder seeds the next sequence, so only the last sequence of such a chain needs padding.

A byte-level BPE never merges across the start of whitespace, or from a letter into punctuation. Each distinct
word in the corpus is therefore tokenised once, in the bucket that also aggregates its document frequency.
"""

from __future__ import annotations

import json
from contextlib import closing
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from matchflow.llm.arrays import (
    to_binary_array,
    count_pairs,
    distinct,
    flatten_bytes,
    invert_permutation,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    sort_hashes,
    strings,
    combine_chunks,
)
from matchflow.llm.blocks import BLOCK_BYTES, DocumentBlocks
from matchflow.llm.bm25 import MAX_DOC_NUMBER, CorpusStats, ShardIndex
from matchflow.llm.chains import chain_documents
from matchflow.llm.corpus_index import CorpusIndex
from matchflow.llm.memory import release_memory
from matchflow.llm.staging import materialize_to_parquet, staged_steps
from matchflow.llm.words import hash_strings, sanitise_utf8, normalise_words
from matchflow.operators.checkpoints import checkpoint
from matchflow.operators.joins import disable_broadcast
from matchflow.operators.sequences import assign_row_numbers, sort_with_markers
from matchflow.session import new_scratch_path, session_setting
from matchflow.sources.files import temporary_folder

_REQUEST_SCHEMA = pa.schema({"word": pa.large_string(), "documents": pa.int32()})
_RESPONSE_SCHEMA = pa.schema({"ids": pa.large_binary(), "documents": pa.float32()})
_PLACEMENT_SCHEMA = pa.schema({"chain": pa.int64(), "before": pa.int64()})
# Characters that end a word. Characters used in special tokens are excluded.
_WORD_DELIMITERS = frozenset(' \n.,;:!?#$%&*)"')
_IS_WORD_DELIMITER = np.isin(
    np.arange(256), [ord(character) for character in _WORD_DELIMITERS]
)
# Limit the batch size because the JVM retains the off-heap buffers allocated for large batches.
_TOKENS_PER_BATCH = 1 << 17
_PIECE_NUMERIC_COLUMNS = ("start", "length", "doc_tokens", "sequence_id", "offset")


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 1024,
    end_id: int = 0,
    shard_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenise each `text`, append `end_id`, and pack the tokens into sequences of length `window`.

    Returns one row per document piece: `doc_id`, the piece's `start` and `length` within the document's
    `doc_tokens`, its `sequence_id` and `offset` in that sequence, and its `token_bytes` as little-endian
    unsigned 32-bit ids. Each seed queries the whole corpus with all of its terms; ties are broken by the smaller
    `doc_id`. `tokenizer_file` is a byte-level BPE in `tokenizers` format and is read on the driver.

    Every row is packed, including duplicates and rows with a null id. A null or empty text yields only `end_id`,
    and a long text spans as many sequences as needed.

    The search runs eagerly. It is exact, so its cost is quadratic in the corpus size, while memory per process
    stays bounded. Split a corpus of many millions of documents, for example by source, and pack each part separately.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        _load_tokenizer(tokenizer_file)
    )
    texts_df = docs.select("doc_id", sanitise_utf8("text").alias("text"))
    blocks = DocumentBlocks(texts_df, shard_bytes, compress=True)
    if blocks.documents > MAX_DOC_NUMBER:
        raise ValueError(
            f"One search cannot rank more than {MAX_DOC_NUMBER} documents; pack the corpus in parts"
        )
    corpus_stats = CorpusStats(
        blocks.documents, blocks.text_bytes / max(blocks.documents, 1)
    )

    responses = blocks.answer(
        blocks.ask(_emit_words, _REQUEST_SCHEMA),
        partial(_encode_words, tokenizer),
        _RESPONSE_SCHEMA,
    )
    responses = responses._replace(rows=materialize_to_parquet(responses.rows, "words"))
    id_type = dict(texts_df.dtypes)["doc_id"]
    index_schema = f"block int, doc_ids array<{id_type}>, tokens long, postings binary"
    placements_df = _assign_document_offsets(
        blocks,
        blocks.apply(partial(_index_block, corpus_stats), index_schema, responses),
        window,
    )
    schema = ", ".join(
        [
            f"doc_id {id_type}",
            *(f"{name} long" for name in _PIECE_NUMERIC_COLUMNS),
            "token_bytes binary",
        ]
    )
    return blocks.apply(
        partial(_split_into_pieces, window, end_id),
        schema,
        responses,
        blocks.tell(placements_df, "row", _PLACEMENT_SCHEMA),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ordered `doc_ids` and `lengths` and its unpadded `token_bytes`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_bytes"))
    )
    sequences_df = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences_df.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        aggregate(
            "pieces.token_bytes", lit(b""), lambda acc, piece: concat(acc, piece)
        ).alias("token_bytes"),
    )


def _load_tokenizer(path: str) -> Tokenizer:
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_at_spaces = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["rstrip"] or _WORD_DELIMITERS & set(token["content"])
            for token in config["added_tokens"]
        )
    )
    if not splits_at_spaces:
        raise ValueError(
            f"{path} is not a plain byte-level tokenizer, so its words cannot be encoded one by one"
        )
    return Tokenizer.from_str(
        json.dumps(config | {"truncation": None, "padding": None})
    )


class _ShardVocabulary:
    """A shard's texts, dictionary-encoded as indices into a vocabulary of words that include their leading whitespace.

    The vocabulary is sorted by the `hashes` of its normalised terms, so all variants of a term go to the same bucket.
    """

    def __init__(self, texts: pa.ChunkedArray) -> None:
        data, text_offsets = flatten_bytes(texts)
        word_offsets = release_memory(_find_word_boundaries(data, text_offsets))
        self.text_bytes = np.diff(text_offsets)
        self.offsets = np.searchsorted(word_offsets, text_offsets)
        self._spellings, word_indices = distinct(strings(data, word_offsets))
        self.hashes, self._order = sort_hashes(
            hash_strings(normalise_words(self._spellings))
        )
        self.places = invert_permutation(self._order)[word_indices]

        self.is_first_spelling = np.ones(len(self.hashes), bool)
        self.is_first_spelling[1:] = self.hashes[1:] != self.hashes[:-1]

    @property
    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        term_ids = np.cumsum(self.is_first_spelling, dtype=np.int32) - 1
        return count_pairs(
            sizes_to_segment_ids(np.diff(self.offsets)), term_ids[self.places]
        )

    @property
    def vocabulary(self) -> pa.Array:
        return self._spellings.take(self._order)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets that no token can span: text boundaries, and delimiters that directly follow a word."""
    candidates = np.flatnonzero(data < ord("@"))
    candidates = candidates[_IS_WORD_DELIMITER[data[candidates]]]
    prev1, prev2, prev3 = (
        data.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
    )
    follows_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    # In UTF-8, every non-ASCII whitespace character starts with C2, E1, E2 or E3.
    follows_non_space = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        candidates[np.where(data[candidates] > 0x20, follows_letter, follows_non_space)]
    ] = is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _emit_words(docs: pa.Table) -> tuple[np.ndarray, list]:
    """Emit the shard's distinct words. The first variant of each term carries the term's document frequency in the shard."""
    shard = _ShardVocabulary(docs["text"])
    doc_frequencies = np.zeros(len(shard.hashes), np.int32)
    doc_frequencies[shard.is_first_spelling] = np.bincount(shard.postings[1])
    return shard.hashes, [shard.vocabulary, doc_frequencies]


def _encode_words(tokenizer: Broadcast, questions: pa.Table) -> list:
    """Return each requested word's token ids and the corpus-wide document frequency of its term."""
    words, word_indices = distinct(combine_chunks(questions["word"]))
    encode = tokenizer.value.encode
    token_ids = pa.array(
        [encode(word, add_special_tokens=False).ids for word in words.to_pylist()],
        pa.list_(pa.uint32()),
    )
    term_ids = distinct(normalise_words(words))[1][word_indices]
    doc_frequencies = np.bincount(term_ids, questions["documents"].to_numpy()).astype(
        np.float32
    )
    return [
        to_binary_array(token_ids.values.to_numpy(), token_ids.offsets.to_numpy()).take(
            word_indices
        ),
        doc_frequencies[term_ids],
    ]


def _index_block(corpus: CorpusStats, docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Return a single row with the block's inverted index, document ids and token count."""
    shard = _ShardVocabulary(docs["text"])
    doc_frequencies = answers["documents"].to_numpy()[shard.is_first_spelling]
    term_hashes = hash_strings(
        normalise_words(shard.vocabulary.filter(shard.is_first_spelling))
    )
    word_token_counts = pc.binary_length(answers["ids"]).to_numpy() // 4
    doc_token_counts = (
        np.diff(sizes_to_offsets(word_token_counts[shard.places])[shard.offsets]) + 1
    )
    index = ShardIndex.build(
        shard.postings,
        term_hashes,
        doc_frequencies,
        shard.text_bytes,
        doc_token_counts,
        corpus,
    )
    doc_ids = pa.ListArray.from_arrays([0, len(docs)], combine_chunks(docs["doc_id"]))
    columns = [docs["block"][:1], doc_ids, [doc_token_counts.sum()], [index.to_bytes()]]
    return pa.table(columns, names=["block", "doc_ids", "tokens", "postings"])


def _assign_document_offsets(
    blocks: DocumentBlocks, indexes_df: DataFrame, window: int
) -> DataFrame:
    """Assign each document, keyed by `block` and `row`, a `chain` and a token offset (`before`) within that chain."""
    spark = indexes_df.sparkSession
    if not blocks.documents:
        return spark.createDataFrame([], "block int, row int, chain long, before long")
    with (
        # Snappy would allocate off-heap buffers the size of a whole index for every file, and is slow to release them.
        session_setting(spark, "spark.sql.parquet.compression.codec", "zstd"),
        closing(CorpusIndex(spark, blocks.count)) as index,
        temporary_folder(spark, new_scratch_path(spark, "places")) as temp_dir,
    ):
        with staged_steps(spark) as stage:
            indexes_df = stage(indexes_df)
            doc_ids_df = indexes_df.selectExpr(
                "block", "posexplode(doc_ids) AS (row, doc_id)"
            )
            sorted_df = sort_with_markers(
                doc_ids_df.selectExpr("*", "isnull(doc_id) AS last"),
                ["last", "doc_id", "block", "row"],
            )
            numbered_df, _ = assign_row_numbers(
                checkpoint(sorted_df.select("block", "row", "sort_mark")), "number"
            )
            index.fill(indexes_df.select("block", "postings"), numbered_df)
            total_tokens = indexes_df.agg(F.sum("tokens")).first()[0]
        for batch in chain_documents(index, blocks.documents, total_tokens, window):
            placements_df = spark.createDataFrame(
                pa.table(list(batch.T), names=["number", *_PLACEMENT_SCHEMA.names])
            )
            placements_df.coalesce(1).write.mode("append").parquet(temp_dir)
        return checkpoint(
            numbered_df.join(
                disable_broadcast(spark.read.parquet(temp_dir)), "number"
            ).drop("number")
        )


def _split_into_pieces(
    window: int, end_id: int, docs: pa.Table, answers: pa.Table, places: pa.Table
) -> pa.Table:
    shard = release_memory(_ShardVocabulary(docs["text"]))
    data, word_offsets = flatten_bytes(answers["ids"].take(shard.places))
    text_offsets = word_offsets[shard.offsets] // 4
    token_ids = np.insert(data.view("<u4"), text_offsets[1:], end_id)
    del shard, data, word_offsets
    doc_token_counts = np.diff(text_offsets) + 1

    chain_ids, doc_starts = (column.to_numpy() for column in places.columns)
    first_seq = doc_starts // window
    last_seq = (doc_starts + doc_token_counts - 1) // window
    doc_idx = sizes_to_segment_ids(last_seq - first_seq + 1)
    seq_idx = concat_ranges(first_seq, last_seq - first_seq + 1)
    piece_starts = np.maximum(doc_starts[doc_idx], seq_idx * window)
    piece_lengths = (
        np.minimum((doc_starts + doc_token_counts)[doc_idx], (seq_idx + 1) * window)
        - piece_starts
    )
    numeric_columns = (
        piece_starts - doc_starts[doc_idx],
        piece_lengths,
        doc_token_counts[doc_idx],
        (chain_ids[doc_idx] << 32) + seq_idx,
        piece_starts % window,
    )
    columns = [
        docs["doc_id"].take(doc_idx),
        *numeric_columns,
        to_binary_array(token_ids, sizes_to_offsets(piece_lengths)).cast(pa.binary()),
    ]
    pieces = pa.table(columns, names=["doc_id", *_PIECE_NUMERIC_COLUMNS, "token_bytes"])
    return pa.Table.from_batches(pieces.to_batches(max(_TOKENS_PER_BATCH // window, 1)))
