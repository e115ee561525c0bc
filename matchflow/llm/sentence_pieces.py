"""Encode and decode a corpus with a SentencePiece model.

Pieces never cross word boundaries (see `piece_words`), so each distinct word in the corpus is segmented by the
lattice only once. Documents are then assembled from the token ids of their words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    get,
    lit,
    make_valid_utf8,
    regexp_replace,
    split,
    transform,
    unhex,
)

from matchflow.llm.arrays import (
    to_binary_array,
    distinct,
    flatten_bytes,
    invert_permutation,
    sizes_to_offsets,
    sort_hashes,
    combine_chunks,
)
from matchflow.llm.blocks import BLOCK_BYTES, DocumentBlocks
from matchflow.llm.lattice import segment_words
from matchflow.llm.piece_models import SPACE_MARK, PieceModel
from matchflow.llm.piece_words import PieceWordSplitter
from matchflow.llm.words import hash_strings, sanitise_utf8

_REQUEST_SCHEMA = pa.schema({"word": pa.large_string()})
_RESPONSE_SCHEMA = pa.schema({"ids": pa.large_binary()})


def encode_pieces(
    docs: DataFrame, model: PieceModel, block_bytes: int = 2 * BLOCK_BYTES
) -> DataFrame:
    """Return each row's `doc_id` and the token `ids` of its full `text`, matching SentencePiece's own output.

    Every word is segmented by the lattice, regardless of length. Null or empty text produces no ids. All rows are
    preserved, including duplicates and rows with a null `doc_id`.
    """
    blocks = DocumentBlocks(
        docs.select("doc_id", sanitise_utf8("text").alias("text")),
        block_bytes,
        compress=True,
    )
    encoder = _BlockEncoder(PieceWordSplitter.of(docs.sparkSession, model))

    requests = blocks.ask(encoder.report_words, _REQUEST_SCHEMA)
    words_df = blocks.gather(requests, encoder.lattice_words, "word string")
    segmented_df = segment_words(words_df.repartition(blocks.count, "word"), model)
    responses = blocks.answer(
        requests, encoder.look_up, _RESPONSE_SCHEMA, facts=segmented_df
    )
    return blocks.apply(
        encoder.assemble,
        f"doc_id {dict(docs.dtypes)['doc_id']}, ids array<int>",
        responses,
    )


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to the normalised text that was encoded.

    Returns null for a null array. Control, null and out-of-vocabulary ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    hex_by_id = split(lit(",".join(surface.hex() for surface in model.surfaces())), ",")
    text_bytes = unhex(
        array_join(transform(ids, lambda token_id: get(hex_by_id, token_id)), "")
    )
    text = make_valid_utf8(text_bytes.cast("string"))
    adds_prefix_space = model.processor.normalize("a").startswith(SPACE_MARK)
    return regexp_replace(text, r"\A ", "") if adds_prefix_space else text


@dataclass
class _BlockEncoder:
    """Per-block and per-bucket encoding steps that run before and after lattice segmentation."""

    words: PieceWordSplitter

    def report_words(self, docs: pa.Table) -> tuple[np.ndarray, list]:
        vocabulary, _, _ = self._split(docs["text"])
        hashes, order = sort_hashes(hash_strings(vocabulary))
        return hashes, [vocabulary.take(order)]

    def lattice_words(self, requests: pa.Table) -> pa.Table:
        return pa.table({"word": pc.unique(requests["word"]).cast(pa.string())})

    def look_up(self, requests: pa.Table, segmented: pa.Table) -> list:
        words = combine_chunks(requests["word"])
        segmented_words = combine_chunks(segmented["word"].cast(words.type))
        ids = combine_chunks(segmented["ids"].cast(self._ids_type))
        return [
            to_binary_array(ids.values.to_numpy(), ids.offsets.to_numpy()).take(
                pc.index_in(words, segmented_words)
            )
        ]

    def assemble(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        vocabulary, vocab_indices, word_offsets = self._split(docs["text"])
        response_indices = invert_permutation(sort_hashes(hash_strings(vocabulary))[1])
        id_bytes, byte_offsets = flatten_bytes(
            responses["ids"].take(response_indices).take(vocab_indices)
        )
        ids = id_bytes.view(self._ids_type.value_type.to_pandas_dtype())
        offsets = byte_offsets[word_offsets] // ids.itemsize

        # Without byte fallback, consecutive unknown characters collapse into a single unknown id.
        unk_indices = np.flatnonzero(ids == self.words.processor.unk_id())
        repeated_unk_indices = np.setdiff1d(
            unk_indices[1:][np.diff(unk_indices) == 1], offsets
        )
        ids = np.delete(ids, repeated_unk_indices).astype(np.int32)
        offsets = offsets - np.searchsorted(repeated_unk_indices, offsets)
        return pa.table(
            {"doc_id": docs["doc_id"], "ids": pa.ListArray.from_arrays(offsets, ids)}
        )

    def _split(self, texts: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the block's distinct words, each word's index into them, and the word offsets of the texts."""
        split_result = self.words.split(texts)
        return *distinct(split_result.strings), sizes_to_offsets(split_result.counts)

    @cached_property
    def _ids_type(self) -> pa.ListType:
        return pa.list_(
            pa.from_numpy_dtype(
                np.min_scalar_type(self.words.processor.get_piece_size())
            )
        )
