"""Split texts into pre-tokens for a SentencePiece model.

SentencePiece has no pre-tokenization rule. However, normalised text can be split into *words* between any two characters
that are never adjacent in a piece, such as before a space or between a letter and a comma, as no piece can span them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from matchflow.llm.arrays import (
    sizes_to_offsets,
    iter_text_slices,
    strings,
    combine_chunks,
)
from matchflow.llm.piece_models import SPACE_MARK, PieceModel
from matchflow.llm.pre_tokens import PreTokens

_SPLIT_BYTES = 128 * 1024
# Shared ids for characters that appear in no piece, and for those that appear only as a single-character piece.
_UNKNOWN, _LONE = 0, 1
# Later protobuf fields override earlier ones. These disable the normaliser's character map, dummy prefix and trimming.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class _LoadedModel(NamedTuple):
    """A serialized model, with its single-character pieces and the character pairs adjacent in any piece, as code points."""

    proto: bytes
    characters: list[int]
    neighbours: list[tuple[int, int]]


@dataclass
class PieceWordSplitter:
    """Splits texts into words for a SentencePiece model and counts the pieces in each word."""

    spelling: Broadcast
    only_marks_spaces: bool
    has_byte_pieces: bool

    @classmethod
    def of(cls, spark: SparkSession, model: PieceModel) -> PieceWordSplitter:
        """Create a splitter, broadcasting the model to the executors."""
        characters = [ord(piece) for piece in model.ids if len(piece) == 1]
        adjacent_pairs = sorted(
            {(ord(a), ord(b)) for piece in model.ids for a, b in pairwise(piece)}
        )
        model_broadcast = spark.sparkContext.broadcast(
            (model.proto, characters, adjacent_pairs)
        )
        return cls(model_broadcast, model.only_marks_spaces(), bool(model.byte_ids))

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(
            model_proto=_LoadedModel(*self.spelling.value).proto
        )

    def split(self, texts: pa.Array | pa.ChunkedArray) -> PreTokens:
        """Split non-null texts into normalised words. Control piece names are treated as ordinary text."""
        texts = combine_chunks(texts)
        words, counts = zip(
            *(
                self._words(texts[text_slice].to_pylist())
                for text_slice in iter_text_slices(texts, _SPLIT_BYTES)
            )
        )
        return PreTokens(
            pa.concat_arrays(words),
            np.concatenate(counts),
            np.zeros(len(texts), np.int64),
        )

    def count_pieces(self, words: pa.Array) -> np.ndarray:
        """Count the pieces in each word. The words are already normalised, so the model's normaliser is disabled."""
        raw_processor = SentencePieceProcessor(
            model_proto=_LoadedModel(*self.spelling.value).proto
            + _IDENTITY_NORMALIZER_SPEC
        )
        return np.fromiter(
            map(len, raw_processor.encode(words.to_pylist(), num_threads=1)),
            np.int32,
            len(words),
        )

    def _words(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened words of the texts and the word count per text."""
        if self.only_marks_spaces:
            normalised = [
                f" {text}".replace(" ", SPACE_MARK) if text else "" for text in texts
            ]
        else:
            normalised = [self.processor.normalize(text) for text in texts]
        text_offsets = sizes_to_offsets(np.array([len(text) for text in normalised]))
        joined = "".join(normalised)
        char_id_lookup, adjacency = self._alphabet
        char_ids = char_id_lookup.take(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        )

        is_boundary = np.ones(len(char_ids) + 1, bool)
        is_boundary[1:-1] = ~adjacency.take(
            char_ids[:-1] * len(adjacency) + char_ids[1:]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        data = np.frombuffer(joined.encode(), np.uint8)
        char_byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        return strings(data, char_byte_offsets[word_offsets]), np.diff(
            np.searchsorted(word_offsets, text_offsets)
        )

    @cached_property
    def _alphabet(self) -> tuple[np.ndarray, np.ndarray]:
        """A lookup from code point to compact id, and an adjacency matrix of the id pairs that must not be split."""
        model = _LoadedModel(*self.spelling.value)
        pairs = np.array(model.neighbours, np.int64).reshape(-1, 2)
        paired_chars = np.unique(pairs)
        char_id_lookup = np.full(0x110000, _UNKNOWN, np.int32)
        char_id_lookup[model.characters] = _LONE
        char_id_lookup[paired_chars] = _LONE + 1 + np.arange(len(paired_chars))
        adjacency = np.zeros((_LONE + 1 + len(paired_chars),) * 2, bool)
        adjacency[char_id_lookup[pairs[:, 0]], char_id_lookup[pairs[:, 1]]] = True
        # Without byte fallback, consecutive unknown characters are encoded as a single unknown id.
        adjacency[_UNKNOWN, _UNKNOWN] = not self.has_byte_pieces
        return char_id_lookup, adjacency
