"""Split texts into pre-tokens, the spans that a tokenizer's model encodes independently of each other."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, normalizers

from matchflow.llm.arrays import (
    flatten_bytes,
    sizes_to_offsets,
    strings,
    combine_chunks,
)

# One sample per character class. The byte-level pre-tokenizer groups runs of letters, digits and symbols.
_KIND_SAMPLES = "a1!"
_WHITESPACE_KIND = len(_KIND_SAMPLES)
# English contraction suffixes that the byte-level pre-tokenizer splits off.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


class PreTokens(NamedTuple):
    """The flattened pre-tokens of a batch of texts, with the number of pre-tokens and special tokens per text."""

    strings: pa.Array
    counts: np.ndarray
    special_counts: np.ndarray


@dataclass(frozen=True)
class PreTokenizer:
    """Runs a tokenizer's normalisation and pre-tokenization, and counts the pieces its model produces per pre-token.

    The standard byte-level pre-tokenizer is vectorised with NumPy, which is about 30 times faster than the
    `tokenizers` library. All other pre-tokenizers fall back to the library.
    """

    tokenizer: Broadcast
    special_tokens: tuple[str, ...]
    is_byte_level: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PreTokenizer:
        """Load a file in `tokenizers` format and broadcast the tokenizer to the executors."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        pre_tokenizer = config["pre_tokenizer"]
        added_tokens = config["added_tokens"]
        is_context_sensitive = any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        matches_after_normalizer = any(
            token["normalized"] and (config["normalizer"] or len(added_tokens) > 1)
            for token in added_tokens
        )
        prepends_first_only = '"prepend_scheme": "first"' in json.dumps(pre_tokenizer)
        if (
            not pre_tokenizer
            or is_context_sensitive
            or matches_after_normalizer
            or prepends_first_only
            or config["model"].get("dropout")
        ):
            raise ValueError(
                f"{path} does not encode each pre-token the same wherever it stands"
            )
        is_byte_level = (
            pre_tokenizer["type"] == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        return cls(
            spark.sparkContext.broadcast(Tokenizer.from_file(path)),
            tuple(
                sorted(
                    (token["content"] for token in added_tokens), key=len, reverse=True
                )
            ),
            is_byte_level and config["normalizer"] is None,
        )

    def split(self, texts: pa.Array | pa.ChunkedArray) -> PreTokens:
        """Split non-null texts into pre-tokens."""
        segments = combine_chunks(texts)
        text_offsets = np.arange(len(texts) + 1)
        if self.special_tokens:
            segments_by_text = pc.split_pattern_regex(
                segments, "|".join(map(re.escape, self.special_tokens))
            )
            segments = segments_by_text.values
            text_offsets = segments_by_text.offsets.to_numpy()
        pre_tokens, segment_offsets = (
            self._split_bytes if self.is_byte_level else self._split_by_library
        )(segments)
        return PreTokens(
            pre_tokens,
            np.diff(segment_offsets[text_offsets]),
            np.diff(text_offsets) - 1,
        )

    def count_pieces(self, pre_tokens: pa.Array) -> np.ndarray:
        model_inputs = pre_tokens.to_pylist()
        if self.is_byte_level:
            model_inputs = map(normalizers.ByteLevel().normalize_str, model_inputs)
        return np.fromiter(
            map(len, map(self.tokenizer.value.model.tokenize, model_inputs)),
            np.int32,
            len(pre_tokens),
        )

    def _split_by_library(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        normalizer = self.tokenizer.value.normalizer
        pre_tokenizer = self.tokenizer.value.pre_tokenizer
        normalized = (
            map(normalizer.normalize_str, texts.to_pylist())
            if normalizer
            else texts.to_pylist()
        )
        chunks = [
            pa.array(
                [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(text)],
                pa.large_string(),
            )
            for text in normalized
        ]
        return combine_chunks(
            pa.chunked_array(chunks, pa.large_string())
        ), sizes_to_offsets([len(chunk) for chunk in chunks])

    def _split_bytes(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        char_byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        is_text_boundary = np.zeros(len(char_byte_offsets), bool)
        is_text_boundary[np.searchsorted(char_byte_offsets, text_offsets)] = True
        pre_token_offsets = char_byte_offsets[
            _find_byte_level_boundaries(
                code_points, self._kinds(code_points), is_text_boundary
            )
        ]
        return strings(data, pre_token_offsets), np.searchsorted(
            pre_token_offsets, text_offsets
        )

    def _kinds(self, code_points: np.ndarray) -> np.ndarray:
        """Return each character's class by probing the library, whose Unicode version may differ from Python's."""
        pre_tokenize = self.tokenizer.value.pre_tokenizer.pre_tokenize_str
        class_lookup = np.zeros(code_points.max(initial=127) + 1, np.uint8)
        for code_point in [
            *range(128),
            *np.unique(code_points[code_points > 127]).tolist(),
        ]:
            matching_classes = (
                char_class
                for char_class, sample in enumerate(_KIND_SAMPLES)
                if len(pre_tokenize(sample + chr(code_point))) == 1
            )
            class_lookup[code_point] = next(matching_classes, _WHITESPACE_KIND)
        return class_lookup[code_points]


def _find_byte_level_boundaries(
    code_points: np.ndarray, char_classes: np.ndarray, is_text_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token boundaries. `is_text_boundary` marks the start of each text and the end of the input."""
    is_boundary = is_text_boundary.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word. If it is a plain space, attach it to the word.
    is_whitespace = char_classes == _WHITESPACE_KIND
    is_last_whitespace = (
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
    )
    is_boundary[:-2] |= is_last_whitespace
    is_boundary[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for contraction in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            starts = starts[~is_text_boundary[starts + offset]]
            starts = starts[code_points[starts + offset] == ord(letter)]
        is_boundary[starts + 1], is_boundary[starts + len(contraction)] = False, True
    return is_boundary
