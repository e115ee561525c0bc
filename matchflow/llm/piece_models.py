"""Represent a SentencePiece model as a lookup table of pieces that can be joined to a lattice."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"
RANK_BITS = 24
NEVER_MERGED_RANK = (1 << RANK_BITS) - 1
NO_PIECE = 0

_SCORE_SCALE = 1 << 24
_PIECE_TABLE_SCHEMA = pa.schema(
    {
        "number": pa.int32(),
        "piece": pa.string(),
        "size": pa.int32(),
        "id": pa.int32(),
        "gain": pa.int64(),
        "heads": pa.list_(pa.int64()),
        "tails": pa.list_(pa.int64()),
        "edges": pa.list_(pa.int32()),
        "ranks": pa.list_(pa.int32()),
    }
)


class PieceModel:
    """A unigram or BPE model, loaded on the driver. User-defined symbols are not supported."""

    def __init__(self, model_file: str) -> None:
        self.proto = Path(model_file).read_bytes()
        self.processor = model = SentencePieceProcessor(model_proto=self.proto)
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        piece_ids = range(model.get_piece_size())
        self.ids = {
            model.id_to_piece(piece_id): piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        }
        self.longest = max(map(len, self.ids))
        self.byte_ids = [piece_id for piece_id in piece_ids if model.is_byte(piece_id)]

        # BPE models score pieces by merge order, whereas unigram models score them by log probability.
        self._scores = {
            piece: model.get_score(piece_id) for piece, piece_id in self.ids.items()
        }
        self.is_bpe = all(score.is_integer() for score in self._scores.values())
        rank_by_score = {
            score: rank
            for rank, score in enumerate(
                sorted(set(self._scores.values()), reverse=True), 1
            )
        }
        self._ranks = {
            piece: rank_by_score[score] for piece, score in self._scores.items()
        }

    def only_marks_spaces(self) -> bool:
        """Return whether normalisation only prepends a space and replaces spaces with `SPACE_MARK`, which allows a fast path."""
        probe = (
            "  a  "
            + "".join(map(chr, [*range(1, 0xD800), *range(0xE000, 0x30000)]))
            + " e\u0301 "
        )
        return self.processor.normalize(probe) == f" {probe}".replace(" ", SPACE_MARK)

    def piece_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per `piece` that encoding can produce, numbered shortest first; `NO_PIECE` is the empty piece.

        The empty piece represents any out-of-vocabulary character and has a null `id`. `gain` is the piece's fixed-point
        score, and `heads` and `tails` are its `_boundary_symbols`. `edges` lists the numbers of the pieces that are its
        suffixes, from the longest down to one character. `ranks` holds each suffix's BPE merge rank, indexed by length.

        The whole table is shipped with the tasks, so it stores each piece only once, in a compact numeric form.
        """

        def generate_batches(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in batched(self._piece_rows(), 1000):
                yield pa.record_batch(
                    list(map(list, zip(*rows))), schema=_PIECE_TABLE_SCHEMA
                )

        return spark.range(0, 1, numPartitions=1).mapInArrow(
            generate_batches, from_arrow_schema(_PIECE_TABLE_SCHEMA)
        )

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each piece id."""
        model = self.processor

        def decode_piece(piece_id: int) -> bytes:
            if model.is_byte(piece_id):
                return bytes([int(model.id_to_piece(piece_id)[1:-1], 16)])
            if model.is_control(piece_id) or model.is_unknown(piece_id):
                return model.decode([piece_id]).encode()
            return model.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode()

        return [decode_piece(piece_id) for piece_id in range(model.get_piece_size())]

    def _piece_rows(self) -> Iterator[tuple]:
        edges = {"": (0.0, [], [])} | {
            piece: edge for piece in self.ids if (edge := self._edge(piece))
        }
        piece_numbers = {
            piece: number for number, piece in enumerate(sorted(edges, key=len))
        }
        for piece, number in piece_numbers.items():
            suffixes = [
                piece_numbers[piece[start:]]
                for start in range(len(piece) - 1)
                if piece[start:] in piece_numbers
            ]
            suffixes.append(piece_numbers.get(piece[-1:], NO_PIECE))
            ranks = [
                self._ranks.get(piece[len(piece) - size :])
                for size in range(len(piece) + 1)
            ]
            (score, heads, tails), size = edges[piece], max(len(piece), 1)
            yield number, piece, size, self.ids.get(piece), round(
                score * _SCORE_SCALE
            ), heads, tails, suffixes, ranks

    def _edge(self, piece: str) -> tuple[float, list[int], list[int]] | None:
        """Return a piece's score and the symbols at its start and end during BPE merging, or None if it is unreachable."""
        if not self.is_bpe:
            return self._scores[piece], [], []
        if (merges := self._merges(piece)) is None:
            return None
        heads = _boundary_symbols(
            [(rank, size, is_first) for rank, size, is_first, _ in merges]
        )
        tails = _boundary_symbols(
            [(rank, size, is_last) for rank, size, _, is_last in merges]
        )
        return 0.0, heads, tails

    def _merges(self, piece: str) -> list[tuple[int, int, bool, bool]] | None:
        """Return the BPE merges that build the piece as (rank, size, is_first, is_last), or None if it is unreachable."""
        symbols, merges = list(piece), []
        while len(symbols) > 1:
            rank, position = min(
                (self._ranks.get(a + b, NEVER_MERGED_RANK), i)
                for i, (a, b) in enumerate(pairwise(symbols))
            )
            if rank == NEVER_MERGED_RANK:
                return None
            symbols[position : position + 2] = [
                symbols[position] + symbols[position + 1]
            ]
            merges.append(
                (
                    rank,
                    len(symbols[position]),
                    position == 0,
                    position == len(symbols) - 1,
                )
            )
        return merges


def _boundary_symbols(merges: list[tuple[int, int, bool]]) -> list[int]:
    """Return the successive symbols at one end of a piece, latest first, bit-packed as (size, start_rank, end_rank).

    Each rank takes `RANK_BITS` bits. `start_rank` is the maximum rank merged up to the symbol's creation, and
    `end_rank` is the maximum rank merged while the symbol is at the boundary.
    """
    symbols, size, start_rank, end_rank = [], 1, 0, 0
    for rank, merged_size, at_boundary in merges:
        end_rank = max(end_rank, rank)
        if at_boundary:
            symbols.append((size, start_rank, end_rank))
            size, start_rank, end_rank = merged_size, max(start_rank, end_rank), 0
    symbols.append((size, start_rank, NEVER_MERGED_RANK))
    return [
        (size << RANK_BITS | start_rank) << RANK_BITS | end_rank
        for size, start_rank, end_rank in reversed(symbols)
    ]
