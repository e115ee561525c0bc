"""Serialization and multi-hop routing for rows shuffled between blocks and buckets."""

from __future__ import annotations

import itertools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from matchflow.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
)

MESSAGE_SCHEMA = "address int, parts array<binary>"
RUN_DTYPE = np.dtype([("block", np.int32), ("bucket", np.int32), ("size", np.int32)])

_MOST_FAN_OUT = 4096


class MessageBatch(NamedTuple):
    """A `table` whose rows are grouped into contiguous `runs`, each exchanged between one block and one bucket."""

    table: pa.Table
    runs: np.ndarray

    def sorted_by(self, keys: np.ndarray) -> MessageBatch:
        """Return the batch with its runs stably sorted by `keys`, which holds one key per run."""
        if (keys[:-1] <= keys[1:]).all():
            return self
        order = np.argsort(keys, kind="stable")
        sizes = self.runs["size"]
        return MessageBatch(
            self.table.take(
                concat_ranges(sizes_to_offsets(sizes)[order], sizes[order])
            ),
            self.runs[order],
        )


class ShuffleRoute(NamedTuple):
    """An all-to-all route between equally many senders and receivers, using `hops` shuffles.

    With a direct all-to-all shuffle, messages for a large corpus would shrink to a single key each. Instead, addresses
    are treated as base-`fan_out` numbers, and each hop replaces one more of the sender's digits with the receiver's.
    Each intermediate node then receives and sends at most `fan_out` messages, regardless of the number of senders.
    """

    hops: int
    fan_out: int

    @classmethod
    def among(cls, count: int) -> ShuffleRoute:
        hops = next(
            num_hops
            for num_hops in itertools.count(1)
            if _MOST_FAN_OUT**num_hops >= count
        )
        return cls(hops, math.ceil(count ** (1 / hops)))

    def stops(self, runs: np.ndarray, destination: str, hop: int) -> np.ndarray:
        """Return each run's address after `hop` hops towards `destination`, which is `block` or `bucket`."""
        stride = self.fan_out ** (self.hops - hop)
        senders = runs["bucket" if destination == "block" else "block"]
        return runs[destination] // stride * stride + senders % stride


class MessageCodec(NamedTuple):
    """Serializes tables to messages and back, for a fixed `schema` of numeric and binary columns."""

    schema: pa.Schema
    compress: bool
    route: ShuffleRoute

    def pack(self, batch: MessageBatch, destination: str, hop: int = 1) -> pa.Table:
        """Build one message per address, with one part for the runs, one per numeric column and two per binary column."""
        table, runs = batch.sorted_by(self.route.stops(batch.runs, destination, hop))
        addresses, first_run_indices = np.unique(
            self.route.stops(runs, destination, hop), return_index=True
        )
        run_offsets = np.append(first_run_indices, len(runs))
        row_offsets = sizes_to_offsets(runs["size"])[run_offsets]
        parts = [to_binary_array(runs, run_offsets)]
        for column in table.columns:
            if pa.types.is_primitive(column.type):
                parts.append(to_binary_array(column.to_numpy(), row_offsets))
            else:
                data, offsets = flatten_bytes(column)
                parts += [
                    to_binary_array(np.diff(offsets).astype(np.int32), row_offsets),
                    to_binary_array(data, offsets[row_offsets]),
                ]
        message_order = (
            np.arange(len(parts) * len(addresses))
            .reshape(len(parts), len(addresses))
            .T.ravel()
        )
        values = pa.concat_arrays(parts).take(message_order).cast(pa.binary())
        offsets = len(parts) * np.arange(len(addresses) + 1)
        message_parts = pa.ListArray.from_arrays(
            offsets, zstd_compress(values) if self.compress else values
        )
        return pa.table({"address": addresses, "parts": message_parts})

    def unpack(self, messages: pa.Table) -> MessageBatch:
        part_indices = itertools.count()

        def read_part() -> np.ndarray:
            parts = pc.list_element(messages["parts"], next(part_indices))
            return flatten_bytes(zstd_decompress(parts) if self.compress else parts)[0]

        def read_column(data_type: pa.DataType) -> np.ndarray | pa.Array:
            if pa.types.is_primitive(data_type):
                return read_part().view(data_type.to_pandas_dtype())
            offsets = sizes_to_offsets(read_part().view(np.int32))
            return to_binary_array(read_part(), offsets).view(data_type)

        runs = read_part().view(RUN_DTYPE)
        return MessageBatch(
            pa.table(
                [read_column(data_type) for data_type in self.schema.types],
                schema=self.schema,
            ),
            runs,
        )


def zstd_compress(items: pa.Array) -> pa.Array:
    """Compress each string or binary value into a Zstandard frame, treating nulls as empty."""
    compress = zstandard.ZstdCompressor().compress
    return pa.array(
        [compress(item.as_py() or b"") for item in items.cast(pa.binary())], pa.binary()
    )


def zstd_decompress(frames: pa.ChunkedArray) -> pa.Array:
    return pa.array(
        list(map(zstandard.ZstdDecompressor().decompress, frames.to_pylist())),
        pa.binary(),
    )
