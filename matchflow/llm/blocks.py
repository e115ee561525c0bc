"""Join documents to corpus-wide word statistics without exploding them into one Spark row per word.

Documents are hash-partitioned into blocks of a few megabytes and shuffled once. Each block sends its
*distinct* keys as requests to the buckets that own them, and the buckets' responses are cogrouped back with
the block. Keys are shuffled as packed arrays (see `messages`), and responses preserve request order, so they
do not need to include the keys.

Group sizes are bounded: duplicate texts have different ids and so are spread across blocks, and a hot key
that appears in every document is still sent to its bucket only once per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, pmod, xxhash64, zeroifnull
from pyspark.sql.types import BinaryType, StructField, StructType

from matchflow.llm.arrays import sizes_to_offsets
from matchflow.llm.memory import release_memory
from matchflow.llm.messages import (
    MESSAGE_SCHEMA,
    RUN_DTYPE,
    MessageCodec,
    MessageBatch,
    ShuffleRoute,
    zstd_compress,
    zstd_decompress,
)

BLOCK_BYTES = 4 * 1024 * 1024

_MIN_BLOCK_BYTES = 1024 * 1024
_ROW_BYTES = 64
_MAX_BLOCKS_PER_TASK = 64


class ShuffleMessages(NamedTuple):
    """Serialized tables shuffled between blocks and buckets, with the codec that decodes them."""

    rows: DataFrame
    form: MessageCodec


class KeyCounts(NamedTuple):
    """A block's distinct keys, sorted by their 64-bit `hashes`, with their `counts` in that block.

    The high bits of the hash select the bucket. Only the tag is shuffled to identify a key within the bucket.
    """

    hashes: np.ndarray
    tags: np.ndarray
    counts: np.ndarray


class DocumentBlocks:
    """Rows with `doc_id` and `text`, partitioned into blocks. The constructor scans the rows once to size the blocks.

    Block functions receive the block as an Arrow table in a deterministic order, followed by one table for
    each set of responses passed in. With `compress`, texts and messages are shuffled as Zstandard frames,
    which reduces their size by 40% at the cost of extra time.
    """

    def __init__(
        self, docs: DataFrame, block_bytes: int = BLOCK_BYTES, compress: bool = False
    ) -> None:
        self.documents, self.text_bytes = docs.agg(
            count("*"), zeroifnull(F.sum(octet_length("text")))
        ).first()
        total_bytes = max(self.text_bytes + _ROW_BYTES * self.documents, 1)
        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.count = max(
            math.ceil(total_bytes / block_bytes),
            min(num_partitions, math.ceil(total_bytes / _MIN_BLOCK_BYTES)),
        )
        self.tasks = min(
            self.count, max(num_partitions, self.count // _MAX_BLOCKS_PER_TASK)
        )
        self._compress, self._route = compress, ShuffleRoute.among(self.count)
        blocks_df = docs.withColumn(
            "block", pmod(xxhash64("doc_id", "text"), lit(self.count)).cast("int")
        )
        self._blocks = self._grouped(
            _compress_texts(blocks_df) if compress else blocks_df, "block"
        )

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: StructType | str,
        *responses: ShuffleMessages,
    ) -> DataFrame:
        """Apply `func` to each block and return the resulting rows."""
        compress = self._compress
        codecs = [response.form for response in responses]

        def prepare_block(docs: pa.Table) -> pa.Table:
            if compress:
                docs = docs.drop_columns("text").append_column(
                    "text", zstd_decompress(docs["text"]).view(pa.string())
                )
            return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])

        def apply_with_responses(docs: pa.Table, messages: pa.Table) -> pa.Table:
            batches = (
                codec.unpack(messages.filter(pc.equal(messages["topic"], topic)))
                for topic, codec in enumerate(codecs)
            )
            tables = [batch.sorted_by(batch.runs["bucket"]).table for batch in batches]
            return release_memory(func(prepare_block(docs), *tables))

        if not responses:
            return self._blocks.applyInArrow(
                lambda docs: release_memory(func(prepare_block(docs))), schema
            )
        topic_dfs = [
            response.rows.withColumn("topic", lit(topic))
            for topic, response in enumerate(responses)
        ]
        grouped_responses = self._grouped(
            reduce(DataFrame.unionByName, topic_dfs), "address"
        )
        return self._blocks.cogroup(grouped_responses).applyInArrow(
            apply_with_responses, schema
        )

    def ask(
        self,
        func: Callable[..., tuple[np.ndarray, list]],
        schema: pa.Schema,
        *responses: ShuffleMessages,
    ) -> ShuffleMessages:
        """Send the columns that `func` returns for each block as requests, bucketed by its sorted 64-bit hashes."""
        num_buckets = self.count
        codec = self._format(schema)

        def build_requests(docs: pa.Table, *tables: pa.Table) -> pa.Table:
            hashes, columns = func(docs, *tables)
            buckets, sizes = np.unique(
                ((hashes >> 32) * np.uint64(num_buckets)) >> 32, return_counts=True
            )
            runs = np.rec.fromarrays(
                [np.full(len(buckets), docs["block"][0].as_py()), buckets, sizes],
                RUN_DTYPE,
            )
            return codec.pack(
                MessageBatch(pa.table(columns, schema=schema), runs), "bucket"
            )

        return self._relayed(
            self.apply(build_requests, MESSAGE_SCHEMA, *responses), codec, "bucket"
        )

    def tell(self, df: DataFrame, sort_col: str, schema: pa.Schema) -> ShuffleMessages:
        """Send each row to its `block` as a response, projected to `schema` and sorted by `sort_col`."""
        codec = self._format(schema)

        def build_responses(group: pa.Table) -> pa.Table:
            runs = np.array([(group["block"][0].as_py(), 0, len(group))], RUN_DTYPE)
            return codec.pack(
                MessageBatch(
                    group.sort_by(sort_col).select(schema.names).cast(schema), runs
                ),
                "block",
                codec.route.hops,
            )

        return ShuffleMessages(
            self._grouped(df, "block").applyInArrow(build_responses, MESSAGE_SCHEMA),
            codec,
        )

    def gather(
        self,
        requests: ShuffleMessages,
        func: Callable[[pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each bucket's requests and return the resulting rows with a `bucket` column."""
        request_codec = requests.form

        def process_bucket(messages: pa.Table) -> pa.Table:
            result = release_memory(func(request_codec.unpack(messages).table))
            return result.append_column(
                "bucket", pa.repeat(messages["address"][0], len(result))
            )

        return self._grouped(requests.rows, "address").applyInArrow(
            process_bucket, f"{schema}, bucket int"
        )

    def answer(
        self,
        requests: ShuffleMessages,
        func: Callable[..., list],
        schema: pa.Schema,
        facts: DataFrame | None = None,
    ) -> ShuffleMessages:
        """Compute one response row per request in each bucket. `func` also receives the bucket's `facts`, if given."""
        request_codec = requests.form
        response_codec = self._format(schema)

        def respond(messages: pa.Table, *fact_tables: pa.Table) -> pa.Table:
            table, runs = request_codec.unpack(messages)
            return response_codec.pack(
                MessageBatch(
                    pa.table(release_memory(func(table, *fact_tables)), schema=schema),
                    runs,
                ),
                "block",
            )

        buckets = self._grouped(requests.rows, "address")
        if facts is None:
            return self._relayed(
                buckets.applyInArrow(
                    lambda messages: respond(messages), MESSAGE_SCHEMA
                ),
                response_codec,
                "block",
            )
        cogrouped = buckets.cogroup(self._grouped(facts, "bucket"))
        return self._relayed(
            cogrouped.applyInArrow(
                lambda messages, fact_table: respond(messages, fact_table),
                MESSAGE_SCHEMA,
            ),
            response_codec,
            "block",
        )

    def sift(
        self, requests: ShuffleMessages, predicate: Callable[[pa.Table], np.ndarray]
    ) -> ShuffleMessages:
        """Filter each bucket's requests with `predicate` and send the matches back to their source blocks."""
        codec = requests.form

        def filter_requests(messages: pa.Table) -> pa.Table:
            table, runs = codec.unpack(messages)
            keep_mask, runs = predicate(table), runs.copy()
            runs["size"] = np.diff(
                sizes_to_offsets(keep_mask)[sizes_to_offsets(runs["size"])]
            )
            return codec.pack(
                MessageBatch(table.filter(keep_mask), runs[runs["size"] > 0]), "block"
            )

        return self._relayed(
            self._grouped(requests.rows, "address").applyInArrow(
                filter_requests, MESSAGE_SCHEMA
            ),
            codec,
            "block",
        )

    def count_keys(
        self,
        func: Callable[..., KeyCounts],
        tag_type: pa.DataType,
        *responses: ShuffleMessages,
    ) -> ShuffleMessages:
        """Compute the `total` count across all blocks for each key that `func` returns.

        A bucket holds about as many keys as a block, regardless of corpus size. Tag collisions therefore inflate
        about one total in 10,000 with 32-bit tags, and one in 10^13 with 64-bit tags. Totals are never undercounted.
        """

        def count_block_keys(
            docs: pa.Table, *tables: pa.Table
        ) -> tuple[np.ndarray, list]:
            key_counts = func(docs, *tables)
            return key_counts.hashes, [key_counts.tags, key_counts.counts]

        def sum_counts(key_counts: pa.Table) -> list:
            _, inverse = np.unique(key_counts["tag"].to_numpy(), return_inverse=True)
            return [
                np.bincount(inverse, key_counts["count"].to_numpy()).astype(np.float32)[
                    inverse
                ]
            ]

        requests = self.ask(
            count_block_keys,
            pa.schema({"tag": tag_type, "count": pa.int32()}),
            *responses,
        )
        return self.answer(requests, sum_counts, pa.schema({"total": pa.float32()}))

    def _format(self, schema: pa.Schema) -> MessageCodec:
        return MessageCodec(schema, self._compress, self._route)

    def _relayed(
        self, messages_df: DataFrame, codec: MessageCodec, destination: str
    ) -> ShuffleMessages:
        """Forward messages through any shuffle hops that remain after the first."""

        def make_relay(hop: int) -> Callable[[pa.Table], pa.Table]:
            return lambda messages: codec.pack(codec.unpack(messages), destination, hop)

        for hop in range(2, self._route.hops + 1):
            messages_df = self._grouped(messages_df, "address").applyInArrow(
                make_relay(hop), MESSAGE_SCHEMA
            )
        return ShuffleMessages(messages_df, codec)

    def _grouped(self, df: DataFrame, key: str) -> GroupedData:
        return df.repartitionById(self.tasks, key).groupBy(key)


def _compress_texts(df: DataFrame) -> DataFrame:
    text_idx = df.columns.index("text")

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.set_column(text_idx, "text", zstd_compress(batch[text_idx]))
            for batch in batches
        )

    fields = [
        StructField("text", BinaryType()) if field.name == "text" else field
        for field in df.schema
    ]
    return df.mapInArrow(compress_batches, StructType(fields))
