"""Exact BM25 search over the unused documents of a corpus.

Index shards are stored as a Parquet table in the shared directory and are not shuffled during a search. The caller
controls the size of everything that is transferred: the queries, their top hits, and the numbers of the documents
used since the shards were last compacted.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col

from matchflow.llm.arrays import to_binary_array, flatten_bytes
from matchflow.llm.bm25 import MAX_DOC_NUMBER, NO_HIT, TopKHits, QueryBatch, ShardIndex
from matchflow.llm.memory import release_memory
from matchflow.llm.staging import eager_shuffle_cleanup, staged_steps
from matchflow.session import session_setting

# Larger shards use more memory; smaller shards take more time per query-document pair.
_MAX_BLOCKS_PER_SHARD = 5
_MOST_HITS_COLLECTED = 1 << 20
_CHUNK_BYTES = 1 << 19
_HITS_SCHEMA = "slice int, hits binary, tokens binary"


class Neighbours(NamedTuple):
    """Document `numbers` and `tokens` counts, one row per query, best first. `tokens` is 0 after the last hit."""

    numbers: np.ndarray
    tokens: np.ndarray


class CorpusIndex:
    """A sharded index over a corpus of `block_count` blocks. Closing it deletes the stored shards."""

    def __init__(self, spark: SparkSession, block_count: int) -> None:
        self._spark = spark
        self._block_count = block_count
        self._tasks = min(spark.sparkContext.defaultParallelism, block_count)
        self._storage = ExitStack()
        self._shards: DataFrame | None = None

    def fill(self, indexes: DataFrame, numbers: DataFrame) -> None:
        """Merge the `postings` of each `block` into shards, assigning the document in each `row` its `number`."""

        def build_shard(parts: pa.Table, doc_numbers: pa.Table) -> pa.Table:
            ordered_numbers = doc_numbers.sort_by(
                [("block", "ascending"), ("row", "ascending")]
            )["number"].to_numpy()
            merged = release_memory(
                ShardIndex.merge(list(_deserialize_indexes(parts.sort_by("block"))))
            )
            return pa.table(
                {
                    "shard": parts["shard"][:1],
                    "postings": [merged._replace(numbers=ordered_numbers).to_bytes()],
                }
            )

        cogrouped = self._regrouped(indexes, "block", 1).cogroup(
            self._regrouped(numbers, "block", 1)
        )
        self._store(cogrouped.applyInArrow(build_shard, "shard int, postings binary"))

    def remove(self, numbers: np.ndarray, remaining_fraction: float) -> None:
        """Rewrite the shards without the given documents, compacting into fewer shards as the corpus shrinks."""

        def compact_shard(parts: pa.Table) -> pa.Table:
            merged = release_memory(
                ShardIndex.merge(
                    [index.without(numbers) for index in _deserialize_indexes(parts)]
                )
            )
            return pa.table(
                {"shard": parts["shard"][:1], "postings": [merged.to_bytes()]}
            )

        self._store(
            self._regrouped(self._shards, "shard", remaining_fraction).applyInArrow(
                compact_shard, self._shards.schema
            )
        )

    def first_documents(self, count: int) -> Neighbours:
        """Return the `count` lowest-numbered documents as the single result row of an empty query."""
        return self._search(
            QueryBatch.of([np.empty(0, np.uint64)]), np.empty(0, np.int64), count
        )

    def neighbours(
        self, seeds: Sequence[int], excluded: np.ndarray, depth: int
    ) -> Neighbours:
        """Return the top `depth` documents per seed, skipping `excluded`. Ties go to the lower document number."""
        with _single_row_arrow_batches(self._spark):
            seed_terms = self._on_shards(
                partial(_extract_seed_terms, np.array(seeds)),
                "number long, terms binary",
            ).toArrow()
        terms_by_seed = dict(zip(*seed_terms.to_pydict().values()))
        return self._search(
            QueryBatch.of(
                [np.frombuffer(terms_by_seed[seed], np.uint64) for seed in seeds]
            ),
            excluded,
            depth,
        )

    def close(self) -> None:
        self._storage.close()

    def _search(
        self, queries: QueryBatch, excluded: np.ndarray, depth: int
    ) -> Neighbours:
        """Search all shards and merge the hits that each task returns for every query.

        Small results are merged on the driver. Larger ones are merged on the executors, one query slice per task.
        """
        request = self._spark.sparkContext.broadcast((tuple(queries), excluded))
        merge_on_driver = (
            self._tasks * len(queries.offsets) * depth <= _MOST_HITS_COLLECTED
        )
        try:
            with eager_shuffle_cleanup(self._spark), _single_row_arrow_batches(
                self._spark
            ):
                task_hits = self._on_shards(
                    partial(
                        _search_shards,
                        request,
                        depth,
                        1 if merge_on_driver else self._tasks,
                    ),
                    _HITS_SCHEMA,
                )
                if merge_on_driver:
                    merged = _merge_hits(depth, task_hits.toArrow())
                else:
                    slices = task_hits.repartitionById(self._tasks, "slice").groupBy(
                        "slice"
                    )
                    merged = slices.applyInArrow(
                        lambda parts: _merge_hits(depth, parts), _HITS_SCHEMA
                    ).toArrow()
        finally:
            request.destroy()
        hits, tokens = _unpack_hits(merged.sort_by("slice"), (-1, depth))
        return release_memory(Neighbours(hits & MAX_DOC_NUMBER, tokens))

    def _on_shards(
        self, func: Callable[..., Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Map `func` over the shards in chunks, as the JVM would retain the large off-heap buffers whole shards need."""
        chunk_offsets = (
            f"explode(sequence(0, length(postings) - 1, {_CHUNK_BYTES})) AS start"
        )
        chunk_exprs = (
            f"substring(postings, start + 1, {_CHUNK_BYTES})",
            f"start + {_CHUNK_BYTES} >= length(postings)",
        )
        chunks = (
            self._shards.selectExpr("postings", chunk_offsets)
            .selectExpr(*chunk_exprs)
            .toDF("piece", "is_last")
        )
        return chunks.coalesce(self._tasks).mapInArrow(func, schema)

    def _regrouped(
        self, rows: DataFrame, key: str, remaining_fraction: float
    ) -> GroupedData:
        """Group rows by shard. The shard count per task is a power of two, so pairwise merges keep sizes balanced."""
        min_shards_per_task = (
            self._block_count
            * remaining_fraction
            / (_MAX_BLOCKS_PER_SHARD * self._tasks)
        )
        shard_count = self._tasks << math.ceil(math.log2(max(min_shards_per_task, 1)))
        return (
            rows.withColumn("shard", col(key) % shard_count)
            .repartitionById(shard_count, "shard")
            .groupBy("shard")
        )

    def _store(self, shards: DataFrame) -> None:
        with self._storage.pop_all():
            self._shards = self._storage.enter_context(staged_steps(self._spark))(
                shards
            )


def _single_row_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    return session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "1")


def _deserialize_indexes(parts: pa.Table) -> Iterator[ShardIndex]:
    return (
        ShardIndex.from_bytes(serialized.as_py()) for serialized in parts["postings"]
    )


def _reassemble_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[ShardIndex]:
    chunks = []
    for batch in batches:
        for chunk, is_last in zip(*batch.to_pydict().values()):
            chunks.append(chunk)
            if is_last:
                index = ShardIndex.from_bytes(b"".join(chunks))
                chunks = []
                yield index


def _extract_seed_terms(
    seeds: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for index in _reassemble_indexes(batches):
        if terms := index.terms(seeds):
            yield pa.record_batch(
                {
                    "number": list(terms),
                    "terms": [keys.tobytes() for keys in terms.values()],
                }
            )


def _search_shards(
    request: Broadcast, depth: int, slices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    queries, excluded = request.value
    top_k = TopKHits(QueryBatch(*queries), depth)
    doc_lengths = [np.zeros(1, np.uint64)]
    for index in _reassemble_indexes(batches):
        index = index.without(excluded)
        top_k.add(index)
        doc_lengths.append(index.numbers.astype(np.uint64) << 32 | index.tokens)

    doc_lengths = release_memory(np.sort(np.concatenate(doc_lengths)))
    tokens = doc_lengths[
        np.searchsorted(doc_lengths, top_k.hits.view(np.uint64) << 32)
    ].astype(np.uint32) * (top_k.hits != NO_HIT)
    slice_offsets = depth * np.unique(
        np.linspace(0, len(tokens), slices + 1, dtype=np.int64)
    )
    packed = (
        to_binary_array(values, slice_offsets).cast(pa.binary())
        for values in (top_k.hits, tokens)
    )
    yield pa.record_batch(
        [np.arange(len(slice_offsets) - 1, dtype=np.int32), *packed],
        names=["slice", "hits", "tokens"],
    )


def _merge_hits(depth: int, parts: pa.Table) -> pa.Table:
    hits, tokens = map(np.hstack, _unpack_hits(parts, (len(parts), -1, depth)))
    top_indices = np.argpartition(hits, depth - 1)[:, :depth]
    top_indices = np.take_along_axis(
        top_indices, np.argsort(np.take_along_axis(hits, top_indices, 1)), 1
    )
    packed = (
        [np.take_along_axis(values, top_indices, 1).tobytes()]
        for values in (hits, tokens)
    )
    return pa.table([parts["slice"][:1], *packed], names=parts.column_names)


def _unpack_hits(
    parts: pa.Table, shape: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    hits, tokens = (flatten_bytes(parts[name])[0] for name in ("hits", "tokens"))
    return hits.view(np.int64).reshape(shape), tokens.view(np.uint32).reshape(shape)
