"""Exact top-k maximum inner product search, with queries and data indexed together as one cover tree.

The top levels of the tree are built from a sample and partition the space into cells. Each cell's queries and data
are split into blocks, whose own trees form the lower levels. A query block is first searched against one data block
from its most promising cell, which gives a lower bound on each query's kth score. It is then routed only to the cells
that can reach that bound, given their covering radius.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    floor,
    lit,
    pmod,
    row_number,
    transform,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from matchflow.functions.columns import named
from matchflow.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    combine_chunks,
)
from matchflow.llm.cover_trees import CoverTree, dual_tree_search, may_reach_threshold
from matchflow.operators.checkpoints import checkpoint
from matchflow.operators.joins import disable_broadcast

_BLOCK_COMPONENTS = 1 << 18
# These bound the size of the sample collected to the driver. The sample only guides the search; results stay exact.
_SAMPLE_ROWS_PER_CELL, _MOST_CELLS = 8, 1024


def top_k_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 5,
    exclude_own_id: bool = True,
    block_rows: int | None = None,
    leaf_size: int = 32,
) -> DataFrame:
    """Return up to `k` highest-scoring rows of `data` per query, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding` columns. Each cell is hash-partitioned into blocks of about `block_rows`
    rows (two megabytes by default), which also spreads out duplicate vectors. The data is indexed eagerly.

    If both inputs hold integers, scores are exact and a 64-bit overflow fails the job; otherwise scores are
    doubles. Ties go to the smaller `vec_id`. Rows with a null id or vector, or with a null or non-finite
    component, are dropped. Shorter vectors are zero-padded. Duplicate data rows are all ranked, and queries
    with the same id share one result list.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, data)
    )
    numeric_type = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    queries, data = _filter_valid_vectors(
        queries, numeric_type
    ).distinct(), _filter_valid_vectors(data, numeric_type)
    shape_aggs = named(rows="count(*)", width="zeroifnull(max(size(embedding)))")
    (_, query_width), (data_rows, data_width) = (
        queries.agg(*shape_aggs).first(),
        data.agg(*shape_aggs).first(),
    )
    width = max(query_width, data_width, 1)
    cell_index = _CellIndex.of(
        data,
        data_rows,
        width,
        block_rows or math.ceil(_BLOCK_COMPONENTS / width),
        leaf_size,
    )

    data_trees, block_counts = cell_index.index(data)
    data_trees = checkpoint(data_trees)
    search = _TwoPassSearch.over(
        data_trees, cell_index.centres, block_counts, k, exclude_own_id
    )
    data_blocks = disable_broadcast(data_trees.selectExpr("block", "tree AS data"))
    probe_block = lit(search.home_blocks(cell_index.centres))[col("cell")]
    query_blocks = cell_index.index(queries)[0].select(
        probe_block.alias("block"), col("tree").alias("queries")
    )
    probe_results = query_blocks.join(data_blocks, "block").mapInArrow(
        search.probe, "queries binary, floors binary, to array<long>"
    )
    block_pairs = probe_results.selectExpr(
        "queries", "floors", "explode(`to`) AS block"
    ).join(data_blocks, "block")

    candidates = block_pairs.mapInArrow(
        search.finish, f"query_id long, vec_id long, score {numeric_type}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def quantise_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Drop invalid vectors and quantise each component x to floor(scale * x)."""
    return _filter_valid_vectors(vectors, "double").withColumn(
        "embedding", transform("embedding", lambda x: floor(scale * x))
    )


@dataclass(frozen=True)
class _CellIndex:
    """The top levels of the tree, which assign each vector to the cell with the nearest centre."""

    centres: np.ndarray
    block_rows: int
    leaf_size: int

    @classmethod
    def of(
        cls, data: DataFrame, rows: int, width: int, block_rows: int, leaf_size: int
    ) -> _CellIndex:
        num_cells = min(rows // block_rows, _MOST_CELLS)
        centres = np.zeros((1, width))
        if num_cells > 1:
            sample_size = _SAMPLE_ROWS_PER_CELL * num_cells
            row_hash = xxhash64("vec_id", "embedding")
            sample = (
                data.filter(row_hash % max(rows // (2 * sample_size), 1) == 0)
                .orderBy(row_hash)
                .limit(sample_size)
                .toArrow()
            )
            if len(sample):
                centres = CoverTree.build(
                    _points(sample["embedding"], width), np.arange(len(sample)), 1
                ).top(num_cells)
        return cls(centres.astype(np.float64), block_rows, leaf_size)

    def index(self, vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
        """Return each `block` with its `cell`, `tree` and `reach` (radius from the cell centre), and block counts per cell."""

        @arrow_udf("int")
        def find_nearest_cell(embeddings: pa.Array) -> pa.Array:
            similarity = _points(embeddings, self.centres.shape[1]) @ self.centres.T
            similarity -= np.square(self.centres).sum(axis=1) / 2
            return pa.array(similarity.argmax(axis=1), pa.int32())

        assigned = vectors.withColumn("cell", find_nearest_cell("embedding"))
        block_counts = np.ones(len(self.centres), np.int64)
        for cell, row_count in assigned.groupBy("cell").count().collect():
            block_counts[cell] = max(round(row_count / self.block_rows), 1)
        first_block, num_blocks = (
            lit(by_cell)[col("cell")]
            for by_cell in (sizes_to_offsets(block_counts), block_counts)
        )
        grouped = assigned.withColumn(
            "block", first_block + pmod(xxhash64("vec_id", "embedding"), num_blocks)
        ).groupBy("block")
        trees = grouped.applyInArrow(
            lambda rows: self._build(rows),
            "block long, cell int, tree binary, reach double",
        )
        return trees, block_counts

    def _build(self, rows: pa.Table) -> pa.Table:
        points = _points(rows["embedding"], self.centres.shape[1])
        buffer = io.BytesIO()
        np.savez(
            buffer,
            **CoverTree.build(
                points, rows["vec_id"].to_numpy(), self.leaf_size
            )._asdict(),
        )
        radius = np.linalg.norm(
            points - self.centres[rows["cell"][0].as_py()], axis=1
        ).max()
        key_columns = {name: rows[name][:1] for name in ("block", "cell")}
        return pa.table(key_columns | {"tree": [buffer.getvalue()], "reach": [radius]})


class _TwoPassSearch(NamedTuple):
    """A two-pass search over non-empty cells. Each has a bounding ball and a block range whose first block is non-empty."""

    centres: np.ndarray
    radii: np.ndarray
    first_blocks: np.ndarray
    block_counts: np.ndarray
    k: int
    exclude_own_id: bool

    @classmethod
    def over(
        cls,
        trees: DataFrame,
        centres: np.ndarray,
        block_counts: np.ndarray,
        k: int,
        exclude_own_id: bool,
    ) -> _TwoPassSearch:
        cell_stats = trees.groupBy("cell").agg(F.max("reach"), F.min("block")).toArrow()
        cells, radii, first_blocks = (
            column.to_numpy() for column in cell_stats.columns
        )
        return cls(
            centres[cells],
            radii,
            first_blocks,
            np.cumsum(block_counts)[cells] - first_blocks,
            k,
            exclude_own_id,
        )

    def home_blocks(self, query_centres: np.ndarray) -> np.ndarray:
        if not len(self.centres):
            return np.zeros(len(query_centres), np.int64)
        return self.first_blocks[(query_centres @ self.centres.T).argmax(axis=1)]

    def probe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each query block with lower bounds on its kth scores (`floors`) and the data blocks to search (`to`)."""
        for batch in batches:
            for query_bytes, data_bytes in zip(batch["queries"], batch["data"]):
                query_tree = _deserialise_tree(query_bytes)
                lower_bounds = dual_tree_search(
                    query_tree,
                    _deserialise_tree(data_bytes),
                    self.k,
                    self.exclude_own_id,
                ).floors
                is_candidate = may_reach_threshold(
                    query_tree.points, lower_bounds, self.centres, self.radii
                )
                target_blocks = concat_ranges(
                    self.first_blocks[is_candidate], self.block_counts[is_candidate]
                )
                yield pa.record_batch(
                    {
                        "queries": [query_bytes],
                        "floors": [lower_bounds.tobytes()],
                        "to": [target_blocks],
                    }
                )

    def finish(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_bytes, data_bytes, lower_bounds in zip(
                batch["queries"], batch["data"], batch["floors"]
            ):
                trees = _deserialise_tree(query_bytes), _deserialise_tree(data_bytes)
                result = dual_tree_search(
                    *trees,
                    self.k,
                    self.exclude_own_id,
                    np.frombuffer(lower_bounds.as_py()),
                )
                yield pa.record_batch(
                    list(map(pa.array, result[:3])),
                    names=["query_id", "vec_id", "score"],
                )


def _filter_valid_vectors(vectors: DataFrame, number: str) -> DataFrame:
    typed_vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", f"CAST(embedding AS array<{number}>) AS embedding"
    )
    return typed_vectors.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(double(x)) < double('infinity'))"
    )


def _points(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    embeddings = combine_chunks(embeddings)
    sizes = embeddings.value_lengths().to_numpy()
    components = embeddings.flatten().to_numpy()
    points = np.zeros((len(embeddings), width), components.dtype)
    points[sizes_to_segment_ids(sizes), concat_ranges(0, sizes)] = components
    return points


def _deserialise_tree(stored: pa.Scalar) -> CoverTree:
    return CoverTree(**np.load(io.BytesIO(stored.as_py())))
