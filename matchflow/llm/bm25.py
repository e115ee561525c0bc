"""A single shard of a BM25 inverted index, with exact batch scoring and top-k retrieval."""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from matchflow.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, concat_ranges

# Standard BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75

# A hit is packed into one integer, `doc_number - (score_bits << 32)`, so smaller values rank higher.
MAX_DOC_NUMBER = (1 << 32) - 1
NO_HIT = MAX_DOC_NUMBER + 1

# Posting lists are padded to rows of this size, because NumPy gathers whole rows much faster than single postings.
_POSTINGS_PER_ROW = 8
# Work is chunked so that arrays fit in the CPU cache and reuse the previous chunk's memory.
_ROWS_AT_ONCE, _QUERIES_AT_ONCE = 1 << 13, 256
# Approximate number of matrix product cells that take as long to compute as traversing one posting.
_CELLS_PER_POSTING = 170
_MAX_STORED_CELLS_PER_POSTING = 32


class CorpusStats(NamedTuple):
    documents: int
    mean_length: float


class QueryBatch(NamedTuple):
    """Dictionary-encoded queries: `places[offsets[i] : offsets[i + 1]]` are query `i`'s indices into the distinct `terms`."""

    terms: np.ndarray
    places: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, term_lists: Sequence[np.ndarray]) -> QueryBatch:
        terms, term_ids = np.unique(np.concatenate(term_lists), return_inverse=True)
        return cls(
            terms,
            term_ids.astype(np.int32),
            sizes_to_offsets([len(term_list) for term_list in term_lists]),
        )


class ShardIndex(NamedTuple):
    """The inverted index of one shard.

    Each term has a key in the sorted `keys`, which is the same in all shards, a corpus-wide IDF (`rarity`), and a
    posting list of documents and term frequencies. Each document has a length normalization factor (`damping`), a
    token count (`tokens`), and a corpus-wide document number (`numbers`).
    """

    keys: np.ndarray
    rarity: np.ndarray
    list_sizes: np.ndarray
    list_docs: np.ndarray
    list_counts: np.ndarray
    damping: np.ndarray
    tokens: np.ndarray
    numbers: np.ndarray

    @classmethod
    def build(
        cls,
        postings: tuple[np.ndarray, ...],
        keys: np.ndarray,
        doc_freqs: np.ndarray,
        doc_lengths: np.ndarray,
        tokens: np.ndarray,
        corpus_stats: CorpusStats,
    ) -> ShardIndex:
        """Build an index from (document, term, count) postings. `doc_freqs` are corpus-wide document frequencies."""
        # Drop terms that occur in only one document of the corpus, since they cannot match a neighbour.
        is_shared = doc_freqs > 1
        docs, terms, counts = (column[is_shared[postings[1]]] for column in postings)
        term_order = np.sort((terms << 32) | np.arange(len(terms))) & 0xFFFFFFFF
        shared_freqs = doc_freqs[is_shared].astype(float)
        idf = np.log1p(
            np.maximum(corpus_stats.documents - shared_freqs + 0.5, 0.5)
            / (shared_freqs + 0.5)
        )
        length_norm = K1 * (1 - B + B * doc_lengths / max(corpus_stats.mean_length, 1))
        posting_lists = (
            np.bincount(terms, minlength=len(keys))[is_shared],
            docs[term_order],
            counts[term_order],
        )
        term_fields = (
            keys[is_shared],
            idf.astype(np.float32),
            *map(_downcast_counts, posting_lists),
        )
        return cls(
            *term_fields,
            length_norm.astype(np.float32),
            tokens.astype(np.uint32),
            np.arange(len(tokens)),
        )

    @classmethod
    def merge(cls, parts: Sequence[ShardIndex]) -> ShardIndex:
        """Merge several indexes into one that covers all of their documents."""
        doc_offsets = sizes_to_offsets([len(part.numbers) for part in parts]).astype(
            np.uint32
        )
        shifted = (
            part._replace(list_docs=part.list_docs + offset)
            for part, offset in zip(parts, doc_offsets)
        )
        combined = cls(*map(np.concatenate, zip(*shifted)))
        key_order = np.argsort(combined.keys, kind="stable")
        keys, group_starts = np.unique(combined.keys[key_order], return_index=True)
        posting_idx = concat_ranges(
            sizes_to_offsets(combined.list_sizes)[key_order],
            combined.list_sizes[key_order],
        )
        return combined._replace(
            keys=keys,
            rarity=combined.rarity[key_order[group_starts]],
            list_sizes=_downcast_counts(
                np.add.reduceat(
                    combined.list_sizes[key_order], group_starts, dtype=np.int64
                )
            ),
            list_docs=_downcast_counts(combined.list_docs[posting_idx]),
            list_counts=combined.list_counts[posting_idx],
        )

    @classmethod
    def from_bytes(cls, stored: bytes) -> ShardIndex:
        buffer = io.BytesIO(stored)
        return cls(*(np.load(buffer) for _ in cls._fields))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        for array in self:
            np.save(buffer, array)
        return buffer.getvalue()

    def without(self, numbers: np.ndarray) -> ShardIndex:
        """Return a copy of the index with the given document numbers removed."""
        doc_mask = ~np.isin(self.numbers, numbers)
        posting_mask = doc_mask.take(self.list_docs)
        sizes = np.add.reduceat(
            posting_mask,
            sizes_to_offsets(self.list_sizes)[:-1],
            dtype=self.list_sizes.dtype,
        )
        new_doc_idx = (np.cumsum(doc_mask) - 1).astype(self.list_docs.dtype)
        term_fields = (column[sizes > 0] for column in (self.keys, self.rarity, sizes))
        doc_fields = (
            column[doc_mask] for column in (self.damping, self.tokens, self.numbers)
        )
        return ShardIndex(
            *term_fields,
            new_doc_idx.take(self.list_docs[posting_mask]),
            self.list_counts[posting_mask],
            *doc_fields,
        )

    def terms(self, numbers: np.ndarray) -> dict[int, np.ndarray]:
        """Map each given document number found in this shard to the keys of its indexed (shared) terms."""
        doc_mask = np.isin(self.numbers, numbers)
        posting_idx = np.flatnonzero(doc_mask.take(self.list_docs))
        keys = self.keys[
            np.searchsorted(sizes_to_offsets(self.list_sizes), posting_idx, "right") - 1
        ]
        docs = self.list_docs[posting_idx]
        ends = np.cumsum(np.bincount(docs, minlength=len(doc_mask))[doc_mask])
        return dict(
            zip(
                self.numbers[doc_mask].tolist(),
                np.split(keys[np.argsort(docs, kind="stable")], ends),
            )
        )

    def scores(self, queries: QueryBatch) -> Iterator[np.ndarray]:
        """Yield the float32 scores of all documents for each query, in order.

        Terms common to many queries and documents are scored with a dense matrix product, the rest via posting lists.
        This split varies by shard, so the scores of duplicate documents may differ in their least significant bits.
        """
        num_queries = len(queries.offsets) - 1
        num_docs = len(self.numbers)
        list_ids = np.searchsorted(self.keys, queries.terms)
        sizes = np.append(self.list_sizes, 0)[list_ids] * (
            np.pad(self.keys, (0, 1))[list_ids] == queries.terms
        )
        is_dense = (
            sizes * np.bincount(queries.places) * _CELLS_PER_POSTING
            > num_queries * num_docs
        )
        is_dense &= sizes * _MAX_STORED_CELLS_PER_POSTING > num_docs
        weight_matrix = self._matrix(list_ids[is_dense])
        matrix_rows = np.cumsum(is_dense) - 1
        row_counts = _count_posting_rows(sizes) * ~is_dense
        (docs, weights), row_offsets = self._padded(
            list_ids[row_counts > 0]
        ), sizes_to_offsets(row_counts)

        for chunk_start in range(0, num_queries, _QUERIES_AT_ONCE):
            offsets = queries.offsets[chunk_start : chunk_start + _QUERIES_AT_ONCE + 1]
            term_ids = queries.places[offsets[0] : offsets[-1]].astype(np.intp)
            dense_idx = np.flatnonzero(is_dense[term_ids])
            query_matrix = np.zeros((len(offsets) - 1, len(weight_matrix)), np.float32)
            query_matrix[
                sizes_to_segment_ids(np.diff(offsets))[dense_idx],
                matrix_rows[term_ids[dense_idx]],
            ] = 1
            counts = row_counts[term_ids]
            rows_by_query = np.split(
                concat_ranges(row_offsets[term_ids], counts),
                sizes_to_offsets(counts)[offsets[1:-1] - offsets[0]],
            )
            for scores, rows in zip(query_matrix @ weight_matrix, rows_by_query):
                np.add.at(
                    scores,
                    docs.take(rows, axis=0).ravel().astype(np.intp),
                    weights.take(rows, axis=0).ravel(),
                )
                yield scores

    def _matrix(self, list_ids: np.ndarray) -> np.ndarray:
        """Build a dense term-document matrix of BM25 weights for the given posting lists."""
        (docs, weights), matrix = self._padded(list_ids), np.zeros(
            (len(list_ids), len(self.numbers)), np.float32
        )
        boundaries = sizes_to_offsets(_count_posting_rows(self.list_sizes[list_ids]))[
            1:-1
        ]
        for row, term_docs, term_weights in zip(
            matrix, np.split(docs, boundaries), np.split(weights, boundaries)
        ):
            np.add.at(row, term_docs.ravel().astype(np.intp), term_weights.ravel())
        return matrix

    def _padded(self, list_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the given posting lists, in order, as padded rows of documents and BM25 weights. Padding has zero weight."""
        offsets = sizes_to_offsets(self.list_sizes)
        row_counts = _count_posting_rows(self.list_sizes[list_ids])
        terms = np.repeat(list_ids, row_counts)
        starts = offsets[terms] + _POSTINGS_PER_ROW * concat_ranges(0, row_counts)
        docs, counts = (
            _gather_posting_rows(postings, starts)
            for postings in (self.list_docs, self.list_counts)
        )
        # Built here because a module constant would be pickled with the task. An unpickled array has a copy of its
        # dtype, which the weights would inherit, and `np.add.at` only uses its fast path for NumPy's built-in dtypes.
        fill_masks = np.tri(_POSTINGS_PER_ROW + 1, _POSTINGS_PER_ROW, -1, np.float32)
        weights = fill_masks.take(offsets[terms + 1] - starts, axis=0, mode="clip")
        for chunk_start in range(0, len(terms), _ROWS_AT_ONCE):
            chunk = slice(chunk_start, chunk_start + _ROWS_AT_ONCE)
            scaled_idf = np.repeat(
                self.rarity[terms[chunk]] * (K1 + 1), _POSTINGS_PER_ROW
            ).reshape(-1, _POSTINGS_PER_ROW)
            tf = counts[chunk].astype(np.float32)
            weights[chunk] *= scaled_idf * (tf / (tf + self.damping.take(docs[chunk])))
        return docs, weights


class TopKHits:
    """Accumulates the top `depth` `hits` for each query across the shards added so far. Hits are unsorted."""

    def __init__(self, queries: QueryBatch, depth: int) -> None:
        self.queries = queries
        self.hits = np.full((len(queries.offsets) - 1, depth), NO_HIT)

    def add(self, shard: ShardIndex) -> None:
        for top_hits, scores in zip(self.hits, shard.scores(self.queries)):
            # Scores are non-negative, so their bit patterns sort in the same order. The worst retained hit is last.
            score_bits = scores.view(np.int32)
            threshold = -(int(top_hits[-1]) >> 32)
            if threshold <= 0 and len(score_bits) > len(top_hits):
                threshold = np.partition(score_bits, -len(top_hits))[-len(top_hits)]
            (candidates,) = (score_bits >= threshold).nonzero()
            merged = np.concatenate(
                [
                    top_hits,
                    shard.numbers[candidates]
                    - (score_bits[candidates].astype(np.int64) << 32),
                ]
            )
            merged.partition(len(top_hits) - 1)
            top_hits[:] = merged[: len(top_hits)]


def _count_posting_rows(sizes: np.ndarray) -> np.ndarray:
    return -(-sizes.astype(np.int64) // _POSTINGS_PER_ROW)


def _gather_posting_rows(postings: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Gather the row of postings at each start offset, reading each row as a single value."""
    padded = np.pad(postings, (0, _POSTINGS_PER_ROW))
    row_dtype = f"V{_POSTINGS_PER_ROW * postings.itemsize}"
    strided_rows = np.ndarray(len(postings), row_dtype, padded, strides=padded.strides)
    return strided_rows[starts].view(postings.dtype).reshape(-1, _POSTINGS_PER_ROW)


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
