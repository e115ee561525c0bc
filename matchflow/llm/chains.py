"""Order documents for packing into training sequences.

A chain is a series of consecutive sequences. The nearest unused neighbours of its seed document fill the context
window, and the document that starts the next window becomes the next seed. Chains advance in batches, so one search
serves many seeds. They then claim hits one chain at a time, and a chain whose hits are all used searches again
instead of falling back to a worse neighbour.

The driver assigns the hits. Everything it stores, collects and broadcasts is bounded by the limits below, which
affect the number of searches but never which neighbours a seed can find.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from matchflow.llm.corpus_index import CorpusIndex

# Longer chains need less padding but more sequential searches.
_SEQUENCES_PER_CHAIN = 64
_MAX_CHAINS = 2048
# Per-search limits on seed tokens and hits. A seed that needs more hits gets them from the next search.
_MOST_SEED_TOKENS = 1 << 22
_LEAST_DEPTH, _MOST_HITS = 64, 1 << 19
# Number of assigned documents to buffer before yielding them and removing them from the index.
_MOST_PENDING = 1 << 16


@dataclass
class _Chain:
    number: int
    seed: int = 0
    seed_tokens: int = 0
    written: int = 0


def chain_documents(
    index: CorpusIndex, documents: int, tokens: int, seq_len: int
) -> Iterator[np.ndarray]:
    """Yield batches of (document number, chain number, token offset in the chain) rows, in assignment order."""
    num_chains = min(
        math.ceil(tokens / (seq_len * _SEQUENCES_PER_CHAIN)), _MAX_CHAINS, documents
    )
    chains, used_docs, pending = deque(map(_Chain, range(num_chains))), set(), []

    def extend_chain(
        chain: _Chain, doc_numbers: np.ndarray, token_counts: np.ndarray
    ) -> int:
        """Append unused hits until one starts a new sequence. Return the number of hits scanned."""
        for rank, (doc_number, num_tokens) in enumerate(
            zip(doc_numbers.tolist(), token_counts.tolist()), 1
        ):
            if num_tokens and doc_number not in used_docs:
                used_docs.add(doc_number)
                pending.append((doc_number, chain.number, start := chain.written))
                chain.written += num_tokens
                if (chain.written - 1) // seq_len * seq_len >= start:
                    chain.seed, chain.seed_tokens = doc_number, num_tokens
                    return rank
        return len(doc_numbers)

    scan_depths = [
        extend_chain(*args)
        for args in zip(chains, *(row.T for row in index.first_documents(num_chains)))
    ]
    num_indexed = documents
    while len(pending) < num_indexed:
        batch, prev_pending = _next_chain_batch(chains), len(pending)
        depth = int(
            np.clip(
                2 * np.quantile(scan_depths, 0.9),
                _LEAST_DEPTH,
                _MOST_HITS // len(batch),
            )
        )
        hits = index.neighbours(
            [chain.seed for chain in batch], np.fromiter(used_docs, np.int64), depth
        )
        scan_depths = [extend_chain(*args) for args in zip(batch, *hits)]

        # Compacting the index is worthwhile once half of it is used, unless only a few searches remain.
        num_unused = num_indexed - len(pending)
        if len(pending) >= _MOST_PENDING or 8 * (
            len(pending) - prev_pending
        ) < num_unused <= len(pending):
            seeds = {chain.seed for chain in chains}
            index.remove(
                np.fromiter(used_docs - seeds, np.int64), num_unused / documents
            )
            yield np.array(pending)
            num_indexed, used_docs, pending = num_unused, seeds, []
    if pending:
        yield np.array(pending)


def _next_chain_batch(chains: deque[_Chain]) -> list[_Chain]:
    """Return the next round-robin batch of chains and rotate them to the back of the queue."""
    cumulative_tokens = np.cumsum([chain.seed_tokens for chain in chains])
    batch = list(chains)[
        : max(np.searchsorted(cumulative_tokens, _MOST_SEED_TOKENS, "right"), 1)
    ]
    chains.rotate(-len(batch))
    return batch
