"""Structured Streaming jobs that incrementally update warehouse tables.

Documents can arrive days late and corrections years late, and none may be dropped, so no watermark
would let a state store evict state safely. State is therefore kept in the tables themselves: each
micro-batch is reduced independently and merged into them. The result does not depend on batch
boundaries, batch order, or whether a batch is replayed after a restart.
"""
