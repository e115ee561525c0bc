"""Batch jobs: each reads its inputs, applies the layer transformations and writes warehouse tables."""
