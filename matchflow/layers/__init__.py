"""Transformations between layers: documents to bronze, bronze to silver, and matches to summary.

Each is a plain function that takes DataFrames and returns a DataFrame. `matchflow.plans` handles table I/O.
"""
