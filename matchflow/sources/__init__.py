"""Readers and writers for landed JSON, Parquet tables, relational databases and CSV reports."""
