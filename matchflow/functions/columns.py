"""Helpers for converting SQL expressions to columns and Python values to SQL."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword for `select` or `agg`, e.g. `named(matches="count(*)")`."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its name, to roll up partial counts."""
    return named(**{name: f"sum({quoted(name)})" for name in names})


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def listed(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(quoted(name) for name in names)


def timestamp_literal(timestamp: datetime) -> str:
    """Format a datetime as a `TIMESTAMP_NTZ` literal, independent of the session time zone."""
    return f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat(sep=' ')}'"
