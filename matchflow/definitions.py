"""Reference SQL definitions of the named queries, in the DuckDB dialect.

Each lives in `sql/<name>.sql` beside its query and is written for clarity rather than scale. The tests
run it on the same tables and compare the rows. A `-- uses: a, b as c` line includes other statements
as CTEs, optionally aliased.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_definition(name: str) -> bool:
    return name in _load_statements()


def build_sql_definition(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{alias} AS (\n{sql})" for alias, sql in _resolve_ctes(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_ctes(reference: str) -> dict[str, str]:
    name, _, alias = reference.strip().partition(" as ")
    ctes: dict[str, str] = {}
    for line in _USES_PATTERN.findall(_load_statements()[name]):
        for dependency in line.split(","):
            ctes |= _resolve_ctes(dependency)
    return ctes | {alias or name: _load_statements()[name]}
