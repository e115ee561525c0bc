"""Regular expressions for matching JSON structure. They never backtrack, so they run in linear time."""

from __future__ import annotations

STRING = r'"(?:[^"\\]++|\\.)*+"'


def nested_json_pattern(max_depth: int) -> str:
    """Return a pattern that matches an object or array nested at most `max_depth` levels deep."""
    inner = f"|{nested_json_pattern(max_depth - 1)}" if max_depth > 1 else ""
    return rf'[\[{{](?:[^"\[\]{{}}]++|{STRING}{inner})*+[\]}}]'


def array_opening(key: str) -> str:
    return rf'"{key}"\s*+:\s*+\['


def skip_until_pattern(stop_pattern: str, skip_pattern: str) -> str:
    """Return a pattern that consumes JSON strings and `skip_pattern` matches up to the start of `stop_pattern`."""
    return f"(?:(?!{stop_pattern})(?:{STRING}|{skip_pattern}))*+"
