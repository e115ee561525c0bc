"""SQL expressions that rebuild an envelope from a malformed JSON body, so that its valid documents are not lost.

Missing data is never inferred. Malformed text keeps its position in the array, as a JSON string, and is quarantined.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from matchflow.sources.json_patterns import (
    STRING,
    array_opening,
    nested_json_pattern,
    skip_until_pattern,
)

# A document nested deeper than this is treated as the start of the malformed text.
_NESTED_JSON_PATTERN = nested_json_pattern(32)


def repair_truncated_envelope(body: str, array_keys: Sequence[str]) -> str:
    """Return SQL for the complete documents in an envelope, plus the remainder as a string; null if no array matches."""
    complete_documents = rf'(?:(?:[^"\[\]{{}},]++|{STRING}|{_NESTED_JSON_PATTERN})++,)*+(?:\s*+{_NESTED_JSON_PATTERN})?+'
    other_members = rf'{_NESTED_JSON_PATTERN}|[^"\[\]{{}}]'
    openings = (
        rf"\A\s*+\{{{skip_until_pattern(array_start, other_members)}{array_start}"
        for array_start in map(array_opening, array_keys)
    )
    valid_prefixes = ", ".join(
        f"regexp_extract({body}, r'{opening}{complete_documents}', 0)"
        for opening in openings
    )
    remainder = _to_json_string(f"substring({body}, length(head) + 1)")
    repaired = f"concat(head, if(endswith(head, ',') OR endswith(head, '['), '', ','), {remainder}, ']}}')"
    return f"get(transform(array_remove(array({valid_prefixes}), ''), head -> {repaired}), 0)"


def wrap_json_lines(text: str, is_json: Callable[[str], str]) -> str:
    """Return SQL that validates each document and wraps them in an envelope; null if only one. Each must start a line."""
    documents = rf"filter(split({text}, r'\r?\n(?=\{{)|(?<=\}})[ \t\r]*+\n(?![\s\]}}])'), part -> part RLIKE r'\S')"
    validated = f"transform({documents}, part -> if({is_json('part')}, part, {_to_json_string('part')}))"
    return f"""if(size({documents}) > 1, concat('{{"data":[', array_join({validated}, ','), ']}}'), NULL)"""


def _to_json_string(text: str) -> str:
    return f"btrim(to_json(array({text})), '[]')"
