"""Strict parsing of feed text. Only ASCII digits and whitespace are recognized."""

_ASCII_WHITESPACE = r"' \t\n\u000B\u000C\r'"


def trim_whitespace(text: str) -> str:
    """Remove leading and trailing whitespace."""
    return f"btrim({text}, {_ASCII_WHITESPACE})"


def is_full_match(text: str, pattern: str) -> str:
    """Check whether the entire text matches the pattern. Unlike `$`, this does not allow a trailing newline."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def parse_unsigned_int(text: str) -> str:
    """Parse digits with optional surrounding whitespace as an integer; null for any other input."""
    is_digits = is_full_match(text, r"\s*\d+\s*")
    return f"if({is_digits}, try_cast({text} AS INT), NULL)"
