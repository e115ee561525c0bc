"""SQL expressions for match dates, start times and durations."""

from datetime import date

from matchflow.functions.text import is_full_match

_INTEGER_PATTERN = r"\s*[+-]?\d+\s*"
_DECIMAL_PATTERN = r"\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)\s*"


def match_day(text: str = "played_at") -> str:
    """Parse a strict `yyyy-MM-dd` date; null if the format or the date is invalid."""
    matches_format = is_full_match(text, r"(?!0000)\d{4}-\d\d-\d\d")
    return f"if({matches_format}, try_cast({text} AS DATE), NULL)"


def format_month(day: str) -> str:
    """Format a date as `yyyy-MM`."""
    return f"substring(CAST({day} AS STRING), 1, 7)"


def days_until(day: str, run_date: date) -> str:
    """Count the calendar days from a date to the run date; negative for later dates."""
    return f"datediff(DATE '{run_date}', {day})"


def parse_minute_of_day(text: str) -> str:
    """Parse a strict `HH:MM` time as minutes since midnight; null if invalid."""
    is_valid_time = is_full_match(text, r"(?:[01]\d|2[0-3]):[0-5]\d")
    return f"if({is_valid_time}, try_cast(left({text}, 2) AS INT) * 60 + try_cast(right({text}, 2) AS INT), NULL)"


def hour_start(timestamp: str) -> str:
    """Truncate a `TIMESTAMP_NTZ` to the hour. `date_trunc` would convert through the session time zone."""
    return f"(CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp})))"


def duration_minutes(text: str = "duration", *, fractions: bool = True) -> str:
    """Parse `hours:minutes` as total minutes, ignoring extra fields; null unless both are finite numbers.

    The silver layer accepts fractions in either field. The daily summary does not.
    """
    field_pattern = _DECIMAL_PATTERN if fractions else _INTEGER_PATTERN
    is_duration = is_full_match(text, f"(?s){field_pattern}:{field_pattern}(?::.*)?")
    hours, minutes = (
        f"try_cast(split_part({text}, ':', {index}) AS DOUBLE)" for index in (1, 2)
    )
    total = f"({hours} * 60 + {minutes})"
    return f"if({is_duration} AND abs({total}) < double('Infinity'), {total}, NULL)"
