"""Settings shared by all jobs in a run."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

BEST_OF_THREE = 2
BEST_OF_FIVE = 3


class SettingsError(ValueError):
    """Raised for a missing or invalid setting, before any data is read."""


@dataclass(frozen=True)
class DateWindow:
    """An inclusive range of match dates."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise SettingsError(
                f"The date window starts on {self.first}, after its end on {self.last}"
            )

    def contains(self, date_expr: str) -> str:
        """Build a SQL predicate that checks whether `date_expr` falls within the window."""
        return f"({date_expr} BETWEEN DATE '{self.first}' AND DATE '{self.last}')"


@dataclass(frozen=True)
class RunSettings:
    """Options that control how a run timestamps, validates and writes rows.

    Attributes:
        run_time: Timestamp written to every row. Captured once, so task retries produce the same value.
        append: Append to the bronze and silver tables instead of overwriting them.
        strict: Fail on invalid feed records instead of quarantining them.
        sets_to_win: Number of sets needed to win a match.
        salvage: Load the complete documents from a truncated envelope and quarantine only the remainder.
    """

    run_time: datetime = field(default_factory=datetime.now)
    append: bool = False
    strict: bool = False
    sets_to_win: int = BEST_OF_THREE
    salvage: bool = False

    def __post_init__(self) -> None:
        if self.sets_to_win < 1:
            raise SettingsError("sets_to_win must be at least 1")

    @property
    def run_day(self) -> date:
        return self.run_time.date()

    def window(self, first: date | None = None, last: date | None = None) -> DateWindow:
        """Return a date window, defaulting each missing bound to the day before the run."""
        yesterday = self.run_day - timedelta(days=1)
        return DateWindow(first or yesterday, last or yesterday)


# Named queries default to a fixed run time so that their results are reproducible.
FIXED_RUN_SETTINGS = RunSettings(run_time=datetime(2025, 1, 1))
