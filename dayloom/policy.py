"""Warehouse calendar settings: date ranges, fiscal year and pay cycle.

These are defaults and can be overridden through operator arguments.
"""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Span:
    """An inclusive date range."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"a span cannot end ({self.last}) before it starts ({self.first})"
            )

    @classmethod
    def of_years(cls, start: date, years: int) -> Span:
        """Create a span from `start` up to, but excluding, the same date `years` years later.

        A February 29 start uses February 28 as the exclusive end if that year is not a leap year.
        """
        end_year = start.year + years
        end_exclusive = date(
            end_year, start.month, min(start.day, monthrange(end_year, start.month)[1])
        )
        return cls(start, end_exclusive - timedelta(days=1))

    @classmethod
    def from_text(cls, text: str) -> Span:
        """Parse a span from a string such as '2024-04-01..2025-03-31'."""
        first, _, last = text.partition("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last))

    @property
    def days(self) -> int:
        """The number of days in the span."""
        return (self.last - self.first).days + 1

    def widened(self, days: int) -> Span:
        """Return the span extended by `days` days at each end."""
        return Span(self.first - timedelta(days=days), self.last + timedelta(days=days))

    def in_whole_periods(self, period_days: int, anchor: date) -> Span:
        """Return the span extended to whole periods of `period_days` days, aligned to `anchor`."""
        days_before = (self.first - anchor).days % period_days
        days_after = period_days - 1 - (self.last - anchor).days % period_days
        return Span(
            self.first - timedelta(days=days_before),
            self.last + timedelta(days=days_after),
        )

    def ends(self) -> tuple[Column, Column]:
        """Return the first and last dates as SQL literals, which support any year, unlike `lit`."""
        return F.expr(f"DATE '{self.first}'"), F.expr(f"DATE '{self.last}'")

    def holds(self, date_col: Column | str) -> Column:
        """Check whether a date or timestamp falls on a day in the span. Null input returns null."""
        return F.to_date(date_col).between(*self.ends())


DEFAULT_START = date(2005, 1, 1)
DEFAULT_YEARS = 30

# Date range of the stored date dimension.
CALENDAR_SPAN = Span.of_years(DEFAULT_START, DEFAULT_YEARS)
# Valid date range for calendar requests and fact records.
SUPPORTED_SPAN = Span(date(1900, 1, 1), date(2099, 12, 31))
# All dates in years 1 to 9999.
ALL_DAYS = Span(date.min, date.max)
# Fiscal years covered by reports. The last day is the report date.
REPORTING_SPAN = Span(date(2017, 4, 1), date(2025, 3, 31))

FISCAL_START_MONTH = 4

# The anchor is a Sunday, so every pay period is four whole Sunday-to-Saturday weeks.
PAY_PERIOD_DAYS = 28
PAY_PERIOD_ANCHOR = date(2004, 12, 26)

# Timestamps are timezone-naive and use this fixed UTC offset, with no daylight saving time.
WAREHOUSE_UTC_OFFSET = "-08:00"

OPENING_TIME = time(8, 30)
CLOSING_TIME = time(16, 30)
