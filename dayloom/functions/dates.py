"""Date keys, Sunday-based weeks, period end dates and date differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUNDAY, MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY = range(1, 8)


def date_key(day: Column | str) -> Column:
    """Convert a date to an integer yyyymmdd key."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.day(day)


def date_or_null(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, or return null if it is invalid or outside years 1 to 9999."""
    month_start = F.make_date(
        F.when(year.between(1, 9999), year),
        F.when(month.between(1, 12), month),
        F.lit(1),
    )
    return F.when(
        day.between(1, F.day(F.last_day(month_start))), F.date_add(month_start, day - 1)
    )


def date_from_key(key: Column) -> Column:
    """Convert an integer yyyymmdd key to a date, or null if the key is invalid."""
    return date_or_null(
        (key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def is_weekend(day: Column | str) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return F.dayofweek(day).isin(SATURDAY, SUNDAY)


def cumulative_weekend_days(day: Column | str) -> Column:
    """Return a running count of weekend days; subtract two values to count those in a range."""
    week_index = F.floor(F.unix_date(week_start(day)) / 7).cast("int")
    return week_index * 2 + (F.dayofweek(day) == SATURDAY).cast("int")


def weekday_occurrence(day: Column | str) -> Column:
    """Return the weekday's occurrence in the month (1 to 5), e.g. 2 for the second Monday."""
    return F.ceil(F.day(day) / 7).cast("tinyint")


def week_start(day: Column | str) -> Column:
    """Return the Sunday on or before the date."""
    return F.next_day(F.date_sub(day, 7), "Sunday")


def week_of_year(day: Column | str) -> Column:
    """Return the Sunday-based (non-ISO) week of the year, 1 to 54. Week 1 starts on January 1."""
    return _sunday_week(F.dayofyear(day), day)


def week_of_month(day: Column | str) -> Column:
    """Return the Sunday-based week of the month, 1 to 6. Week 1 starts on the 1st."""
    return _sunday_week(F.day(day), day)


def week_number_from(first_day: Column | str, day: Column | str) -> Column:
    """Return the Sunday-based week number, starting at 1 on `first_day`. Valid for up to a year."""
    return _sunday_week(F.datediff(day, first_day) + 1, day)


def _sunday_week(day_number: Column, day: Column | str) -> Column:
    return (F.ceil((day_number - F.dayofweek(day)) / 7) + 1).cast("tinyint")


def iso_year(day: Column | str) -> Column:
    """Return the ISO 8601 week-numbering year."""
    return F.extract(F.lit("YEAROFWEEK"), day)


def quarter_end(day: Column | str) -> Column:
    """Return the last day of the date's calendar quarter."""
    return F.date_sub(F.add_months(F.trunc(day, "quarter"), 3), 1)


def year_end(day: Column | str) -> Column:
    """Return December 31 of the date's year."""
    return F.make_date(F.year(day), F.lit(12), F.lit(31))


def month_number(day: Column | str) -> Column:
    """Return a sequential month index that is continuous across years."""
    return F.year(day) * 12 + F.month(day)


def quarter_number(day: Column | str) -> Column:
    """Return a sequential calendar quarter index that is continuous across years."""
    return F.year(day) * 4 + F.quarter(day)


_UNIT_NUMBERS = {
    "day": F.unix_date,
    "month": month_number,
    "quarter": quarter_number,
    "year": F.year,
}


def boundaries_between(unit: str, start: Column | str, end: Column | str) -> Column:
    """Count the day, month, quarter or year boundaries crossed between two dates.

    December 31 to the next day gives 1 for every unit. The count is negative if `end` is earlier.
    """
    if unit not in _UNIT_NUMBERS:
        raise ValueError(f"unit must be one of {list(_UNIT_NUMBERS)}, not {unit!r}")
    to_index = _UNIT_NUMBERS[unit]
    return to_index(F.to_date(end)) - to_index(F.to_date(start))


def days_inclusive(start: Column | str, end: Column | str) -> Column:
    """Count the days from `start` to `end`, inclusive."""
    return F.datediff(end, start) + 1
