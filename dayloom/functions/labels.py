"""English date names and display labels. Whitespace in labels is significant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dayloom.functions.dates import date_key

DAY_NAMES = [
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
]
MONTH_NAMES = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]
QUARTER_NAMES = ["First", "Second", "Third", "Fourth"]


def day_name(day: Column | str) -> Column:
    """Return the weekday name, e.g. 'Saturday'."""
    return _lookup_label(DAY_NAMES, F.dayofweek(day))


def month_name(day: Column | str) -> Column:
    """Return the month name, e.g. 'January'."""
    return _lookup_label(MONTH_NAMES, F.month(day))


def quarter_name(day: Column | str) -> Column:
    """Return the calendar quarter name, 'First' to 'Fourth'."""
    return _lookup_label(QUARTER_NAMES, F.quarter(day))


def day_suffix(day: Column | str) -> Column:
    """Return the ordinal suffix for the day of the month: 'st', 'nd', 'rd' or 'th'."""
    suffixes = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
    return _lookup_label(
        [suffixes.get(number, "th") for number in range(1, 32)], F.day(day)
    )


def month_code(day: Column | str) -> Column:
    """Format the date as MMyyyy, e.g. '012005' for January 2005."""
    return _zero_pad(F.month(day) * 10000 + F.year(day), 6)


def month_label(day: Column | str) -> Column:
    """Format the date as MMMyyyy, e.g. 'Jan2005'."""
    return F.concat(_month_abbr(day), _zero_pad(F.year(day), 4))


def format_compact_date(day: Column | str) -> Column:
    """Format the date as yyyyMMdd, e.g. '20050102' for January 2, 2005."""
    return _zero_pad(date_key(day), 8)


def format_us_date(day: Column | str) -> Column:
    """Format the date as MM/dd/yyyy, e.g. '01/02/2005' for January 2, 2005."""
    parts = [f"{number:02}/" for number in range(1, 32)]
    return F.concat(
        _lookup_label(parts, F.month(day)),
        _lookup_label(parts, F.day(day)),
        _zero_pad(F.year(day), 4),
    )


def week_label(start: Column | str, end: Column | str) -> Column:
    """Format a week range, e.g. 'Jan 16 - Jan 22'.

    Single-digit days are padded with a space on each side: 'Jan  2  - Jan  8 '.
    """
    day_labels = [
        f"  {number} " if number < 10 else f" {number}" for number in range(1, 32)
    ]
    return _format_date_range(start, end, day_labels)


def pay_period_label(start: Column | str, end: Column | str) -> Column:
    """'Dec 26 - Jan 22 2005', with the end's year. Days are two wide: 'Aug  7 - Sep  3 2005'."""
    day_labels = [f" {number:2}" for number in range(1, 32)]
    return F.concat(
        _format_date_range(start, end, day_labels),
        F.lit(" "),
        F.year(end).cast("string"),
    )


def _format_date_range(
    start: Column | str, end: Column | str, day_labels: list[str]
) -> Column:
    return F.concat(
        _month_abbr(start),
        _lookup_label(day_labels, F.day(start)),
        F.lit(" - "),
        _month_abbr(end),
        _lookup_label(day_labels, F.day(end)),
    )


def _month_abbr(day: Column | str) -> Column:
    return _lookup_label([name[:3] for name in MONTH_NAMES], F.month(day))


def _lookup_label(labels: list[str], position: Column) -> Column:
    """Look up a label in a constant array, which is much cheaper per row than `date_format`."""
    # In ANSI mode, `element_at` returns the last element instead of null for a null position.
    return F.try_element_at(F.split(F.lit(",".join(labels)), ","), position)


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")
