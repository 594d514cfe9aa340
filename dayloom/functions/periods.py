"""Contiguous fixed-length periods, such as pay periods."""

from __future__ import annotations

import operator
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from dayloom.policy import PAY_PERIOD_ANCHOR, PAY_PERIOD_DAYS

_MOD_FUNCTIONS = {"floor": F.pmod, "truncate": operator.mod}


def period_start(
    day: Column | str,
    length: Column | int = PAY_PERIOD_DAYS,
    anchor: Column | date = PAY_PERIOD_ANCHOR,
    before_anchor: str = "floor",
) -> Column:
    """Return the first day of the date's period, with period starts aligned to `anchor`.

    With `before_anchor="floor"`, periods extend backwards, so a period always contains its date.
    With "truncate", earlier dates round toward the anchor, matching SQL's signed `%`, so the period
    can start after the date. Both modes give the same result on or after the anchor.

    A `length` below 1 raises ValueError for an integer and returns null for a column.
    """
    if before_anchor not in _MOD_FUNCTIONS:
        raise ValueError(
            f"before_anchor must be one of {list(_MOD_FUNCTIONS)}, not {before_anchor!r}"
        )
    mod_fn = _MOD_FUNCTIONS[before_anchor]
    return F.date_sub(
        day, mod_fn(F.datediff(day, F.lit(anchor)), _validate_length(length))
    )


def period_end(start: Column | str, length: Column | int = PAY_PERIOD_DAYS) -> Column:
    """Return the last day of the period that begins on `start`."""
    return F.date_add(start, _validate_length(length) - 1)


def _validate_length(length: Column | int) -> Column | int:
    if isinstance(length, Column):
        return F.when(length >= 1, length.cast("int"))
    if length < 1:
        raise ValueError(f"a period must last at least one day, not {length}")
    return length
