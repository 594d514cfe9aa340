"""Fiscal years that start on the first day of any month and are named for the year they end in.

`start_month` is an integer, or a column if the fiscal calendar varies by row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dayloom.policy import FISCAL_START_MONTH


def fiscal_year(
    day: Column | str, start_month: Column | int = FISCAL_START_MONTH
) -> Column:
    """Return the calendar year in which the date's fiscal year ends."""
    return F.year(_shift_to_fiscal(day, start_month))


def fiscal_month(
    day: Column | str, start_month: Column | int = FISCAL_START_MONTH
) -> Column:
    """Return the fiscal month, 1 to 12."""
    return F.month(_shift_to_fiscal(day, start_month)).cast("tinyint")


def fiscal_quarter(
    day: Column | str, start_month: Column | int = FISCAL_START_MONTH
) -> Column:
    """Return the fiscal quarter, 1 to 4."""
    return F.quarter(_shift_to_fiscal(day, start_month)).cast("tinyint")


def fiscal_year_start(
    day: Column | str, start_month: Column | int = FISCAL_START_MONTH
) -> Column:
    """Return the first day of the date's fiscal year."""
    return F.add_months(
        F.trunc(_shift_to_fiscal(day, start_month), "year"), -_month_offset(start_month)
    )


def fiscal_quarter_start(
    day: Column | str, start_month: Column | int = FISCAL_START_MONTH
) -> Column:
    """Return the first day of the date's fiscal quarter."""
    return F.add_months(
        F.trunc(_shift_to_fiscal(day, start_month), "quarter"),
        -_month_offset(start_month),
    )


def fiscal_quarter_label(
    day: Column | str, start_month: Column | int = FISCAL_START_MONTH
) -> Column:
    """'FY2004-05 QTR4' for the last quarter of fiscal year 2005."""
    shifted_date = _shift_to_fiscal(day, start_month)
    year = F.year(shifted_date)
    return F.concat(
        F.lit("FY"),
        (year - 1).cast("string"),
        F.lit("-"),
        F.substring(year.cast("string"), -2, 2),
        F.lit(" QTR"),
        F.quarter(shifted_date).cast("string"),
    )


def _month_offset(start_month: Column | int) -> Column | int:
    """Return how many months the fiscal year starts before the calendar year it is named for."""
    if isinstance(start_month, int) and not 1 <= start_month <= 12:
        raise ValueError(f"start_month must be 1 to 12, not {start_month}")
    return (13 - start_month) % 12


def _shift_to_fiscal(day: Column | str, start_month: Column | int) -> Column:
    """Shift `day` to a date whose calendar year, quarter and month equal its fiscal ones."""
    return F.add_months(day, _month_offset(start_month))
