"""Derive calendar columns from a date or timestamp column of a batch or streaming DataFrame.

Each row is computed independently, so there is no shuffle, and duplicate or missing dates do not
affect the result. A null date produces nulls.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.functions import dates, fiscal, labels, periods
from dayloom.policy import FISCAL_START_MONTH, PAY_PERIOD_ANCHOR, PAY_PERIOD_DAYS


def with_date_parts(df: DataFrame, column: Column | str) -> DataFrame:
    """Add the yyyymmdd key, the calendar fields, the weekday (Sunday is 1) and the weekend flag."""
    day = F.to_date(column)
    return df.withColumns(
        {
            "date_key": dates.date_key(day),
            "day_of_month": F.day(day).cast("tinyint"),
            "day_of_year": F.dayofyear(day).cast("smallint"),
            "month": F.month(day).cast("tinyint"),
            "quarter": F.quarter(day).cast("tinyint"),
            "year": F.year(day),
            "day_of_week": F.dayofweek(day).cast("tinyint"),
            "is_weekend": dates.is_weekend(day),
            "weekday_occurrence": dates.weekday_occurrence(day),
        }
    )


def with_date_labels(df: DataFrame, column: Column | str) -> DataFrame:
    """Add English day, month and quarter names, month codes, and compact and US date strings."""
    day = F.to_date(column)
    return df.withColumns(
        {
            "day_suffix": labels.day_suffix(day),
            "day_name": labels.day_name(day),
            "month_name": labels.month_name(day),
            "quarter_name": labels.quarter_name(day),
            "month_code": labels.month_code(day),
            "month_label": labels.month_label(day),
            "compact_text": labels.format_compact_date(day),
            "us_text": labels.format_us_date(day),
        }
    )


def with_week_numbers(df: DataFrame, column: Column | str) -> DataFrame:
    """Add the Sunday-based week of year and week of month, plus the ISO week and ISO year."""
    day = F.to_date(column)
    return df.withColumns(
        {
            "week_of_year": dates.week_of_year(day),
            "week_of_month": dates.week_of_month(day),
            "iso_week": F.weekofyear(day).cast("tinyint"),
            "iso_year": dates.iso_year(day),
        }
    )


def with_period_bounds(df: DataFrame, column: Column | str) -> DataFrame:
    """Add month, quarter and year start and end dates, and the start of the next month and year."""
    day = F.to_date(column)
    month_end = F.last_day(day)
    year_end = dates.year_end(day)
    return df.withColumns(
        {
            "month_start": F.trunc(day, "month"),
            "month_end": month_end,
            "quarter_start": F.trunc(day, "quarter"),
            "quarter_end": dates.quarter_end(day),
            "year_start": F.trunc(day, "year"),
            "year_end": year_end,
            "next_month_start": F.date_add(month_end, 1),
            "next_year_start": F.date_add(year_end, 1),
        }
    )


def with_fiscal(
    df: DataFrame, column: Column | str, start_month: Column | int = FISCAL_START_MONTH
) -> DataFrame:
    """Add the fiscal year, named for the year it ends in, and its month, quarter and label."""
    day = F.to_date(column)
    return df.withColumns(
        {
            "fiscal_year": fiscal.fiscal_year(day, start_month),
            "fiscal_month": fiscal.fiscal_month(day, start_month),
            "fiscal_quarter": fiscal.fiscal_quarter(day, start_month),
            "fiscal_quarter_label": fiscal.fiscal_quarter_label(day, start_month),
        }
    )


def with_week_range(df: DataFrame, column: Column | str) -> DataFrame:
    """Add the start, end and label of the Sunday-to-Saturday week, which may span two years."""
    start = dates.week_start(F.to_date(column))
    return df.withColumns(
        {"week_start": start, "week_end": F.date_add(start, 6)}
    ).withColumn("week_label", labels.week_label("week_start", "week_end"))


def with_pay_period(
    df: DataFrame,
    column: Column | str,
    length: Column | int = PAY_PERIOD_DAYS,
    anchor: Column | date = PAY_PERIOD_ANCHOR,
    before_anchor: str = "floor",
    prefix: str = "pay_period",
) -> DataFrame:
    """Add `<prefix>_start`, `_end` and `_label` for consecutive periods of `length` days.

    `length` and `anchor` may be columns. See `period_start` for `before_anchor`.
    """
    start_date = periods.period_start(F.to_date(column), length, anchor, before_anchor)
    start_col = f"{prefix}_start"
    end_col = f"{prefix}_end"
    bounds_df = df.withColumns(
        {start_col: start_date, end_col: periods.period_end(start_date, length)}
    )
    return bounds_df.withColumn(
        f"{prefix}_label", labels.pay_period_label(start_col, end_col)
    )
