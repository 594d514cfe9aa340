"""Split and merge inclusive date ranges stored in the `first_date` and `last_date` columns.

A range that is reversed or has a null bound is treated as empty and produces no output rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayloom import policy
from dayloom.functions.dates import boundaries_between
from dayloom.functions.fiscal import fiscal_quarter_start
from dayloom.functions.periods import period_end, period_start
from dayloom.operators.business_days import BusinessCalendar


def split_by_period(
    ranges: DataFrame,
    length: int = policy.PAY_PERIOD_DAYS,
    anchor: date = policy.PAY_PERIOD_ANCHOR,
    name: str = "pay_period_start",
) -> DataFrame:
    """Split each range into one row per period it overlaps, adding the period start as `name`."""
    first_period_start = F.unix_date(period_start("first_date", length, anchor))
    period_starts = F.sequence(
        first_period_start, F.unix_date("last_date"), F.lit(length)
    )
    segments = _explode_ranges(ranges, period_starts).withColumn(
        name, F.date_from_unix_date("_step")
    )
    return _clip_ranges(segments, name, period_end(name, length))


def split_by_fiscal_quarter(
    ranges: DataFrame, start_month: int = policy.FISCAL_START_MONTH
) -> DataFrame:
    """Split each range into one row per fiscal quarter it overlaps, adding `quarter_start`."""
    first_quarter_start = fiscal_quarter_start("first_date", start_month)
    month_offsets = F.sequence(
        F.lit(0),
        boundaries_between("month", first_quarter_start, "last_date"),
        F.lit(3),
    )
    quarter_start = F.add_months(first_quarter_start, "_step")
    segments = _explode_ranges(ranges, month_offsets).withColumn(
        "quarter_start", quarter_start
    )
    return _clip_ranges(
        segments, "quarter_start", F.expr("date_sub(add_months(quarter_start, 3), 1)")
    )


def merge_across_days_off(
    ranges: DataFrame, group_cols: Sequence[str], calendar: BusinessCalendar
) -> DataFrame:
    """Merge ranges in each group that overlap, are adjacent or have no business day between them.

    Returns `group_cols`, `first_date`, `last_date`, `range_count` and `business_days`. Ranges must
    fall within the calendar's span. They are pre-aggregated by start date, so each window partition
    has at most one row per day, regardless of the number of ranges in the group.
    """
    ranges_by_start = (
        ranges.filter("first_date <= last_date")
        .groupBy(*group_cols, "first_date")
        .agg(F.max("last_date").alias("last_date"), F.count("*").alias("range_count"))
    )
    ranges_by_start = calendar.attach(
        ranges_by_start, "first_date", _before="days_before"
    )
    ranges_by_start = calendar.attach(
        ranges_by_start, "last_date", _through="days_through"
    )

    window = Window.partitionBy(*group_cols).orderBy("first_date")
    previous_max_end = F.max("_through").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges_by_start.withColumn("_after_gap", F.col("_before") > previous_max_end)
        .withColumn("_run", F.count_if("_after_gap").over(window))
        .groupBy(*group_cols, "_run")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("range_count").alias("range_count"),
            F.expr("max(_through) - min(_before) AS business_days"),
        )
        .drop("_run")
    )


def _explode_ranges(ranges: DataFrame, steps: Column) -> DataFrame:
    return ranges.withColumn(
        "_step", F.explode(F.when(F.expr("first_date <= last_date"), steps))
    )


def _clip_ranges(segments: DataFrame, start: str, end: Column) -> DataFrame:
    bounds = {
        "first_date": F.greatest("first_date", start),
        "last_date": F.least("last_date", end),
    }
    return segments.withColumns(bounds).drop("_step")
