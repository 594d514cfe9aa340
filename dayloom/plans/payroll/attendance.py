"""Reports on headcount, leave and missing timesheets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.dates import days_inclusive
from dayloom.functions.periods import period_start
from dayloom.operators.business_days import BusinessCalendar
from dayloom.operators.holidays import with_business_day
from dayloom.operators.intervals import merge_across_days_off, split_by_period
from dayloom.operators.joins import join_days
from dayloom.operators.spine import build_date_spine
from dayloom.plans.facts import current_entries
from dayloom.policy import (
    CALENDAR_SPAN,
    PAY_PERIOD_ANCHOR,
    PAY_PERIOD_DAYS,
    REPORTING_SPAN,
    Span,
)
from dayloom.sources import read_table

# Days per bitmask, limited so that shifts never reach the sign bit of a bigint.
_BLOCK_DAYS = 62


def pay_period_headcount(
    spark: SparkSession, data_dir: str, span: Span = REPORTING_SPAN
) -> DataFrame:
    """Return staff, hires, leavers and mean headcount by office and pay period.

    Every pay period that overlaps `span` is included in full.
    """
    aligned_span = span.in_whole_periods(PAY_PERIOD_DAYS, PAY_PERIOD_ANCHOR)
    employment_ranges = _clip_ranges_to_span(
        read_table(spark, data_dir, "employees"), "hired_on", "left_on", aligned_span
    )
    return (
        split_by_period(employment_ranges)
        .groupBy("office_id", "pay_period_start")
        .agg(
            F.count("*").alias("staff_count"),
            F.expr("count_if(hired_on = first_date) AS hires"),
            F.expr("count_if(left_on = last_date) AS leavers"),
            (F.sum(days_inclusive("first_date", "last_date")) / PAY_PERIOD_DAYS).alias(
                "mean_headcount"
            ),
        )
    )


def missing_timesheet_days(
    spark: SparkSession, data_dir: str, span: Span = REPORTING_SPAN
) -> DataFrame:
    """Find business days on which an active employee has neither a time entry nor booked leave.

    Each block of about two months is encoded as a bitmask with one bit per day. Employment, entries
    and leave are combined by employee and block in one aggregation, and only missing days are
    returned as rows.
    """
    employment_ranges = _clip_ranges_to_span(
        read_table(spark, data_dir, "employees"), "hired_on", "left_on", span
    )
    leave_ranges = _clip_ranges_to_span(
        read_table(spark, data_dir, "leave_spans"), "starts_on", "ends_on", span
    )
    entries = current_entries(spark, data_dir).filter(span.holds("work_date"))
    business_day_masks = (
        with_business_day(build_date_spine(spark, span), "dt", span=span)
        .filter("is_business_day")
        .transform(_add_day_bitmask, "dt")
        .groupBy("block")
        .agg(F.bit_or("days").alias("business"))
    )

    group_keys = ["employee_id", "block"]
    unexplained_masks = (
        _explode_range_bitmasks(employment_ranges)
        .selectExpr(*group_keys, "days AS expected", "0L AS explained")
        .union(
            _explode_range_bitmasks(leave_ranges).selectExpr(*group_keys, "0L", "days")
        )
        .union(
            _add_day_bitmask(entries, "work_date").selectExpr(*group_keys, "0L", "days")
        )
        .groupBy(*group_keys)
        .agg(F.expr("bit_or(expected) & ~bit_or(explained) AS unexplained"))
    )
    return (
        join_days(unexplained_masks, "block", business_day_masks, span, key="block")
        .selectExpr(*group_keys, "unexplained & business AS missing")
        .filter("missing != 0")
        .selectExpr("*", f"explode(sequence(0, {_BLOCK_DAYS - 1})) AS day")
        .filter("getbit(missing, day) = 1")
        .selectExpr("employee_id", "date_add(block, day) AS dt")
        .withColumn("pay_period_start", period_start("dt"))
    )


def _add_day_bitmask(df: DataFrame, day: str) -> DataFrame:
    """Add `block` (the block's start date) and `days` (a bitmask with only the date's bit set)."""
    with_block = df.withColumn("block", period_start(day, _BLOCK_DAYS))
    return with_block.withColumn("days", F.expr(f"1L << datediff({day}, block)"))


def _explode_range_bitmasks(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per `block`, with a `days` bitmask of the days covered."""
    bitmask = F.expr(
        "(2L << datediff(last_date, block)) - (1L << datediff(first_date, block))"
    )
    return split_by_period(ranges, _BLOCK_DAYS, name="block").withColumn(
        "days", bitmask
    )


def leave_by_pay_period(
    spark: SparkSession, data_dir: str, report_date: date = REPORTING_SPAN.last
) -> DataFrame:
    """Split each leave up to `report_date` by pay period, and count calendar and business days."""
    calendar = BusinessCalendar(spark, Span(CALENDAR_SPAN.first, report_date))
    leave_segments = split_by_period(
        _read_leave_ranges(spark, data_dir, calendar.span)
    ).select(
        "leave_id",
        "pay_period_start",
        "employee_id",
        "first_date",
        "last_date",
        days_inclusive("first_date", "last_date").alias("calendar_days"),
    )
    return calendar.with_days_in(leave_segments, "first_date", "last_date")


def absence_spells(
    spark: SparkSession, data_dir: str, report_date: date = REPORTING_SPAN.last
) -> DataFrame:
    """Merge each employee's leave into continuous absences, bridging weekends and holidays."""
    calendar = BusinessCalendar(spark, Span(CALENDAR_SPAN.first, report_date))
    leaves = _read_leave_ranges(spark, data_dir, calendar.span)
    absences = merge_across_days_off(leaves, ["employee_id"], calendar)
    return absences.withColumnRenamed("range_count", "leave_count")


def _read_leave_ranges(spark: SparkSession, data_dir: str, span: Span) -> DataFrame:
    """Read leave ranges that start in `span`. Earlier start dates are dropped as placeholders."""
    leaves = read_table(spark, data_dir, "leave_spans").filter(span.holds("starts_on"))
    return _clip_ranges_to_span(leaves, "starts_on", "ends_on", span)


def _clip_ranges_to_span(
    df: DataFrame, start_column: str, end_column: str, span: Span
) -> DataFrame:
    """Add `first_date` and `last_date`, clipping each row's range to `span`.

    A null end is treated as open-ended. Rows with a null start are dropped.
    """
    return df.dropna(subset=start_column).withColumns(
        {
            "first_date": F.greatest(start_column, F.lit(span.first)),
            "last_date": F.least(end_column, F.lit(span.last)),
        }
    )
