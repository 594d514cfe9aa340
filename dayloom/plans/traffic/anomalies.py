"""Detect gaps and outliers in each office's business-day traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.operators.business_days import BusinessCalendar
from dayloom.operators.holidays import with_business_day
from dayloom.operators.spine import fill_missing_days
from dayloom.plans.facts import (
    aggregate_visits,
    read_visits_with_date,
    read_office_ids,
    read_deduplicated_visits,
)
from dayloom.policy import CALENDAR_SPAN, REPORTING_SPAN, Span


def business_day_gaps(
    spark: SparkSession, data_dir: str, span: Span = CALENDAR_SPAN
) -> DataFrame:
    """Find runs of business days on which an active office reported no visits (likely outages)."""
    calendar = BusinessCalendar(spark, span)
    visit_days = (
        read_visits_with_date(spark, data_dir, "office_id")
        .drop("visit_id")
        .dropna()
        .distinct()
    )
    numbered_days = calendar.attach(
        visit_days, "dt", number="days_through", counts="is_business_day"
    )
    previous_number = F.lag("number").over(
        Window.partitionBy("office_id").orderBy("number")
    )
    return (
        numbered_days.filter("counts")
        .withColumn("missing_days", F.col("number") - previous_number - 1)
        .filter("missing_days > 0")
        .transform(
            calendar.with_numbered_day, F.expr("number - missing_days"), "gap_start"
        )
        .transform(calendar.with_numbered_day, F.expr("number - 1"), "gap_end")
        .select("office_id", "gap_start", "gap_end", "missing_days")
    )


def unusual_business_days(
    spark: SparkSession,
    data_dir: str,
    span: Span = REPORTING_SPAN,
    history: int = 8,
    deviations: int = 3,
) -> DataFrame:
    """Find business days on which an office's visit count is an outlier for that weekday.

    The baseline is the rolling median of the previous `history` business days on the same weekday.
    The standard deviation of a count is roughly the square root of its baseline, and a day is
    flagged if it is at least `deviations` standard deviations away.
    """
    daily_visits = aggregate_visits(
        read_deduplicated_visits(spark, data_dir, "office_id", span=span),
        "office_id",
        "dt",
    )
    office_days = fill_missing_days(
        daily_visits, read_office_ids(spark, data_dir), span
    )
    weekday_window = Window.partitionBy("office_id", F.dayofweek("dt")).orderBy("dt")
    recent_counts = F.collect_list("visit_count").over(
        weekday_window.rowsBetween(-history, -1)
    )
    median = (F.get("recent", (history - 1) // 2) + F.get("recent", history // 2)) / 2
    return (
        with_business_day(office_days, "dt", span=span)
        .filter("is_business_day")
        .withColumn("recent", F.sort_array(recent_counts))
        .filter(F.size("recent") == history)
        .select("office_id", "dt", "visit_count", median.alias("usual_visits"))
        .filter(
            f"pow(visit_count - usual_visits, 2) >= {deviations**2} * greatest(usual_visits, 1)"
        )
        .selectExpr("*", "if(visit_count > usual_visits, 'high', 'low') AS direction")
    )
