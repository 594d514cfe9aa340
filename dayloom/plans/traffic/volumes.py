"""Visit volumes by day, week and hour.

Visits are pre-aggregated by period. Windows and joins then process one row per office and period,
so high-volume offices do not cause skew.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.functions.dates import week_start
from dayloom.functions.labels import week_label
from dayloom.operators.business_days import PERIOD_SPAN, count_business_days_per_period
from dayloom.operators.holidays import with_business_day, with_day_class
from dayloom.operators.joins import join_days
from dayloom.operators.spine import build_date_spine, fill_missing_days
from dayloom.plans.facts import (
    aggregate_visits,
    read_office_ids,
    read_deduplicated_visits,
)
from dayloom.policy import REPORTING_SPAN, Span

# Use exactly 52 weeks so that weekdays align in year-over-year comparisons.
_DAYS_IN_52_WEEKS = 364


def calendar_grid(
    spark: SparkSession, data_dir: str, span: Span = REPORTING_SPAN
) -> DataFrame:
    """Return visit counts and fees for every office and day, zero-filling days without visits."""
    visits = read_deduplicated_visits(spark, data_dir, "office_id", "fee", span=span)
    daily_totals = aggregate_visits(visits, "office_id", "dt")
    grid = with_business_day(
        fill_missing_days(daily_totals, read_office_ids(spark, data_dir), span),
        "dt",
        span=span,
    )
    return grid.select("office_id", "dt", "is_business_day", "visit_count", "total_fee")


def weekly_office_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, mean wait, week-over-week change and rank per office and week (Sun-Sat)."""
    visits = read_deduplicated_visits(spark, data_dir, "office_id", "wait_seconds")
    weekly_stats = (
        visits.filter("office_id IS NOT NULL")
        .groupBy("office_id", week_start("dt").alias("week_start"))
        .agg(
            F.count("*").alias("visit_count"),
            F.expr("avg(if(wait_seconds >= 0, wait_seconds, NULL)) AS mean_wait"),
        )
    )
    business_day_counts = count_business_days_per_period(spark, week_start("dt"))
    rank_window = Window.partitionBy("week_start").orderBy(F.desc("visit_count"))
    return join_days(
        weekly_stats, "week_start", business_day_counts, PERIOD_SPAN
    ).select(
        "office_id",
        "week_start",
        week_label("week_start", F.date_add("week_start", 6)).alias("week_label"),
        "business_days",
        "visit_count",
        "mean_wait",
        (
            F.col("visit_count")
            - _rolling_visit_count(F.unix_date("week_start"), -7, -7)
        ).alias("visit_change"),
        F.rank().over(rank_window).alias("office_rank"),
    )


def rolling_28_day_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7- and 28-day volumes per office, and the 28-day volume 52 weeks earlier."""
    daily_totals = aggregate_visits(
        read_deduplicated_visits(spark, data_dir, "office_id"), "office_id", "dt"
    )
    rolling_counts = {
        "visits_7d": _rolling_visit_count("day", -6, 0),
        "visits_28d": _rolling_visit_count("day", -27, 0),
        "visits_28d_year_ago": _rolling_visit_count(
            "day", -27 - _DAYS_IN_52_WEEKS, -_DAYS_IN_52_WEEKS
        ),
    }
    return (
        daily_totals.withColumn("day", F.unix_date("dt"))
        .withColumns(rolling_counts)
        .drop("day")
    )


def weekday_hour_profile(
    spark: SparkSession, data_dir: str, span: Span = REPORTING_SPAN
) -> DataFrame:
    """Average arrivals by channel, day class and hour for staffing, grouping holidays separately."""
    visits = read_deduplicated_visits(
        spark, data_dir, "channel", "hour(arrived_at) AS hour_of_day", span=span
    )
    day_classes = with_day_class(
        build_date_spine(spark, span), "dt", span=span
    ).selectExpr(
        "dt", "day_class", "int(count(*) OVER (PARTITION BY day_class)) AS day_count"
    )
    group_cols = ["day_class", "hour_of_day", "day_count"]
    raw_channel_counts = aggregate_visits(
        join_days(visits, "dt", day_classes, span), "channel", *group_cols
    )
    normalized_channel = F.coalesce(
        F.nullif(_lower(F.trim("channel")), F.lit("")), F.lit("unknown")
    )
    return (
        raw_channel_counts.groupBy(normalized_channel.alias("channel"), *group_cols)
        .agg(F.sum("visit_count").alias("visit_count"))
        .select("channel", "day_class", "hour_of_day", "visit_count", "day_count")
        .withColumn("visits_per_day", F.expr("visit_count / day_count"))
    )


def _rolling_visit_count(
    day_number: Column | str, start_offset: int, end_offset: int
) -> Column:
    """Sum each office's visits between two inclusive day offsets from the current row."""
    window = (
        Window.partitionBy("office_id")
        .orderBy(day_number)
        .rangeBetween(start_offset, end_offset)
    )
    return F.coalesce(F.sum("visit_count").over(window), F.lit(0))


def _lower(text: Column) -> Column:
    """Lowercase text regardless of JVM locale. An ASCII fast path skips slow Unicode table loads."""
    unicode_lower = F.lower(F.collate(text, "UNICODE")).cast("string")
    is_ascii = F.length(text) == F.octet_length(text)
    ascii_lower = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, ascii_lower).otherwise(unicode_lower)
