"""Hours worked and visit volume on and around holidays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.holidays import STATUTORY_HOLIDAYS
from dayloom.functions.money import HOURS_TYPE, total
from dayloom.operators.business_days import BusinessCalendar
from dayloom.operators.holidays import holidays_in, with_holidays
from dayloom.operators.joins import broadcast_days, join_days
from dayloom.plans.facts import (
    aggregate_visits,
    current_entries,
    read_visits_with_date,
    read_deduplicated_visits,
)
from dayloom.policy import CALENDAR_SPAN, Span

# Number of weeks before and after a date used for its same-weekday baseline.
_COMPARISON_WEEKS = 4


def statutory_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each employee's hours on the actual dates of the ten fixed-date and Monday holidays."""
    entries = with_holidays(
        current_entries(spark, data_dir), "work_date", STATUTORY_HOLIDAYS
    )
    return (
        entries.filter("is_holiday")
        .groupBy("employee_id", "work_date", "holiday_name")
        .agg(
            F.count("*").alias("entry_count"),
            total("hours_worked", HOURS_TYPE).alias("total_hours"),
        )
    )


def in_lieu_holidays(
    spark: SparkSession, data_dir: str, span: Span = CALENDAR_SPAN
) -> DataFrame:
    """Count visits on each substitute day and on the corresponding weekend holiday."""
    padded_span = span.widened(7)
    days = (
        holidays_in(spark, span)
        .filter("is_substitute")
        .selectExpr("*", "explode(array(dt, actual_date)) AS counted_day")
    )
    # Filter visits to these dates before the deduplication shuffle.
    target_dates = broadcast_days(
        days.selectExpr("counted_day AS dt").distinct(), padded_span
    )
    visits = (
        read_visits_with_date(spark, data_dir)
        .join(target_dates, "dt", "left_semi")
        .distinct()
    )
    return (
        join_days(days, "counted_day", aggregate_visits(visits, "dt"), padded_span)
        .fillna({"visit_count": 0})
        .groupBy("dt", "holiday_name", "actual_date")
        .agg(
            F.expr("sum(if(counted_day = dt, visit_count, 0)) AS substitute_visits"),
            F.expr(
                "sum(if(counted_day = actual_date, visit_count, 0)) AS actual_visits"
            ),
        )
    )


def holiday_demand_effect(
    spark: SparkSession, data_dir: str, span: Span = CALENDAR_SPAN
) -> DataFrame:
    """Compare visits on each holiday and its adjacent business days against a baseline.

    The baseline, `usual_visits`, is the mean for the same weekday over the four weeks before and
    after, excluding holidays. `lift` is the ratio of visits to the baseline. Days with a baseline
    of 0 are dropped.
    """
    max_offset_days = 7 * _COMPARISON_WEEKS
    days = (
        BusinessCalendar(spark, span)
        .days.filter("is_holiday")
        .selectExpr(
            "dt AS holiday_date",
            "holiday_name AS name",
            "stack(3, 'before', preceding_day, 'on', dt, 'after', following_day) AS (phase, dt)",
        )
        .selectExpr(
            "*",
            f"explode(sequence(-{max_offset_days}, {max_offset_days}, 7)) AS days_away",
        )
        .selectExpr("*", "date_add(dt, days_away) AS counted_day")
        .transform(with_holidays, "counted_day")
        .filter("days_away = 0 OR NOT is_holiday")
    )
    padded_span = span.widened(2 * max_offset_days)
    daily_visits = aggregate_visits(
        read_deduplicated_visits(spark, data_dir, span=padded_span), "dt"
    )
    return (
        join_days(days, "counted_day", daily_visits, padded_span)
        .withColumn("visits", F.zeroifnull("visit_count"))
        .groupBy("holiday_date", "phase", F.col("name").alias("holiday_name"), "dt")
        .agg(
            F.expr("sum(if(days_away = 0, visits, 0)) AS visit_count"),
            F.expr("avg(if(days_away != 0, visits, NULL)) AS usual_visits"),
        )
        .filter("usual_visits > 0")
        .selectExpr("*", "visit_count / usual_visits AS lift")
    )
