"""Reports on hours worked and pay. Null hours count as 0, and negative hours are included as is.

Hours are pre-aggregated by employee and period before the join to `employees`, which bounds the
number of rows per join key regardless of how many entries an employee has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.dates import quarter_end, week_start
from dayloom.functions.labels import pay_period_label
from dayloom.functions.money import HOURS_TYPE, MONEY_TYPE, total
from dayloom.functions.periods import period_end, period_start
from dayloom.operators.holidays import with_business_day
from dayloom.operators.revisions import with_previous_version
from dayloom.plans.facts import current_entries
from dayloom.sources import read_table

_HOUR_TYPE_CONDITIONS = {
    "regular_hours": "is_business_day",
    "weekend_hours": "NOT is_business_day AND NOT is_holiday",
    "holiday_hours": "is_holiday",
}


def pay_period_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regular, weekend and holiday hours and base pay by employee and pay period."""
    entries = with_business_day(current_entries(spark, data_dir), "work_date")
    hours = entries.groupBy(
        "employee_id", period_start("work_date").alias("pay_period_start")
    ).agg(
        *(
            total(F.expr(f"if({condition}, hours_worked, NULL)"), HOURS_TYPE).alias(
                name
            )
            for name, condition in _HOUR_TYPE_CONDITIONS.items()
        )
    )
    label = pay_period_label("pay_period_start", period_end("pay_period_start"))
    base_pay = F.expr(f"({' + '.join(_HOUR_TYPE_CONDITIONS)}) * hourly_rate")
    return hours.join(
        read_table(spark, data_dir, "employees"), "employee_id", "left"
    ).select(
        "employee_id",
        "pay_period_start",
        label.alias("pay_period_label"),
        *_HOUR_TYPE_CONDITIONS,
        base_pay.cast(MONEY_TYPE).alias("base_pay"),
    )


def weekly_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Sunday-to-Saturday weeks in which an employee exceeded their contracted hours."""
    weekly_totals = (
        current_entries(spark, data_dir)
        .groupBy("employee_id", week_start("work_date").alias("week_start"))
        .agg(total("hours_worked", HOURS_TYPE).alias("total_hours"))
    )
    return (
        weekly_totals.join(read_table(spark, data_dir, "employees"), "employee_id")
        .filter("total_hours > weekly_hours")
        .select(
            "employee_id",
            "week_start",
            period_start("week_start").alias("pay_period_start"),
            "total_hours",
            F.expr("total_hours - weekly_hours")
            .cast(HOURS_TYPE)
            .alias("overtime_hours"),
        )
    )


def payroll_quarter_accrual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wage accruals by office and quarter for work whose pay period ends after it."""
    end_dates = {
        "quarter_end": quarter_end("work_date"),
        "pay_period_end": period_end(period_start("work_date")),
    }
    accrued_hours = (
        current_entries(spark, data_dir)
        .withColumns(end_dates)
        .filter("pay_period_end > quarter_end")
        .groupBy("employee_id", *end_dates)
        .agg(F.sum("hours_worked").alias("hours"), F.count("*").alias("entries"))
    )
    return (
        accrued_hours.join(
            read_table(spark, data_dir, "employees"), "employee_id", "left"
        )
        .groupBy("office_id", *end_dates)
        .agg(
            total("hours", HOURS_TYPE).alias("accrued_hours"),
            total(F.expr("hours * hourly_rate")).alias("accrued_pay"),
            F.expr("sum(if(hourly_rate IS NULL, entries, 0)) AS unpriced_entries"),
        )
    )


def late_timesheet_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hour adjustments to closed pay periods from late entries, corrections and voids.

    Each revision posts its own hours and reverses those of the previous revision. Both postings
    are booked in the period in which it was submitted. Adjustments that net to zero are excluded.
    """
    is_active = F.expr("NOT is_void AND work_date IS NOT NULL")
    revisions = read_table(spark, data_dir, "timesheets").select(
        "entry_id",
        "revision",
        "employee_id",
        "hours_worked",
        F.when(is_active, period_start("work_date")).alias("worked_period_start"),
        period_start("submitted_at").alias("booked_period_start"),
    )
    postings_sql = """
        stack(2,
            employee_id, worked_period_start, hours_worked,
            previous.employee_id, previous.worked_period_start, -previous.hours_worked
        ) AS (employee_id, worked_period_start, hours)"""
    return (
        with_previous_version(revisions, "entry_id", "revision")
        .selectExpr(postings_sql, "booked_period_start")
        .filter("booked_period_start > worked_period_start")
        .groupBy("employee_id", "worked_period_start", "booked_period_start")
        .agg(total("hours", HOURS_TYPE).alias("adjustment_hours"))
        .filter("adjustment_hours != 0")
    )
