"""Service levels and case backlog by office."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.functions.dates import month_number
from dayloom.functions.fiscal import fiscal_quarter_label, fiscal_quarter_start
from dayloom.operators.business_days import BusinessCalendar, number_business_days
from dayloom.operators.holidays import with_business_day
from dayloom.operators.joins import broadcast_days, lookup_join
from dayloom.operators.rule_sets import with_rule_set_holidays
from dayloom.operators.spine import calendar_grid, fill_missing_days
from dayloom.plans.facts import read_office_ids, read_valid_cases
from dayloom.policy import CALENDAR_SPAN, REPORTING_SPAN, Span
from dayloom.sources import materialize, read_table

_AGE_BUCKET_SQL = """
    CASE WHEN age <= 5 THEN '0-5' WHEN age <= 20 THEN '6-20' WHEN age <= 60 THEN '21-60'
    ELSE '61+' END"""


def case_targets_by_quarter(
    spark: SparkSession, data_dir: str, report_date: date = REPORTING_SPAN.last
) -> DataFrame:
    """Count met, missed and pending case targets by office and fiscal quarter opened.

    Each office's local holidays count as non-business days. A case is on time until its target
    number of business days has elapsed, so no due date is needed, even for far-future targets.
    """
    span = Span(CALENDAR_SPAN.first, report_date)
    offices = read_table(spark, data_dir, "offices").select("office_id", "rule_set_id")
    days = _build_local_business_days(
        offices, read_table(spark, data_dir, "holiday_rules"), span
    )

    cases = (
        read_valid_cases(spark, data_dir, span)
        .filter("target_days >= 1")
        .selectExpr(
            "office_id",
            "target_days",
            "opened_on",
            f"least(closed_on, DATE '{report_date}') AS judged_on",
            f"coalesce(closed_on <= DATE '{report_date}', false) AS is_closed",
        )
    )
    cases = lookup_join(cases, offices, ["office_id"], "inner")
    for date_col, count_col in (
        ("opened_on", "days_through"),
        ("judged_on", "days_before"),
    ):
        day_counts = days.select("rule_set_id", F.col("dt").alias(date_col), count_col)
        cases = lookup_join(
            cases, day_counts, ["rule_set_id", date_col], null_safe=True
        )

    return (
        cases.withColumn("on_time", F.expr("days_before - days_through < target_days"))
        .groupBy("office_id", fiscal_quarter_start("opened_on").alias("quarter_start"))
        .agg(
            F.expr("count_if(on_time AND is_closed) AS met_cases"),
            F.expr("count_if(NOT on_time) AS missed_cases"),
            F.expr("count_if(on_time AND NOT is_closed) AS pending_cases"),
        )
        .select(
            "office_id",
            fiscal_quarter_label("quarter_start").alias("fiscal_quarter_label"),
            "met_cases",
            "missed_cases",
            "pending_cases",
            F.expr("try_divide(met_cases, met_cases + missed_cases) AS met_share"),
        )
    )


def _build_local_business_days(
    offices: DataFrame, rules: DataFrame, span: Span
) -> DataFrame:
    """Number the business days per rule set in use; offices with the same set share a calendar."""
    days = (
        calendar_grid(offices.select("rule_set_id").distinct(), span)
        .transform(with_business_day, "dt", span=span)
        .transform(with_rule_set_holidays, rules, "local_holiday", span)
        .selectExpr(
            "rule_set_id",
            "dt",
            "is_business_day AND local_holiday IS NULL AS is_business_day",
        )
    )
    return materialize(number_business_days(days, "rule_set_id"), "business-days")


def open_case_backlog(
    spark: SparkSession, data_dir: str, span: Span = REPORTING_SPAN
) -> DataFrame:
    """Count cases opened, closed and still open for every office and day.

    The backlog is a running balance of open and close events, which avoids exploding each case into
    one row per open day. Events before `span` are assigned to the day before it starts, as an
    opening balance.
    """
    opening_balance_date = span.first - timedelta(days=1)
    events = read_valid_cases(spark, data_dir, CALENDAR_SPAN).selectExpr(
        "office_id", "stack(2, opened_on, true, closed_on, false) AS (dt, is_opening)"
    )
    daily_counts = (
        events.filter(F.col("dt") <= span.last)
        .groupBy("office_id", F.greatest("dt", F.lit(opening_balance_date)).alias("dt"))
        .agg(
            F.expr("count_if(is_opening) AS opened_cases"),
            F.expr("count_if(NOT is_opening) AS closed_cases"),
        )
    )
    running_window = Window.partitionBy("office_id").orderBy("dt")
    return (
        fill_missing_days(
            daily_counts,
            read_office_ids(spark, data_dir),
            Span(opening_balance_date, span.last),
        )
        .withColumn(
            "open_cases",
            F.expr("sum(opened_cases - closed_cases)").over(running_window),
        )
        .filter(span.holds("dt"))
    )


def month_end_case_aging(
    spark: SparkSession, data_dir: str, span: Span = REPORTING_SPAN
) -> DataFrame:
    """Count open cases by office and business-day age bucket, as of each month's last business day.

    An equi-join on month matches each case only to snapshots for the months in which it was open.
    """
    calendar = BusinessCalendar(spark)
    snapshots = (
        calendar.days.filter(span.holds("dt") & F.col("is_business_day"))
        .groupBy(month_number("dt").alias("month"))
        .agg(
            F.max("dt").alias("snapshot_date"),
            F.max("days_through").alias("snapshot_number"),
        )
    )
    first_month = month_number(F.greatest("opened_on", F.lit(span.first)))
    last_month = month_number(F.least("closed_on", F.lit(span.last)))
    return (
        read_valid_cases(spark, data_dir, calendar.span)
        .transform(calendar.attach, "opened_on", opened_number="days_through")
        .withColumn(
            "month",
            F.explode(
                F.when(first_month <= last_month, F.sequence(first_month, last_month))
            ),
        )
        .join(broadcast_days(snapshots, span), "month")
        .filter(
            "opened_on <= snapshot_date AND (closed_on IS NULL OR closed_on > snapshot_date)"
        )
        .withColumn("age", F.expr("snapshot_number - opened_number"))
        .groupBy(
            "office_id", "snapshot_date", F.expr(_AGE_BUCKET_SQL).alias("age_band")
        )
        .agg(F.count("*").alias("open_cases"), F.max("age").alias("oldest_age"))
    )
