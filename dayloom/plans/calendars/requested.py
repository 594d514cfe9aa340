"""Datasets derived from the requests in `calendar_specs`. Invalid requests produce no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.functions.dates import days_inclusive, is_weekend
from dayloom.functions.fiscal import fiscal_year
from dayloom.functions.periods import period_start
from dayloom.operators import holidays
from dayloom.operators.dimension import with_requested_holidays
from dayloom.operators.joins import lookup_join
from dayloom.operators.requests import explode_request_days, valid_requests
from dayloom.operators.rule_sets import expand_rules, max_dates_per_rule
from dayloom.operators.spine import explode_years
from dayloom.sources import read_table


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per requested calendar and day, numbered from 1."""
    days = explode_request_days(read_table(spark, data_dir, "calendar_specs"))
    return days.select(
        "calendar_id", "dt", days_inclusive("start_date", "dt").alias("day_number")
    )


def easter_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three Easter holidays for every year that a requested calendar overlaps."""
    years = _read_requested_years(spark, data_dir).select("calendar_id", "year")
    return holidays.easter_holidays(years, "year")


def holiday_rule_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holiday dates and their source rules for each calendar that has a rule set.

    Each rule set is expanded once, regardless of how many calendars use it. Joining on year avoids
    generating the calendars' non-holiday dates.
    """
    holiday_dates = expand_rules(read_table(spark, data_dir, "holiday_rules"))
    matched = lookup_join(
        _read_requested_years(spark, data_dir),
        holiday_dates.withColumn("year", F.year("dt")),
        ["rule_set_id", "year"],
        "inner",
        fan_out=max_dates_per_rule(),
    )
    return matched.filter("dt BETWEEN start_date AND end_date").select(
        "calendar_id", "dt", "rule_id", "holiday_name", "is_substitute"
    )


def long_weekends(spark: SparkSession, data_dir: str, min_days: int = 3) -> DataFrame:
    """Find runs of at least `min_days` consecutive non-business days in each requested calendar."""
    days_off = _build_calendar_days(spark, data_dir).filter("is_off")
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    row_number = F.row_number().over(Window.partitionBy("calendar_id").orderBy("dt"))
    return (
        days_off.withColumn("run", F.date_sub("dt", row_number))
        .groupBy("calendar_id", "run")
        .agg(
            F.min("dt").alias("first_date"),
            F.max("dt").alias("last_date"),
            F.count("*").cast("int").alias("day_count"),
            F.count_if("is_holiday").cast("int").alias("holiday_count"),
            F.expr("min_by(holiday_name, if(is_holiday, dt, NULL)) AS first_holiday"),
        )
        .filter(F.col("day_count") >= min_days)
        .drop("run")
    )


def business_day_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each calendar's business days within the month and fiscal year.

    Also flags the last business day of each pay period. Month-end closes and pay runs are scheduled
    on these values, e.g. "the third business day" or "the last business day of the period".
    """
    days = _build_calendar_days(spark, data_dir).filter("NOT is_off")
    days = days.select(
        "calendar_id",
        "dt",
        F.trunc("dt", "month").alias("month_start"),
        fiscal_year("dt", days.fiscal_start_month).alias("fiscal_year"),
        period_start("dt", days.period_length, days.period_anchor).alias(
            "pay_period_start"
        ),
    )
    # All three windows share a sort order, so only one sort is needed.
    month_window = Window.partitionBy(
        "calendar_id", "fiscal_year", "month_start"
    ).orderBy("dt")
    year_window = Window.partitionBy("calendar_id", "fiscal_year").orderBy(
        "month_start", "dt"
    )
    calendar_window = Window.partitionBy("calendar_id").orderBy(
        "fiscal_year", "month_start", "dt"
    )
    full_month_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    day_in_month = F.row_number().over(month_window)
    next_in_same_period = F.equal_null(
        F.lead("pay_period_start").over(calendar_window), "pay_period_start"
    )
    return days.select(
        "calendar_id",
        "dt",
        day_in_month.alias("day_in_month"),
        (F.count("*").over(full_month_window) - day_in_month)
        .cast("int")
        .alias("left_in_month"),
        F.row_number().over(year_window).alias("day_in_fiscal_year"),
        (~next_in_same_period).alias("closes_pay_period"),
    )


def _build_calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    days = explode_request_days(read_table(spark, data_dir, "calendar_specs"))
    days = with_requested_holidays(days, read_table(spark, data_dir, "holiday_rules"))
    return days.withColumn("is_off", is_weekend("dt") | days.is_holiday)


def _read_requested_years(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = valid_requests(read_table(spark, data_dir, "calendar_specs"))
    return explode_years(requests, "start_date", "end_date")
