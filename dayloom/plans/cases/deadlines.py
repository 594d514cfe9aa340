"""Business-day durations and deadlines, with one output row per case or permit.

Values are null where a date is null or outside the stored calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.operators.business_days import BusinessCalendar
from dayloom.sources import read_table

_LIFECYCLE_COLUMNS = ["opened_at", "closed_at"]


def business_days_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days each case was open, split into weekend days, holidays and business days."""
    cases = read_table(spark, data_dir, "service_cases").select(
        "case_id", *_LIFECYCLE_COLUMNS
    )
    return (
        BusinessCalendar(spark)
        .with_days_between(cases, *_LIFECYCLE_COLUMNS)
        .drop(*_LIFECYCLE_COLUMNS)
    )


def business_hours_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each case's duration in seconds, counting only business hours on business days."""
    cases = read_table(spark, data_dir, "service_cases").select(
        "case_id", *_LIFECYCLE_COLUMNS
    )
    return (
        BusinessCalendar(spark)
        .with_business_seconds(cases, *_LIFECYCLE_COLUMNS)
        .drop(*_LIFECYCLE_COLUMNS)
    )


def business_day_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each case's due date as its open date offset by `target_days` business days."""
    cases = read_table(spark, data_dir, "service_cases").selectExpr(
        "case_id", "to_date(opened_at) AS opened_on", "target_days"
    )
    return BusinessCalendar(spark).with_offset(
        cases, "opened_on", F.col("target_days"), "due_on"
    )


def business_day_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll each permit's expiry date to a business day under the three standard conventions."""
    permits = read_table(spark, data_dir, "permits").select("permit_id", "valid_to")
    return (
        BusinessCalendar(spark).with_rolled_days(permits, "valid_to").drop("valid_to")
    )
