"""Calendar attributes computed only over the days on which an employee or office was active."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayloom.operators.observed import (
    weekday_occurrences,
    with_observed_bounds,
    with_observed_week,
)
from dayloom.plans.facts import current_entries, read_visits_with_date
from dayloom.sources import materialize


def weekday_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank work dates within each employee, month and weekday."""
    return weekday_occurrences(
        current_entries(spark, data_dir), "work_date", by=["employee_id"]
    )


def observed_week_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each time entry's week among the weeks in which the employee worked that month."""
    # Materialize the entries: they are read more than once, and computing them requires a shuffle.
    entries = materialize(
        current_entries(spark, data_dir).drop("hours_worked"), "entries"
    )
    return with_observed_week(entries, "work_date", by=["employee_id"])


def observed_period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits with the office's first and last active days of the month, quarter and year."""
    return with_observed_bounds(
        read_visits_with_date(spark, data_dir, "office_id"), "dt", by=["office_id"]
    )
