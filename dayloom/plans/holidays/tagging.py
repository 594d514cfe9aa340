"""Holiday flags and proximity columns for fact tables, with one output row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayloom.operators.business_days import BusinessCalendar
from dayloom.operators.holidays import with_business_day, with_holidays
from dayloom.operators.joins import lookup_join
from dayloom.operators.rule_sets import with_rule_set_holidays
from dayloom.plans.facts import read_visits_with_date
from dayloom.policy import SUPPORTED_SPAN
from dayloom.sources import read_table


def holiday_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag visits with the standard holiday on their date, including substitute days and Easter."""
    visits = with_holidays(read_visits_with_date(spark, data_dir), "dt")
    return visits.select("visit_id", "dt", "is_holiday", "holiday_name")


def local_holiday_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag visits with their office's local holiday and non-business-day flag.

    An office observes its local holidays in addition to weekends and standard holidays.
    """
    offices = read_table(spark, data_dir, "offices").select("office_id", "rule_set_id")
    rules = read_table(spark, data_dir, "holiday_rules")
    return (
        lookup_join(
            read_visits_with_date(spark, data_dir, "office_id"), offices, ["office_id"]
        )
        .transform(with_rule_set_holidays, rules, "local_holiday_name")
        .transform(with_business_day, "dt")
        .selectExpr(
            "visit_id",
            "office_id",
            "dt",
            "local_holiday_name",
            "NOT is_business_day OR local_holiday_name IS NOT NULL AS is_day_off",
        )
    )


def holiday_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases with the nearest standard holiday before, and on or after, their open date."""
    cases = read_table(spark, data_dir, "service_cases")
    open_dates = cases.selectExpr("case_id", "to_date(opened_at) AS dt")
    return BusinessCalendar(spark, SUPPORTED_SPAN).with_nearest_holidays(
        open_dates, "dt"
    )
