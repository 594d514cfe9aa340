"""Date attributes for fact tables, preserving every row, including duplicates and null dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.dates import boundaries_between
from dayloom.operators import attributes
from dayloom.operators.dimension import with_calendar
from dayloom.operators.joins import lookup_join
from dayloom.operators.time_zones import with_local_time
from dayloom.plans.facts import read_visits_with_date
from dayloom.policy import PAY_PERIOD_ANCHOR, PAY_PERIOD_DAYS
from dayloom.sources import read_table

_REVISION_COLUMNS = ["entry_id", "revision", "work_date"]


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits with their date key, calendar fields, weekday and weekend flag."""
    return attributes.with_date_parts(read_visits_with_date(spark, data_dir), "dt")


def date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits with English date names, month codes and formatted date strings."""
    return attributes.with_date_labels(read_visits_with_date(spark, data_dir), "dt")


def week_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits with their Sunday-based and ISO week numbers."""
    return attributes.with_week_numbers(read_visits_with_date(spark, data_dir), "dt")


def fiscal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits with their April-to-March fiscal year, month and quarter."""
    return attributes.with_fiscal(read_visits_with_date(spark, data_dir), "dt")


def week_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits with the start date, end date and label of their Sunday-to-Saturday week."""
    return attributes.with_week_range(read_visits_with_date(spark, data_dir), "dt")


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases with the start and end dates of the month, quarter and year they were opened."""
    cases = read_table(spark, data_dir, "service_cases")
    open_dates = cases.selectExpr("case_id", "to_date(opened_at) AS dt")
    return attributes.with_period_bounds(open_dates, "dt")


def pay_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timesheet revisions with the start, end and label of their 28-day pay period."""
    revisions = read_table(spark, data_dir, "timesheets").select(*_REVISION_COLUMNS)
    return attributes.with_pay_period(revisions, "work_date")


def custom_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timesheet revisions with their period in the employee's own reporting cycle.

    A null length or anchor defaults to that of the standard cycle. `period_*` always contains the
    work date; `truncated_*` uses a signed remainder, so it differs for dates before the anchor.
    """
    revisions = read_table(spark, data_dir, "timesheets").select(
        *_REVISION_COLUMNS, "employee_id"
    )
    employees = read_table(spark, data_dir, "employees")
    cycles = employees.select("employee_id", "period_length", "period_anchor")
    cycle_kwargs = {
        "length": F.coalesce("period_length", F.lit(PAY_PERIOD_DAYS)),
        "anchor": F.coalesce("period_anchor", F.lit(PAY_PERIOD_ANCHOR)),
    }
    df = lookup_join(revisions, cycles, ["employee_id"])
    for prefix, before_anchor in (("period", "floor"), ("truncated", "truncate")):
        df = attributes.with_pay_period(
            df, "work_date", **cycle_kwargs, before_anchor=before_anchor, prefix=prefix
        )
    return df.select(
        *_REVISION_COLUMNS,
        "period_start",
        "period_end",
        "truncated_start",
        "truncated_end",
    )


def date_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute offsets from each case's open date and count the boundaries crossed until it closed.

    Month offsets preserve the day of the month, clamped to the last day of a shorter month.
    """
    open_date = F.to_date("opened_at")
    return read_table(spark, data_dir, "service_cases").select(
        "case_id",
        F.date_sub(open_date, 2).alias("minus_two_days"),
        F.date_add(open_date, 7).alias("plus_week"),
        F.add_months(open_date, 1).alias("plus_month"),
        F.add_months(open_date, -1).alias("minus_month"),
        F.add_months(open_date, 12).alias("plus_year"),
        *(
            boundaries_between(unit, open_date, "closed_at").alias(f"{unit}_boundaries")
            for unit in ("day", "month", "year")
        ),
    )


def local_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits with their office-local time and date; null for a missing or invalid zone."""
    visits = read_table(spark, data_dir, "visits").select(
        "visit_id", "office_id", "arrived_at"
    )
    zones = read_table(spark, data_dir, "offices").select("office_id", "time_zone")
    visits_with_zone = lookup_join(visits, zones, ["office_id"])
    return with_local_time(visits_with_zone, "arrived_at", "time_zone", zones).drop(
        "arrived_at", "time_zone"
    )


def fact_calendar_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order lines with all 40 dimension columns for the ship date, in any supported year."""
    lines = read_table(spark, data_dir, "lineitem")
    ship_dates = lines.select("l_orderkey", "l_linenumber", "l_shipdate")
    return with_calendar(ship_dates, "l_shipdate").drop("l_shipdate")
