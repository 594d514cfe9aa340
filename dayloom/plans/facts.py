"""Cleaned views of visits, time entries and cases, shared across reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.money import total
from dayloom.operators.revisions import get_latest_versions
from dayloom.policy import Span
from dayloom.sources import read_table


def read_visits_with_date(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read `visit_id`, `columns` and the arrival date `dt` for all visits, including duplicates."""
    visits = read_table(spark, data_dir, "visits")
    return visits.selectExpr("visit_id", *columns, "to_date(arrived_at) AS dt")


def read_deduplicated_visits(
    spark: SparkSession, data_dir: str, *columns: str, span: Span | None = None
) -> DataFrame:
    """Read deduplicated visits with a non-null date, filtered to `span` if given.

    Duplicates are identical in all columns, so only the selected columns are shuffled, and each
    task deduplicates its own partition first.
    """
    date_filter = F.isnotnull("dt") if span is None else span.holds("dt")
    return (
        read_visits_with_date(spark, data_dir, *columns).filter(date_filter).distinct()
    )


def aggregate_visits(visits: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute `visit_count` by `keys`, plus `total_fee` if the `fee` column is present."""
    fee_aggs = [total("fee").alias("total_fee")] if "fee" in visits.columns else []
    return visits.groupBy(*keys).agg(F.count("*").alias("visit_count"), *fee_aggs)


def read_office_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `office_id` of every known office."""
    return read_table(spark, data_dir, "offices").select("office_id")


def current_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest revision of each time entry, unless it is void or has a null work date."""
    columns = ["entry_id", "employee_id", "work_date", "hours_worked"]
    revisions = read_table(spark, data_dir, "timesheets").select(
        *columns, "revision", "is_void"
    )
    latest = get_latest_versions(revisions, ["entry_id"], ["revision"])
    return latest.filter("NOT is_void AND work_date IS NOT NULL").select(*columns)


def read_valid_cases(spark: SparkSession, data_dir: str, span: Span) -> DataFrame:
    """Read cases opened within `span`, adding the `opened_on` and `closed_on` dates.

    Cases with `closed_at` earlier than `opened_at` are excluded.
    """
    return (
        read_table(spark, data_dir, "service_cases")
        .filter(span.holds("opened_at"))
        .filter("closed_at IS NULL OR closed_at >= opened_at")
        .selectExpr(
            "*", "to_date(opened_at) AS opened_on", "to_date(closed_at) AS closed_on"
        )
    )
