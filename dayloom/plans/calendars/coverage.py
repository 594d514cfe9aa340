"""Maintain the warehouse's standard date dimension and audit its coverage of fact dates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.dates import year_end
from dayloom.operators.dimension import (
    SINGLE_CALENDAR_CONSTRAINTS,
    build_calendar,
    with_calendar_columns,
)
from dayloom.operators.spine import explode_days
from dayloom.policy import CALENDAR_SPAN, SUPPORTED_SPAN, Span
from dayloom.sources import StoredTable, job_folder, read_table

# Fact columns that reference the date dimension, in table.column format.
KEYED_DATES = (
    "visits.arrived_at",
    "timesheets.work_date",
    "service_cases.opened_at",
    "permits.valid_from",
)
AUDITED_DATES = (*KEYED_DATES, "service_cases.closed_at")


def get_or_create_date_dimension(spark: SparkSession, warehouse: str) -> StoredTable:
    """Return the warehouse's date dimension, building it with defaults if it does not exist."""
    table = StoredTable(spark, f"{warehouse}/date_dimension")
    if not table.exists():
        table.replace(build_calendar(spark), audit=SINGLE_CALENDAR_CONSTRAINTS.enforce)
    return table


def calendar_extend(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Extend the stored dimension with the full years that facts reference, and return its rows."""
    table = get_or_create_date_dimension(
        spark, warehouse or job_folder(spark, "dimension")
    )
    extend_dimension(table, _read_fact_dates(spark, data_dir, KEYED_DATES))
    return table.read().select(
        "date_key",
        "dt",
        "holiday_name",
        "fiscal_quarter_label",
        "pay_period_start",
        (~CALENDAR_SPAN.holds("dt")).alias("is_added"),
    )


def extend_dimension(table: StoredTable, dates: DataFrame) -> None:
    """Append the missing days of every supported year that appears in `dates.dt`.

    This operation is idempotent and does not rewrite existing files.
    """
    supported_dates = dates.filter(SUPPORTED_SPAN.holds("dt"))
    years = supported_dates.select(F.trunc("dt", "year").alias("year_start")).distinct()
    required_dates = explode_days(years, "year_start", year_end("year_start")).select(
        "dt"
    )
    missing_dates = required_dates.join(table.read(), "dt", "left_anti")
    table.append(
        with_calendar_columns(missing_dates), audit=SINGLE_CALENDAR_CONSTRAINTS.enforce
    )


def calendar_coverage_audit(
    spark: SparkSession, data_dir: str, span: Span = CALENDAR_SPAN
) -> DataFrame:
    """Count the raw rows per fact date column that are null, or before, inside or after `span`.

    An inner join to the dimension would keep only the rows inside the span.
    """
    daily_counts = (
        _read_fact_dates(spark, data_dir, AUDITED_DATES)
        .groupBy("source_column", "dt")
        .count()
    )
    # Add a zero count for each column so that empty tables still appear in the report.
    zero_counts = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(AUDITED_DATES))).alias("source_column"),
        F.col("id").alias("count"),
    )
    day = F.col("dt")
    coverage_conditions = {
        "null_rows": day.isNull(),
        "rows_before": day < span.first,
        "rows_inside": span.holds(day),
        "rows_after": day > span.last,
    }
    return (
        daily_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("source_column")
        .agg(
            F.sum("count").alias("row_count"),
            *(
                F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
                for name, condition in coverage_conditions.items()
            ),
            F.count_if(coverage_conditions["rows_inside"]).alias("days_inside"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
        )
    )


def _read_fact_dates(
    spark: SparkSession, data_dir: str, sources: Sequence[str]
) -> DataFrame:
    def read_dates(source: str) -> DataFrame:
        table, column = source.split(".")
        df = read_table(spark, data_dir, table)
        return df.select(
            F.lit(source).alias("source_column"), F.to_date(column).alias("dt")
        )

    return reduce(DataFrame.union, map(read_dates, sources))
