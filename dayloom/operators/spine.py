"""Build date spines: standalone, per row's date range, or per entity."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.policy import DEFAULT_START, DEFAULT_YEARS, Span
from dayloom.sizing import estimate_task_count


def date_spine(
    spark: SparkSession, start: date = DEFAULT_START, years: int = DEFAULT_YEARS
) -> DataFrame:
    """Return one row per date `dt` from `start` (inclusive) to `years` years later (exclusive)."""
    return build_date_spine(spark, Span.of_years(start, years))


def build_date_spine(
    spark: SparkSession, span: Span, days_per_task: int = 100_000
) -> DataFrame:
    """Return one row per date `dt` in `span`."""
    offsets = spark.range(span.days, numPartitions=math.ceil(span.days / days_per_task))
    return offsets.selectExpr(f"date_add(DATE '{span.first}', int(id)) AS dt")


def explode_days(df: DataFrame, start: Column | str, end: Column | str) -> DataFrame:
    """Explode to one row per date `dt` from `start` through `end`, dropping invalid ranges."""
    days = F.when(F.datediff(end, start) >= 0, F.sequence(start, end))
    return df.withColumn("dt", F.explode(days))


def explode_years(df: DataFrame, start: Column | str, end: Column | str) -> DataFrame:
    """Explode to one row per calendar `year` that overlaps the range `start` through `end`."""
    years = F.when(F.datediff(end, start) >= 0, F.sequence(F.year(start), F.year(end)))
    return df.withColumn("year", F.explode(years))


def repartition_for_fan_out(df: DataFrame, *keys: str, fan_out: int) -> DataFrame:
    """Repartition by unique `keys` before a step that expands each row into about `fan_out` rows.

    Spark sizes tasks by their input, so it would otherwise process a small table in a single task
    regardless of the output size.
    """
    return df.repartition(estimate_task_count(df, fan_out), *keys)


def calendar_grid(entities: DataFrame, span: Span) -> DataFrame:
    """Return one row per entity and date `dt` in `span`. Each task generates its dates locally."""
    return explode_days(
        repartition_for_fan_out(entities, *entities.columns, fan_out=span.days),
        *span.ends(),
    )


def fill_missing_days(
    daily_totals: DataFrame, entities: DataFrame, span: Span
) -> DataFrame:
    """Return daily totals for every entity and date in `span`, filling missing values with 0."""
    keys = [*entities.columns, "dt"]
    measures = [
        F.coalesce(name, F.lit(0).cast(dtype)).alias(name)
        for name, dtype in daily_totals.dtypes
        if name not in keys
    ]
    return (
        calendar_grid(entities, span)
        .join(daily_totals, keys, "left")
        .select(*keys, *measures)
    )
