"""Holiday operators for a single list of rules defined in code (the standard rules by default).

For rules that vary by row, see `rule_sets`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.dates import is_weekend
from dayloom.functions.holidays import (
    EASTER_HOLIDAYS,
    STANDARD_HOLIDAYS,
    HolidayRule,
    easter_sunday_sql,
)
from dayloom.functions.labels import DAY_NAMES, day_name
from dayloom.operators.joins import join_days
from dayloom.operators.rule_sets import (
    max_dates_per_rule,
    generate_rule_dates,
    build_rule_table,
    resolve_conflicts,
)
from dayloom.policy import ALL_DAYS, Span

DAY_CLASSES = [*DAY_NAMES, "Holiday"]

# About 30 MB. The standard rules generate roughly 145,000 holidays through year 9999.
_MAX_BROADCAST_HOLIDAYS = 500_000


def holidays_in(
    spark: SparkSession, span: Span, rules: Sequence[HolidayRule] = STANDARD_HOLIDAYS
) -> DataFrame:
    """Return each holiday `dt` in `span` with `holiday_name`, `is_substitute` and `actual_date`."""
    holidays = resolve_conflicts(
        generate_rule_dates(build_rule_table(spark, rules), span)
    )
    return holidays.drop("rule_set_id", "rule_id")


def with_holidays(
    df: DataFrame,
    column: Column | str,
    rules: Sequence[HolidayRule] = STANDARD_HOLIDAYS,
    span: Span = ALL_DAYS,
) -> DataFrame:
    """Add `is_holiday` and `holiday_name` to a batch or streaming DataFrame without shuffling it.

    `is_holiday` is false for null dates and null for dates outside `span`. A narrower `span` is
    faster when the dates are known to fall within it.
    """
    holidays = holidays_in(df.sparkSession, span, rules).select("dt", "holiday_name")
    can_broadcast = len(rules) * max_dates_per_rule(span) <= _MAX_BROADCAST_HOLIDAYS
    in_span_or_null = F.coalesce(span.holds(column), F.lit(True))
    return join_days(df, column, holidays, span, is_small=can_broadcast).withColumn(
        "is_holiday", F.when(in_span_or_null, F.isnotnull("holiday_name"))
    )


def with_business_day(
    df: DataFrame,
    column: Column | str,
    rules: Sequence[HolidayRule] = STANDARD_HOLIDAYS,
    span: Span = ALL_DAYS,
) -> DataFrame:
    """Add the holiday columns and `is_business_day` (Monday to Friday, excluding holidays)."""
    is_day_off = is_weekend(column) | F.col("is_holiday")
    return with_holidays(df, column, rules, span).withColumn(
        "is_business_day", ~is_day_off
    )


def with_day_class(
    df: DataFrame,
    column: Column | str,
    rules: Sequence[HolidayRule] = STANDARD_HOLIDAYS,
    span: Span = ALL_DAYS,
) -> DataFrame:
    """Add the holiday columns and `day_class`: 'Holiday' on holidays, otherwise the day name."""
    day_class = F.when(F.col("is_holiday"), "Holiday").when(
        ~F.col("is_holiday"), day_name(column)
    )
    return with_holidays(df, column, rules, span).withColumn("day_class", day_class)


def easter_holidays(df: DataFrame, year_col: str) -> DataFrame:
    """Repeat each row for its year's Good Friday, Easter Sunday and Easter Monday.

    Adds `holiday_name` and `dt`. The date is null if the year is null or outside 1 to 9999.
    """
    year_sql = f"if(`{year_col}` BETWEEN 1 AND 9999, int(`{year_col}`), NULL)"
    holiday_structs = [
        F.struct(
            F.lit(rule.holiday_name).alias("holiday_name"),
            F.date_add("_easter", rule.easter_offset).alias("dt"),
        )
        for rule in EASTER_HOLIDAYS
    ]
    return (
        df.withColumn("_year", F.expr(year_sql))
        .withColumn("_easter", F.expr(easter_sunday_sql("_year")))
        .drop("holiday_name", "dt")
        .select("*", F.inline(F.array(*holiday_structs)))
        .drop("_year", "_easter")
    )
