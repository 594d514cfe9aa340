"""Spark SQL interface to the date dimension and calendar functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayloom.functions.holidays import EASTER_HOLIDAYS, easter_sunday_sql
from dayloom.operators.dimension import build_calendar
from dayloom.policy import PAY_PERIOD_ANCHOR, PAY_PERIOD_DAYS


def register_sql(spark: SparkSession, dimension: DataFrame | None = None) -> None:
    """Register the `date_dimension` view (standard calendar by default) and two table functions.

    - `easter_holidays(year)` returns three rows of `holiday_name` and `dt`.
    - `pay_period(day, days, anchor, floored)` returns one row of `period_start` and `period_end`.
      The last three arguments default to the standard cycle. With `floored => false`, dates before
      the anchor are handled the same way as with `before_anchor="truncate"`.

    Use `LATERAL` to apply the functions to each row of a table. They are defined in SQL, so Spark
    inlines them into the calling query.
    """
    date_dimension = build_calendar(spark) if dimension is None else dimension
    date_dimension.createOrReplaceTempView("date_dimension")

    # Spark only inlines a standalone generator. Any subquery, even one from BETWEEN, prevents this.
    easter_sql = f"if(year >= 1 AND year <= 9999, {easter_sunday_sql('year')}, NULL)"
    holiday_exprs = [
        f"'{rule.holiday_name}', date_add({easter_sql}, {rule.easter_offset})"
        for rule in EASTER_HOLIDAYS
    ]
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION easter_holidays(year INT)
        RETURNS TABLE (holiday_name STRING, dt DATE)
        RETURN SELECT stack({len(holiday_exprs)}, {", ".join(holiday_exprs)})
    """)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION pay_period(
            day DATE,
            days INT DEFAULT {PAY_PERIOD_DAYS},
            anchor DATE DEFAULT DATE '{PAY_PERIOD_ANCHOR}',
            floored BOOLEAN DEFAULT true
        )
        RETURNS TABLE (period_start DATE, period_end DATE)
        RETURN
            SELECT first_day, date_add(first_day, usable - 1)
            FROM (
                SELECT
                    if(days >= 1, days, NULL) AS usable,
                    datediff(day, anchor) AS elapsed,
                    date_sub(day, if(floored, pmod(elapsed, usable), elapsed % usable)) AS first_day
            )
    """)
