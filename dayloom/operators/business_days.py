"""Business day arithmetic. A business day is Monday to Friday, excluding holidays.

Each date is assigned a cumulative business day count. The distance between two dates is the
difference of their counts, and an offset is a lookup by count. Each operation therefore needs one
or two broadcast lookups per fact row, however far apart the dates are, and never shuffles the facts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import time

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from dayloom.functions.dates import cumulative_weekend_days
from dayloom.functions.holidays import STANDARD_HOLIDAYS, HolidayRule
from dayloom.operators.holidays import holidays_in, with_business_day
from dayloom.operators.joins import broadcast_days, join_days
from dayloom.operators.spine import build_date_spine, explode_days
from dayloom.policy import (
    ALL_DAYS,
    CALENDAR_SPAN,
    CLOSING_TIME,
    OPENING_TIME,
    SUPPORTED_SPAN,
    Span,
)

# Padded because weeks and year-over-year comparisons extend beyond the supported fact dates.
PERIOD_SPAN = SUPPORTED_SPAN.widened(366)


def number_business_days(days: DataFrame, calendar_key: str) -> DataFrame:
    """Add cumulative business day counts within each calendar.

    `days` has one row per `calendar_key` and `dt`, with `is_business_day`. `days_through` counts
    the business days up to and including `dt`, and `days_before` counts those before it.
    """
    running_count = (
        F.count_if("is_business_day")
        .over(_cumulative_window(calendar_key, "dt"))
        .cast("int")
    )
    return days.withColumn("days_through", running_count).withColumn(
        "days_before", F.expr("days_through - int(is_business_day)")
    )


def count_business_days_per_period(
    spark: SparkSession,
    period_start: Column,
    span: Span = PERIOD_SPAN,
    rules: Sequence[HolidayRule] = STANDARD_HOLIDAYS,
) -> DataFrame:
    """Return each period's start date `dt` and its count of `business_days` within `span`.

    `period_start` is an expression that maps the `dt` column to the start date of its period.
    """
    days = with_business_day(build_date_spine(spark, span), "dt", rules, span)
    count = F.count_if("is_business_day").cast("int")
    return days.groupBy(period_start.alias("dt")).agg(count.alias("business_days"))


class BusinessCalendar:
    """Business day calendar for a date span. Operations return null for dates outside the span.

    `days` has one row per date `dt` in the span, with `is_business_day`, `holiday_name`, the counts
    from `number_business_days`, and the nearest business days `preceding_day` and `following_day`.
    Both equal `dt` on a business day, and can be null if the rules leave a whole year without one.
    """

    def __init__(
        self,
        spark: SparkSession,
        span: Span = CALENDAR_SPAN,
        rules: Sequence[HolidayRule] = STANDARD_HOLIDAYS,
    ) -> None:
        self.span, self.rules = span, rules
        padded_span = span.widened(366)
        calendar = spark.range(1, numPartitions=1).toDF("calendar_id")
        days = explode_days(calendar, *padded_span.ends())
        days = number_business_days(
            with_business_day(days, "dt", rules, padded_span), "calendar_id"
        )

        asc_window = _cumulative_window("calendar_id", "dt")
        desc_window = _cumulative_window("calendar_id", F.desc("dt"))
        last_business_day = F.last(
            F.expr("if(is_business_day, dt, NULL)"), ignorenulls=True
        )
        nearest_business_days = {
            "preceding_day": last_business_day.over(asc_window),
            "following_day": last_business_day.over(desc_window),
        }
        self.days = (
            days.withColumns(nearest_business_days)
            .filter(span.holds("dt"))
            .drop("calendar_id")
        )

    def attach(
        self, df: DataFrame, date_col: Column | str, **columns: str
    ) -> DataFrame:
        """Join columns from `days` on each row's date, given as `new_name="source column"`."""
        select_exprs = [f"{source} AS `{name}`" for name, source in columns.items()]
        return join_days(
            df,
            date_col,
            self.days.selectExpr("dt AS _key", *select_exprs),
            self.span,
            key="_key",
        )

    def with_numbered_day(
        self, df: DataFrame, day_number: Column, output_col: str
    ) -> DataFrame:
        """Add the business day whose `days_through` is `day_number`; null if not in the span."""
        lookup = self.days.filter("is_business_day").selectExpr(
            "days_through AS _number", f"dt AS `{output_col}`"
        )
        keyed = df.withColumn("_number", day_number).drop(output_col)
        return keyed.join(broadcast_days(lookup, self.span), "_number", "left").drop(
            "_number"
        )

    def with_days_between(
        self, df: DataFrame, start: Column | str, end: Column | str
    ) -> DataFrame:
        """Count the days from `start` (exclusive) to `end` (inclusive).

        Adds `calendar_days` and its breakdown into `weekend_days`, `weekday_holidays` and
        `business_days`. Counts are negative if `end` is before `start`.
        """
        df = self.attach(
            self.attach(df, start, _start="days_through"), end, _end="days_through"
        )
        business_days = F.expr("_end - _start")
        in_span = F.isnotnull(business_days)
        calendar_days = F.when(in_span, F.datediff(end, start))
        weekend_days = F.when(
            in_span, cumulative_weekend_days(end) - cumulative_weekend_days(start)
        )
        counts = {
            "calendar_days": calendar_days,
            "weekend_days": weekend_days,
            "weekday_holidays": calendar_days - weekend_days - business_days,
            "business_days": business_days,
        }
        return df.withColumns(counts).drop("_start", "_end")

    def with_days_in(
        self, df: DataFrame, start: Column | str, end: Column | str
    ) -> DataFrame:
        """Add `business_days`, the business day count from `start` to `end`, both inclusive."""
        df = self.attach(
            self.attach(df, start, _first="days_before"), end, _last="days_through"
        )
        return df.withColumn("business_days", F.expr("_last - _first")).drop(
            "_first", "_last"
        )

    def with_offset(
        self,
        df: DataFrame,
        date_col: Column | str,
        offset: Column | int,
        output_col: str,
    ) -> DataFrame:
        """Add the date `offset` business days after `date_col`, or before it if negative.

        The input date is never counted. An offset of 0 gives the first business day on or after it.
        """
        df = self.attach(df, date_col, _through="days_through", _before="days_before")
        offset_col = F.lit(offset).cast("bigint")
        base_number = F.when(offset_col > 0, F.col("_through")).otherwise(
            F.expr("_before + 1")
        )
        return self.with_numbered_day(df, base_number + offset_col, output_col).drop(
            "_through", "_before"
        )

    def with_rolled_days(self, df: DataFrame, date_col: Column | str) -> DataFrame:
        """Add `following_day`, `preceding_day` and `modified_following_day`.

        These are the standard date rolling conventions. Modified following uses the following
        business day, or the preceding one if the following falls in a later month.
        """
        modified_following_sql = (
            "if(following_day <= last_day(dt), following_day, preceding_day)"
        )
        return self.attach(
            df,
            date_col,
            following_day="following_day",
            preceding_day="preceding_day",
            modified_following_day=modified_following_sql,
        )

    def with_nearest_holidays(self, df: DataFrame, date_col: Column | str) -> DataFrame:
        """Add `previous_holiday`, `days_since`, `next_holiday` and `days_until`.

        On a holiday, `next_holiday` is that holiday and `days_until` is 0. Either holiday may fall
        arbitrarily far outside the span, and is null only if the rules produce none in any year.
        """
        holidays = holidays_in(df.sparkSession, ALL_DAYS, self.rules)
        null_sentinel = df.sparkSession.range(1, numPartitions=1).select(F.lit(None))
        gaps = (
            holidays.selectExpr("struct(dt, holiday_name) AS next")
            .union(null_sentinel)
            .coalesce(1)
            .withColumn(
                "previous",
                F.lag("next").over(Window.orderBy(F.asc_nulls_last("next.dt"))),
            )
        )
        span_start, span_end = self.span.ends()
        gap_bounds = F.greatest(F.date_add("previous.dt", 1), span_start), F.least(
            "next.dt", span_end
        )
        nearest_holidays = explode_days(gaps, *gap_bounds).selectExpr(
            "dt AS _key",
            "previous.holiday_name AS previous_holiday",
            "datediff(dt, previous.dt) AS days_since",
            "next.holiday_name AS next_holiday",
            "datediff(next.dt, dt) AS days_until",
        )
        return join_days(df, date_col, nearest_holidays, self.span, key="_key")

    def with_business_seconds(
        self,
        df: DataFrame,
        start: str,
        end: str,
        opening_time: time = OPENING_TIME,
        closing_time: time = CLOSING_TIME,
    ) -> DataFrame:
        """Add `business_seconds`, the whole seconds of business hours between two timestamps.

        Both columns are `timestamp_ntz`. The result is null if `end` is before `start`.
        """
        if closing_time <= opening_time:
            raise ValueError(
                f"opening hours cannot end ({closing_time}) before they start ({opening_time})"
            )
        df = self._with_open_micros(df, start, opening_time, closing_time, "_start")
        df = self._with_open_micros(df, end, opening_time, closing_time, "_end")
        seconds = F.when(
            F.col(end) >= F.col(start), F.expr("(_end - _start) div 1000000")
        )
        return df.withColumn("business_seconds", seconds).drop("_start", "_end")

    def _with_open_micros(
        self,
        df: DataFrame,
        timestamp_col: str,
        opening_time: time,
        closing_time: time,
        output_col: str,
    ) -> DataFrame:
        """Add the cumulative microseconds of business hours up to `timestamp_col`."""
        opening_micros = _micros_since_midnight(opening_time)
        workday_micros = _micros_since_midnight(closing_time) - _micros_since_midnight(
            opening_time
        )
        since_midnight_sql = (
            f"`{timestamp_col}` - CAST(to_date(`{timestamp_col}`) AS timestamp_ntz)"
        )
        time_of_day_sql = (
            f"bigint(CAST({since_midnight_sql} AS decimal(11, 6)) * 1000000)"
        )
        elapsed_today_sql = f"least(greatest({time_of_day_sql} - {opening_micros}L, 0), {workday_micros}L)"
        cumulative_micros = F.expr(
            f"_before * {workday_micros}L + if(_is_open, {elapsed_today_sql}, 0)"
        )
        df = self.attach(
            df, timestamp_col, _before="days_before", _is_open="is_business_day"
        )
        return df.withColumn(output_col, cumulative_micros).drop("_before", "_is_open")


def _cumulative_window(calendar_key: str, order_by: Column | str) -> WindowSpec:
    window = Window.partitionBy(calendar_key).orderBy(order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _micros_since_midnight(value: time) -> int:
    return (
        (value.hour * 60 + value.minute) * 60 + value.second
    ) * 10**6 + value.microsecond
