"""Build the 40-column date dimension, singly or per request, or join it to a fact table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom import policy
from dayloom.functions.dates import days_inclusive, week_number_from
from dayloom.functions.holidays import STANDARD_HOLIDAYS, HolidayRule
from dayloom.operators import attributes
from dayloom.operators.constraints import Constraints
from dayloom.operators.holidays import with_holidays
from dayloom.operators.joins import join_days
from dayloom.operators.requests import explode_request_days
from dayloom.operators.rule_sets import build_rule_table, with_rule_set_holidays
from dayloom.operators.spine import build_date_spine
from dayloom.policy import SUPPORTED_SPAN, Span

CALENDAR_TYPES = {
    "date_key": "int",
    "dt": "date",
    "day_of_month": "tinyint",
    "day_suffix": "string",
    "day_of_week": "tinyint",
    "day_name": "string",
    "is_weekend": "boolean",
    "is_holiday": "boolean",
    "holiday_name": "string",
    "weekday_occurrence": "tinyint",
    "day_of_year": "smallint",
    "week_of_month": "tinyint",
    "week_of_year": "tinyint",
    "iso_week": "tinyint",
    "month": "tinyint",
    "month_name": "string",
    "quarter": "tinyint",
    "quarter_name": "string",
    "year": "int",
    "month_code": "string",
    "month_label": "string",
    "month_start": "date",
    "month_end": "date",
    "quarter_start": "date",
    "quarter_end": "date",
    "year_start": "date",
    "year_end": "date",
    "next_month_start": "date",
    "next_year_start": "date",
    "fiscal_year": "int",
    "fiscal_month": "tinyint",
    "fiscal_quarter": "tinyint",
    "fiscal_quarter_label": "string",
    "pay_period_label": "string",
    "week_label": "string",
    "week_type": "string",
    "pay_period_end": "date",
    "pay_period_start": "date",
    "week_start": "date",
    "week_end": "date",
}
CALENDAR_COLUMNS = list(CALENDAR_TYPES)

# week_type is populated manually; no rule assigns it.
_REQUIRED_COLUMNS = [
    name for name in CALENDAR_COLUMNS if name not in ("holiday_name", "week_type")
]

# Maximum length, in characters, of each string column in the dimension.
CALENDAR_WIDTHS = {
    "day_suffix": 2,
    "day_name": 10,
    "holiday_name": 64,
    "month_name": 10,
    "quarter_name": 6,
    "month_code": 6,
    "month_label": 7,
    "fiscal_quarter_label": 20,
    "pay_period_label": 20,
    "week_label": 20,
    "week_type": 255,
}
SINGLE_CALENDAR_CONSTRAINTS = Constraints(
    key=["date_key"], not_null=_REQUIRED_COLUMNS, widths=CALENDAR_WIDTHS
)
# Length limits are not enforced here because local holiday rules can use arbitrary names.
MULTI_CALENDAR_CONSTRAINTS = Constraints(
    key=["calendar_id", "date_key"], not_null=["calendar_id", *_REQUIRED_COLUMNS]
)


@dataclass(frozen=True)
class CalendarSettings:
    """Fiscal year, pay period and holiday settings. All fields except `holidays` may be columns."""

    fiscal_start_month: Column | int = policy.FISCAL_START_MONTH
    period_length: Column | int = policy.PAY_PERIOD_DAYS
    period_anchor: Column | date = policy.PAY_PERIOD_ANCHOR
    holidays: Sequence[HolidayRule] = STANDARD_HOLIDAYS


DEFAULT_SETTINGS = CalendarSettings()


def build_calendar(
    spark: SparkSession,
    start: date = policy.DEFAULT_START,
    years: int = policy.DEFAULT_YEARS,
    settings: CalendarSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the date dimension for `years` years from `start`, one `CALENDAR_COLUMNS` row per day.

    Six columns are clipped to the calendar's date range, which matters if it starts or ends
    mid-year: `weekday_occurrence` and `week_of_month` count from the month's first date in range,
    and `quarter_start`, `month_end`, `quarter_end` and `year_end` never fall outside the range.
    Holidays do not depend on the start date.
    """
    span = Span.of_years(start, years)
    days = with_calendar_columns(build_date_spine(spark, span), span, settings)
    return _clip_to_calendar_bounds(days, *span.ends()).select(*CALENDAR_COLUMNS)


def build_calendars(
    specs: DataFrame, rules: DataFrame, group_key: Column | None = None
) -> DataFrame:
    """Return the `build_calendar` output for each valid request in `specs`, keyed by `calendar_id`.

    Requests with the same `group_key` are colocated in as few tasks as load balancing allows.
    """
    settings = CalendarSettings(
        F.col("fiscal_start_month"), F.col("period_length"), F.col("period_anchor")
    )
    days = _with_attributes(
        with_requested_holidays(explode_request_days(specs, group_key), rules), settings
    )
    return _clip_to_calendar_bounds(days, "start_date", "end_date").select(
        "calendar_id", *CALENDAR_COLUMNS
    )


def with_requested_holidays(days: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `is_holiday` and `holiday_name` for each date `dt` of the requested calendars.

    Requests with a null `rule_set_id` use the standard holidays. All others use only their own
    rule set from `rules`.
    """
    all_rules = rules.unionByName(
        build_rule_table(days.sparkSession, STANDARD_HOLIDAYS)
    )
    days_with_holidays = with_rule_set_holidays(days, all_rules, "holiday_name")
    return days_with_holidays.withColumn("is_holiday", F.isnotnull("holiday_name"))


def with_calendar_columns(
    days: DataFrame,
    span: Span = SUPPORTED_SPAN,
    settings: CalendarSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return `CALENDAR_COLUMNS` for each row's date `dt` in `span`, without clipping to the span."""
    days = with_holidays(days.select("dt"), "dt", settings.holidays, span)
    return _with_attributes(days, settings).select(*CALENDAR_COLUMNS)


def with_calendar(
    facts: DataFrame,
    column: Column | str,
    span: Span = SUPPORTED_SPAN,
    settings: CalendarSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Join `CALENDAR_COLUMNS` to a batch or streaming DataFrame on its date or timestamp `column`.

    Rows whose date is null or outside `span` are kept, with `is_holiday` false and the other
    calendar columns null. The columns are computed once per day of `span` and broadcast, so the
    facts are scanned once and not shuffled.
    """
    days = build_date_spine(facts.sparkSession, span, days_per_task=10_000)
    calendar = with_calendar_columns(days, span, settings).selectExpr("dt AS _key", "*")
    return join_days(facts, column, calendar, span, key="_key").fillna(
        {"is_holiday": False}
    )


def _with_attributes(days: DataFrame, settings: CalendarSettings) -> DataFrame:
    return (
        days.withColumn("week_type", F.lit(None).cast("string"))
        .transform(attributes.with_date_parts, "dt")
        .transform(attributes.with_date_labels, "dt")
        .transform(attributes.with_week_numbers, "dt")
        .transform(attributes.with_period_bounds, "dt")
        .transform(attributes.with_fiscal, "dt", settings.fiscal_start_month)
        .transform(attributes.with_week_range, "dt")
        .transform(
            attributes.with_pay_period,
            "dt",
            settings.period_length,
            settings.period_anchor,
        )
    )


def _clip_to_calendar_bounds(
    days: DataFrame, start: Column | str, end: Column | str
) -> DataFrame:
    """Clip the six range-dependent columns. Dates are contiguous, so no window is needed."""
    clipped_month_start = F.greatest("month_start", start)
    return days.withColumns(
        {
            "weekday_occurrence": F.ceil(
                days_inclusive(clipped_month_start, "dt") / 7
            ).cast("tinyint"),
            "week_of_month": week_number_from(clipped_month_start, "dt"),
            "quarter_start": F.greatest("quarter_start", start),
            "month_end": F.least("month_end", end),
            "quarter_end": F.least("quarter_end", end),
            "year_end": F.least("year_end", end),
        }
    )
