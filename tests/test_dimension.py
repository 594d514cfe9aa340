"""Tests for the date dimension against known values and Python's standard library."""

import calendar
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from dayloom import CalendarSettings, Span, build_calendar, date_spine, with_calendar
from dayloom.operators.dimension import (
    CALENDAR_TYPES,
    SINGLE_CALENDAR_CONSTRAINTS,
    build_calendars,
)
from tests.support import day, date_range, make_df, collect_sorted_rows


def index_by_date(df):
    return {row["dt"]: row for row in df.toArrow().to_pylist()}


@pytest.fixture(scope="module")
def default_calendar(spark):
    return index_by_date(build_calendar(spark))


def test_calendar_schema(spark):
    assert build_calendar(spark).dtypes == list(CALENDAR_TYPES.items())
    assert len(CALENDAR_TYPES) == 40


def test_first_day(default_calendar):
    new_year = day("2005-01-01")
    assert default_calendar[new_year] == {
        "date_key": 20050101,
        "dt": new_year,
        "day_of_month": 1,
        "day_suffix": "st",
        "day_of_week": 7,
        "day_name": "Saturday",
        "is_weekend": True,
        "is_holiday": True,
        "holiday_name": "New Year's Day",
        "weekday_occurrence": 1,
        "day_of_year": 1,
        "week_of_month": 1,
        "week_of_year": 1,
        "iso_week": 53,
        "month": 1,
        "month_name": "January",
        "quarter": 1,
        "quarter_name": "First",
        "year": 2005,
        "month_code": "012005",
        "month_label": "Jan2005",
        "month_start": new_year,
        "month_end": day("2005-01-31"),
        "quarter_start": new_year,
        "quarter_end": day("2005-03-31"),
        "year_start": new_year,
        "year_end": day("2005-12-31"),
        "next_month_start": day("2005-02-01"),
        "next_year_start": day("2006-01-01"),
        "fiscal_year": 2005,
        "fiscal_month": 10,
        "fiscal_quarter": 4,
        "fiscal_quarter_label": "FY2004-05 QTR4",
        "pay_period_label": "Dec 26 - Jan 22 2005",
        "week_label": "Dec 26 - Jan  1 ",
        "week_type": None,
        "pay_period_end": day("2005-01-22"),
        "pay_period_start": day("2004-12-26"),
        "week_start": day("2004-12-26"),
        "week_end": new_year,
    }


def test_default_calendar_totals(default_calendar):
    rows = default_calendar.values()
    assert sorted(default_calendar) == date_range(day("2005-01-01"), day("2034-12-31"))
    assert sum(row["is_weekend"] for row in rows) == 3132
    assert sum(row["is_holiday"] for row in rows) == 434
    assert sum("(in lieu)" in (row["holiday_name"] or "") for row in rows) == 44
    assert len({row["week_start"] for row in rows}) == 1567
    assert len({row["pay_period_start"] for row in rows}) == 392
    assert len({row["fiscal_quarter_label"] for row in rows}) == 120
    assert [row["dt"] for row in rows if row["week_of_year"] == 54] == [
        day("2028-12-31")
    ]


@pytest.mark.parametrize(
    ("dt", "week", "pay_period"),
    [
        ("2005-01-02", "Jan  2  - Jan  8 ", "Dec 26 - Jan 22 2005"),
        ("2005-01-09", "Jan  9  - Jan 15", "Dec 26 - Jan 22 2005"),
        ("2005-06-12", "Jun 12 - Jun 18", "Jun 12 - Jul  9 2005"),
        ("2005-08-07", "Aug  7  - Aug 13", "Aug  7 - Sep  3 2005"),
        ("2005-10-02", "Oct  2  - Oct  8 ", "Oct  2 - Oct 29 2005"),
    ],
)
def test_week_and_pay_period_labels_pad_single_digit_days_differently(
    default_calendar, dt, week, pay_period
):
    row = default_calendar[day(dt)]
    assert (row["week_label"], row["pay_period_label"]) == (week, pay_period)


def test_all_supported_dates_match_python_reference(spark):
    calendar_df = build_calendar(spark, date(1900, 1, 1), 200)
    SINGLE_CALENDAR_CONSTRAINTS.enforce(calendar_df)
    rows_by_date = index_by_date(calendar_df)
    assert len(rows_by_date) == 73_049
    week_of_year = week_of_month = 0
    for dt in date_range(date(1900, 1, 1), date(2099, 12, 31)):
        days_since_sunday = dt.isoweekday() % 7
        quarter = (dt.month + 2) // 3
        week_of_month = 1 if dt.day == 1 else week_of_month + (days_since_sunday == 0)
        week_of_year = (
            1
            if (dt.month, dt.day) == (1, 1)
            else week_of_year + (days_since_sunday == 0)
        )
        expected = {
            "date_key": int(f"{dt:%Y%m%d}"),
            "day_of_week": days_since_sunday + 1,
            "day_name": f"{dt:%A}",
            "month_name": f"{dt:%B}",
            "month_code": f"{dt:%m%Y}",
            "month_label": f"{dt:%b%Y}",
            "day_of_year": dt.timetuple().tm_yday,
            "weekday_occurrence": len(range(dt.day, 0, -7)),
            "week_of_month": week_of_month,
            "week_of_year": week_of_year,
            "iso_week": dt.isocalendar().week,
            "month_end": dt.replace(day=calendar.monthrange(dt.year, dt.month)[1]),
            "quarter_start": date(dt.year, 3 * quarter - 2, 1),
            "quarter_end": date(dt.year, 3 * quarter, 30 if quarter in (2, 3) else 31),
            "fiscal_year": (dt.year * 12 + dt.month + 8) // 12,
            "fiscal_month": (dt.month + 8) % 12 + 1,
            "week_start": dt - timedelta(days=days_since_sunday),
            "pay_period_start": dt - (dt - day("2004-12-26")) % timedelta(days=28),
        }
        assert {name: rows_by_date[dt][name] for name in expected} == expected


def test_mid_year_calendar_derives_period_attributes_from_dates_in_span(spark):
    rows_by_date = index_by_date(build_calendar(spark, day("2005-08-15"), 1))
    first_row = rows_by_date[day("2005-08-15")]
    last_row = rows_by_date[day("2006-08-14")]
    assert len(rows_by_date) == 365
    assert (first_row["weekday_occurrence"], first_row["week_of_month"]) == (1, 1)
    assert first_row["quarter_start"] == first_row["dt"]
    assert (first_row["month_start"], first_row["year_start"]) == (
        day("2005-08-01"),
        day("2005-01-01"),
    )
    assert (
        last_row["month_end"]
        == last_row["quarter_end"]
        == last_row["year_end"]
        == last_row["dt"]
    )
    # This is the first Monday of August within the span, but the holiday fell two weeks earlier.
    assert not first_row["is_holiday"]


def test_spec_without_parameters_builds_default_calendar(spark, default_calendar):
    specs_df = make_df(spark, "calendar_specs", [{"calendar_id": 1}])
    calendars_df = build_calendars(specs_df, make_df(spark, "holiday_rules", []))
    assert index_by_date(calendars_df.drop("calendar_id")) == default_calendar


def test_applies_custom_settings(spark):
    settings = CalendarSettings(1, 14, day("2024-01-14"), holidays=())
    row = index_by_date(build_calendar(spark, day("2024-01-01"), 1, settings))[
        day("2024-01-01")
    ]
    assert (row["fiscal_year"], row["fiscal_month"], row["is_holiday"]) == (
        2024,
        1,
        False,
    )
    assert row["pay_period_label"] == "Dec 31 - Jan 13 2024"


@pytest.mark.parametrize(("years", "last"), [(1, "2021-02-27"), (4, "2024-02-28")])
def test_date_spine_starting_on_leap_day(spark, years, last):
    dates = [
        dt for (dt,) in collect_sorted_rows(date_spine(spark, day("2020-02-29"), years))
    ]
    assert dates == date_range(day("2020-02-29"), day(last))


def test_large_date_spine_is_distributed_across_partitions(spark):
    spine_df = date_spine(spark, date(1, 1, 1), 9998).withColumn(
        "task", F.spark_partition_id()
    )
    summary_df = spine_df.selectExpr("min(dt)", "max(dt)", "count(*)", "max(task)")
    min_date, max_date, row_count, max_partition_id = summary_df.first()
    assert (min_date, max_date, row_count) == (
        date(1, 1, 1),
        date(9998, 12, 31),
        max_date.toordinal(),
    )
    assert max_partition_id > 30


def test_rejects_empty_span():
    with pytest.raises(ValueError, match="cannot end"):
        Span.of_years(day("2020-01-01"), 0)


def test_with_calendar_preserves_fact_rows_outside_span(spark):
    rows = [(1, day("2020-07-01")), (2, day("2021-07-01")), (3, None)]
    facts_df = make_df(spark, "id int, on date", rows)
    enriched_df = with_calendar(facts_df, "on", Span.of_years(day("2020-01-01"), 1))
    assert collect_sorted_rows(enriched_df, "id", "date_key", "is_holiday") == [
        (1, 20200701, True),
        (2, None, False),
        (3, None, False),
    ]
