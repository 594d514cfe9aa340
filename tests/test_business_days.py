"""Tests for business-day arithmetic with custom holidays, using NumPy as the reference."""

from datetime import time
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dayloom import BusinessCalendar, HolidayRule, Span, holidays_in
from dayloom.operators.intervals import merge_across_days_off, split_by_fiscal_quarter
from tests.support import day, date_range, make_df, collect_sorted_rows

SPAN = Span(day("1968-01-01"), day("1971-12-31"))
SHUTDOWN = [
    HolidayRule("Shutdown", "fixed", 7, day_of_month) for day_of_month in range(20, 32)
]


@pytest.fixture(scope="module")
def calendar(spark):
    return BusinessCalendar(spark, SPAN, SHUTDOWN)


def test_offsets_day_counts_and_rolls_match_numpy(spark, calendar):
    holidays = [
        dt for (dt,) in collect_sorted_rows(holidays_in(spark, SPAN, SHUTDOWN), "dt")
    ]
    rng = Random(0)
    dates = date_range(day("1969-01-01"), day("1970-12-31"))
    cases = [(dt, rng.choice(dates), rng.choice([-40, -1, 0, 1, 40])) for dt in dates]
    result = (
        make_df(spark, "start date, end date, n int", cases)
        .transform(calendar.with_offset, "start", F.col("n"), "due")
        .transform(calendar.with_days_between, "start", "end")
        .transform(calendar.with_rolled_days, "start")
        .collect()
    )
    assert len(result) == len(cases)
    for row in result:
        roll = "preceding" if row.n > 0 else "following"
        assert row.due == np.busday_offset(row.start, row.n, roll, holidays=holidays)
        for convention in ("following", "preceding", "modified_following"):
            rolled_date = np.busday_offset(
                row.start, 0, convention.replace("_", ""), holidays=holidays
            )
            assert row[f"{convention}_day"] == rolled_date
        earlier, later = (np.datetime64(dt) + 1 for dt in sorted([row.start, row.end]))
        count = np.busday_count(earlier, later, holidays=holidays)
        assert row.business_days == (count if row.start <= row.end else -count)


def test_offset_outside_span_returns_null(spark, calendar):
    df = make_df(
        spark, "start date", [(day("1967-12-31"),), (day("1971-12-30"),), (SPAN.last,)]
    )
    assert collect_sorted_rows(calendar.with_offset(df, "start", 1, "due"), "due") == [
        (None,),
        (None,),
        (SPAN.last,),
    ]


def test_business_seconds_with_custom_business_hours(spark, calendar):
    spanning_shutdown_df = spark.sql(
        "SELECT timestamp_ntz '1970-07-17 11:59:58.5' a, timestamp_ntz '1970-08-03 10:00:01' b"
    )
    result_df = calendar.with_business_seconds(
        spanning_shutdown_df, "a", "b", time(10), time(12)
    )
    assert result_df.first().business_seconds == 2


def test_merges_ranges_only_across_non_business_days(spark, calendar):
    ranges = [
        ("1970-07-01", "1970-07-17"),
        ("1970-07-02", "1970-07-03"),
        ("1970-08-03", "1970-08-03"),
        ("1970-08-05", "1970-08-05"),
        ("1970-08-05", "1970-08-04"),
    ]
    ranges_df = make_df(
        spark,
        "who int, first_date date, last_date date",
        [(1, day(start), day(end)) for start, end in ranges],
    )
    assert collect_sorted_rows(merge_across_days_off(ranges_df, ["who"], calendar)) == [
        (1, day("1970-07-01"), day("1970-08-03"), 3, 14),
        (1, day("1970-08-05"), day("1970-08-05"), 1, 1),
    ]


def test_splits_ranges_by_fiscal_quarter_with_custom_start_month(spark):
    ranges_df = make_df(
        spark,
        "first_date date, last_date date",
        [(day("2024-01-31"), day("2024-05-01"))],
    )
    assert collect_sorted_rows(split_by_fiscal_quarter(ranges_df, start_month=2)) == [
        (day("2024-01-31"), day("2024-01-31"), day("2023-11-01")),
        (day("2024-02-01"), day("2024-04-30"), day("2024-02-01")),
        (day("2024-05-01"), day("2024-05-01"), day("2024-05-01")),
    ]


def test_finds_nearest_holidays_years_outside_span(spark):
    def get_nearest_holidays(**year_bounds):
        leap_day_rule = HolidayRule("Leap Day", "fixed", 2, 29, **year_bounds)
        sparse_calendar = BusinessCalendar(
            spark, Span(day("2021-06-01"), day("2022-06-01")), [leap_day_rule]
        )
        new_year_df = make_df(spark, "dt date", [(day("2022-01-01"),)])
        return collect_sorted_rows(
            sparse_calendar.with_nearest_holidays(new_year_df, "dt").drop("dt")
        )

    assert get_nearest_holidays() == [("Leap Day", 672, "Leap Day", 789)]
    assert get_nearest_holidays(last_year=2020) == [("Leap Day", 672, None, None)]
