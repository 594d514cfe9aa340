"""Tests for holiday rules, rule precedence and Easter date calculation."""

from datetime import datetime, timedelta

import pytest
from dateutil.easter import easter
from pyspark.errors import SparkRuntimeException

from dayloom import HolidayRule, Span, easter_holidays, holidays_in, with_holidays
from dayloom.operators.rule_sets import with_rule_set_holidays
from dayloom.policy import CALENDAR_SPAN
from tests.support import day, make_df, collect_sorted_rows

KNOWN_HOLIDAYS = {
    "2005-03-25": "Good Friday",
    "2005-03-27": "Easter Sunday",
    "2024-04-01": "Easter Monday",
    "2018-02-12": "BC Family Day",
    "2019-02-11": None,
    "2019-02-18": "BC Family Day",
    "2020-05-18": "Victoria Day",
    "2020-05-25": None,
    "2021-05-24": "Victoria Day",
    "2021-08-02": "British Columbia Day",
    "2021-09-06": "Labour Day",
    "2021-10-11": "Thanksgiving",
    "2017-06-30": "Canada Day(in lieu)",
    "2018-07-02": "Canada Day(in lieu)",
    "2017-11-10": "Remembrance Day(in lieu)",
    "2018-11-12": "Remembrance Day(in lieu)",
    "2020-12-28": "Boxing Day(in lieu)",
    "2021-12-24": "Christmas Day(in lieu)",
    "2021-12-25": "Christmas Day",
    "2021-12-27": "Boxing Day(in lieu)",
    "2021-12-31": "New Year's Day(in lieu)",
    "2022-12-26": "Boxing Day",
    "2022-12-27": "Christmas Day(in lieu)",
    "2023-01-02": "New Year's Day(in lieu)",
}


def names(spark, rules, start_date, end_date):
    holidays_df = holidays_in(spark, Span(day(start_date), day(end_date)), rules)
    return [
        (str(dt), name)
        for dt, name in collect_sorted_rows(holidays_df, "dt", "holiday_name")
    ]


def test_standard_holidays(spark):
    holidays = dict(
        collect_sorted_rows(holidays_in(spark, CALENDAR_SPAN), "dt", "holiday_name")
    )
    assert {
        date_str: holidays.get(day(date_str)) for date_str in KNOWN_HOLIDAYS
    } == KNOWN_HOLIDAYS


def test_easter_holidays_match_dateutil(spark):
    offsets = {"Good Friday": -2, "Easter Sunday": 0, "Easter Monday": 1}
    assert collect_sorted_rows(
        easter_holidays(spark.range(1583, 4100), "id")
    ) == sorted(
        (year, name, easter(year) + timedelta(days=offset))
        for year in range(1583, 4100)
        for name, offset in offsets.items()
    )


def test_easter_dates_are_null_for_invalid_years(spark):
    years_df = make_df(spark, "year bigint", [(None,), (0,), (2**40,)])
    assert collect_sorted_rows(easter_holidays(years_df, "year"), "dt") == [(None,)] * 9


def test_timestamps_match_by_date_and_null_is_not_holiday(spark):
    dates_df = make_df(spark, "id int, dt date", [(1, day("2020-07-01")), (2, None)])
    timestamps_df = dates_df.selectExpr(
        "id", "CAST(dt AS timestamp_ntz) + INTERVAL 23 HOURS AS at"
    )
    assert collect_sorted_rows(with_holidays(timestamps_df, "at")) == [
        (1, datetime(2020, 7, 1, 23), "Canada Day", True),
        (2, None, None, False),
    ]


def test_precedence_is_easter_then_in_lieu_then_other_rules(spark):
    # All of these fall on Easter Monday of 2023.
    rules = [
        HolidayRule("second Monday", "nth_weekday", 4, day_of_week=2, nth=2),
        HolidayRule("tenth", "fixed", 4, 10),
        HolidayRule("eighth", "fixed", 4, 8, sat_shift=2),
        HolidayRule("ninth", "fixed", 4, 9, sun_shift=1),
        HolidayRule("feast", "easter", easter_offset=1),
        HolidayRule("later feast", "easter", easter_offset=1),
    ]
    resolved_holidays = [
        names(spark, rules[:count], "2023-04-10", "2023-04-10") for count in (2, 4, 6)
    ]
    assert [name for ((_, name),) in resolved_holidays] == [
        "second Monday",
        "ninth(in lieu)",
        "feast",
    ]


def test_skips_years_where_rule_date_does_not_exist(spark):
    rules = [
        HolidayRule("leap", "fixed", 2, 29),
        HolidayRule("fifth from last", "nth_weekday", 2, day_of_week=5, nth=-5),
    ]
    assert names(spark, rules, "2021-01-01", "2025-12-31") == [
        ("2024-02-01", "fifth from last"),
        ("2024-02-29", "leap"),
    ]


def test_holiday_can_fall_outside_rule_effective_years(spark):
    rules = [
        HolidayRule("eve", "fixed", 12, 31, sat_shift=2, last_year=2022),
        HolidayRule("Tuesday", "weekday_from", 12, 29, day_of_week=3, last_year=2022),
        HolidayRule(
            "far", "easter", easter_offset=-400, first_year=2024, last_year=2024
        ),
    ]
    assert names(spark, rules, "2023-01-01", "2024-12-31") == [
        ("2023-01-02", "eve(in lieu)"),
        ("2023-01-03", "Tuesday"),
        (str(easter(2024) - timedelta(days=400)), "far"),
    ]


@pytest.mark.parametrize("kind", ["lunar", "nth_weekday"])
def test_rule_constructor_rejects_unknown_kind_or_missing_fields(kind):
    with pytest.raises(ValueError):
        HolidayRule("incomplete", kind, 8, 15)


def test_with_holidays_supports_full_year_range(spark):
    dates = ["0001-01-01", "1898-07-01", "2102-12-25", "2102-12-28", "9999-12-25"]
    dates_df = make_df(
        spark, "text string", [(date_str,) for date_str in dates]
    ).selectExpr("date(text) AS dt")
    assert collect_sorted_rows(
        with_holidays(dates_df, "dt").selectExpr("year(dt)", "holiday_name")
    ) == [
        (1, "New Year's Day"),
        (1898, "Canada Day"),
        (2102, None),
        (2102, "Christmas Day"),
        (9999, "Christmas Day"),
    ]


def test_holiday_lookup_outside_span_returns_null_or_raises(spark):
    dates_df = make_df(
        spark, "dt date, rule_set_id bigint", [(day("2102-12-25"), 1), (None, 1)]
    )
    result_df = with_holidays(dates_df, "dt", span=CALENDAR_SPAN)
    assert collect_sorted_rows(result_df, "dt", "is_holiday") == [
        (None, False),
        (day("2102-12-25"), None),
    ]
    with pytest.raises(SparkRuntimeException, match="2102-12-25 lies outside"):
        with_rule_set_holidays(
            dates_df, make_df(spark, "holiday_rules", []), "name"
        ).collect()
