"""Tests for weekday occurrences, week numbers and period bounds derived from observed dates."""

from dayloom import (
    build_calendar,
    with_observed_bounds,
    with_observed_week,
    with_weekday_occurrence,
)
from dayloom.sources import materialize
from tests.support import day, make_df, collect_sorted_rows


def observe(df, by=()):
    for operator in (with_weekday_occurrence, with_observed_week, with_observed_bounds):
        df = operator(df, "dt", by)
    return df


def test_observed_columns_match_calendar_starting_mid_month(spark):
    calendar_df = observe(
        materialize(build_calendar(spark, day("2019-08-15"), 2), "calendar")
    )
    observed_cols = ["occurrence", "observed_week", "first_in_quarter"]
    observed_cols += ["last_in_month", "last_in_quarter", "last_in_year"]
    calendar_cols = ["weekday_occurrence", "week_of_month", "quarter_start"]
    calendar_cols += ["month_end", "quarter_end", "year_end"]
    assert collect_sorted_rows(
        calendar_df, "dt", *observed_cols
    ) == collect_sorted_rows(calendar_df, "dt", *calendar_cols)


def test_handles_gaps_duplicates_and_nulls(spark):
    second_monday = day("2024-01-08")
    fourth_monday = day("2024-01-22")
    rows = [
        (None, second_monday),
        (None, second_monday),
        (None, fourth_monday),
        (None, None),
        (1, fourth_monday),
    ]
    result = observe(make_df(spark, "who int, dt date", rows), by=["who"])
    added_cols = [
        "occurrence",
        "occurrence_from_end",
        "observed_week",
        "first_in_quarter",
    ]
    assert collect_sorted_rows(result, "who", "dt", *added_cols) == [
        (None, None, None, None, None, None),
        (None, second_monday, 1, 2, 1, second_monday),
        (None, second_monday, 1, 2, 1, second_monday),
        (None, fourth_monday, 2, 1, 2, second_monday),
        (1, fourth_monday, 1, 1, 1, fourth_monday),
    ]
