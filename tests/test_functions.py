"""Tests for the period, fiscal year, date key and money column expressions."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dayloom import with_pay_period
from dayloom.functions import dates, fiscal, periods
from dayloom.functions.money import prorate
from tests.support import day, make_df, collect_sorted_rows


def value(spark, expression):
    return spark.range(1).select(expression).first()[0]


@pytest.mark.parametrize(
    ("dt", "floor", "truncate"),
    [
        ("2005-01-23", "2005-01-23", "2005-01-23"),
        ("2005-01-22", "2004-12-26", "2004-12-26"),
        ("2004-12-26", "2004-12-26", "2004-12-26"),
        ("2004-12-25", "2004-11-28", "2004-12-26"),
        ("2004-11-28", "2004-11-28", "2004-11-28"),
        ("1995-01-01", "1994-12-11", "1995-01-08"),
    ],
)
def test_period_start_around_anchor_date(spark, dt, floor, truncate):
    start_exprs = [
        periods.period_start(F.lit(day(dt)), before_anchor=mode)
        for mode in ("floor", "truncate")
    ]
    assert value(spark, F.array(*start_exprs)) == [day(floor), day(truncate)]


def test_non_positive_period_length_column_returns_null(spark):
    df = make_df(
        spark,
        "dt date, days bigint",
        [(day("2024-01-05"), n) for n in (None, -7, 0, 1)],
    )
    result_df = with_pay_period(df, "dt", F.col("days"), prefix="cycle")
    assert collect_sorted_rows(result_df, "days", "cycle_end") == [
        (None, None),
        (-7, None),
        (0, None),
        (1, day("2024-01-05")),
    ]


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "build",
    [
        lambda: periods.period_start("dt", 0),
        lambda: periods.period_start("dt", before_anchor="round"),
        lambda: fiscal.fiscal_year("dt", 13),
        lambda: dates.boundaries_between("fortnight", "a", "b"),
    ],
)
def test_invalid_arguments_raise_before_reading_data(build):
    with pytest.raises(ValueError):
        build()


@pytest.mark.parametrize(
    ("start_month", "label", "year_start"),
    [
        (1, "FY1999-00 QTR1", "2000-01-01"),
        (2, "FY2000-01 QTR1", "2000-02-01"),
        (4, "FY1999-00 QTR4", "1999-04-01"),
        (12, "FY1999-00 QTR1", "1999-12-01"),
    ],
)
def test_leap_day_with_different_fiscal_start_months(
    spark, start_month, label, year_start
):
    dt = F.lit(day("2000-02-29"))
    assert value(spark, fiscal.fiscal_quarter_label(dt, start_month)) == label
    assert value(spark, fiscal.fiscal_year_start(dt, start_month)) == day(year_start)


def test_date_from_key_returns_null_for_invalid_keys(spark):
    keys = [
        20240229,
        20230229,
        19000229,
        20241301,
        20240100,
        0,
        -20240229,
        2**31 - 1,
        None,
    ]
    keys_df = make_df(spark, "key int", [(key,) for key in keys])
    parsed_df = keys_df.select(dates.date_from_key(F.col("key")))
    assert collect_sorted_rows(parsed_df) == [(None,)] * 8 + [(day("2024-02-29"),)]


@pytest.mark.parametrize("unit", ["day", "month", "quarter", "year"])
def test_boundaries_between_counts_new_year_for_each_unit(spark, unit):
    year_end = F.lit(day("2020-12-31"))
    new_year = F.lit(day("2021-01-01"))
    assert value(spark, dates.boundaries_between(unit, new_year, year_end)) == -1


@pytest.mark.parametrize(
    ("amount", "part", "whole", "share"),
    [("0.01", 1, 2, "0.01"), ("-0.01", 1, 2, "-0.01"), ("0.01", 4999, 9999, "0.00")],
)
def test_prorate_rounds_half_away_from_zero(spark, amount, part, whole, share):
    prorated_amount = prorate(F.lit(Decimal(amount)), F.lit(part), F.lit(whole))
    assert value(spark, prorated_amount) == Decimal(share)
