"""The SQL view and table-valued functions match the DataFrame operators."""

import pytest
from pyspark.sql import functions as F

from dayloom import easter_holidays, read_table, register_sql, with_pay_period
from tests.support import assert_same_table, day, get_executed_plan, collect_sorted_rows


@pytest.fixture(scope="module", autouse=True)
def registered(spark):
    register_sql(spark)


def test_date_dimension_view_matches_default_pay_period(spark):
    canada_day_df = spark.sql("""
        SELECT holiday_name, pay_period_start, period_start
        FROM date_dimension, LATERAL pay_period(dt)
        WHERE date_key = 20050701
    """)
    assert collect_sorted_rows(canada_day_df) == [
        ("Canada Day", day("2005-06-12"), day("2005-06-12"))
    ]


def test_lateral_easter_holidays_matches_operator_without_join(spark):
    result = spark.sql(
        "SELECT * FROM range(-1, 2500), LATERAL easter_holidays(int(id))"
    )
    assert_same_table(result, easter_holidays(spark.range(-1, 2500), "id").toArrow())
    assert "Join" not in get_executed_plan(result)


@pytest.mark.parametrize("before_anchor", ["floor", "truncate"])
def test_lateral_pay_period_matches_operator_without_join(
    spark, awkward_data, before_anchor
):
    employees_df = read_table(spark, awkward_data, "employees")
    result = spark.sql(
        "SELECT * FROM {rows}, LATERAL pay_period(hired_on, period_length, period_anchor, {floor})",
        rows=employees_df,
        floor=before_anchor == "floor",
    )
    period_cols = F.col("period_length"), F.col("period_anchor")
    expected = with_pay_period(
        employees_df, "hired_on", *period_cols, before_anchor, "period"
    )
    assert_same_table(result, expected.drop("period_label").toArrow())
    assert "Join" not in get_executed_plan(result)
