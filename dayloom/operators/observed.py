"""Calendar positions computed from the dates observed in each group.

For complete years with no gaps, the results match `attributes`. They are equivalent to a window
over each group's rows, but that window would send all rows of a skewed group to one task. Instead,
the data is aggregated to one row per group and month, which is joined back to the fact rows.

Null group keys form their own group. A null date produces null results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayloom.functions.dates import week_of_month
from dayloom.operators.joins import lookup_join

_SAME_WEEKDAY_MASK = sum(1 << day for day in range(0, 32, 7))


def weekday_occurrences(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and distinct date, with `day_of_week` and the occurrence columns."""
    return (
        _build_day_bitmaps(df, column, by)
        .selectExpr("*", "explode(sequence(1, 31)) AS _number")
        .filter("getbit(_days, _number) = 1")
        .selectExpr(
            "* EXCEPT (_month, _number)", f"date_add(_month, _number - 1) AS `{column}`"
        )
        .withColumns(
            {
                "day_of_week": F.dayofweek(column).cast("tinyint"),
                **_build_occurrence_exprs(column),
            }
        )
        .drop("_days")
    )


def with_weekday_occurrence(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add `occurrence` and `occurrence_from_end`, ranking observed dates per month and weekday.

    If only the second and the fourth Monday are present, they are occurrences 1 and 2.
    """
    with_month = df.withColumn("_month", F.trunc(column, "month"))
    joined = lookup_join(
        with_month, _build_day_bitmaps(df, column, by), [*by, "_month"], null_safe=True
    )
    return joined.withColumns(_build_occurrence_exprs(column)).drop("_month", "_days")


def _build_day_bitmaps(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Build a `_days` bitmap per group and `_month`, with bit n set if day n is present."""
    by_month = df.groupBy(*by, F.trunc(column, "month").alias("_month"))
    return by_month.agg(F.expr(f"bit_or(1L << day(`{column}`)) AS _days"))


def _build_occurrence_exprs(column: str) -> dict[str, Column]:
    day = f"day(`{column}`)"
    same_weekday_bits = f"(_days & ({_SAME_WEEKDAY_MASK}L << ({day} % 7)))"
    return {
        "occurrence": F.expr(
            f"tinyint(bit_count({same_weekday_bits} & ((2L << {day}) - 1)))"
        ),
        "occurrence_from_end": F.expr(
            f"tinyint(bit_count({same_weekday_bits} >> {day}))"
        ),
    }


def with_observed_week(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Add `observed_week`: the rank of the row's week among the weeks present in its month.

    Weeks run Sunday to Saturday. A week that spans two months is ranked separately in each.
    """
    keys = [*by, "_month"]
    with_week = df.withColumns(
        {"_month": F.trunc(column, "month"), "_week": week_of_month(column)}
    )
    # A month has at most six weeks, so the observed weeks fit in a bitmap.
    week_bitmaps = with_week.groupBy(*keys).agg(F.expr("bit_or(1 << _week) AS _weeks"))
    rank = F.expr("tinyint(bit_count(_weeks & ((2 << _week) - 1)))")
    return (
        lookup_join(with_week, week_bitmaps, keys, null_safe=True)
        .withColumn("observed_week", rank)
        .drop("_month", "_week", "_weeks")
    )


def with_observed_bounds(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add `first_in_quarter`, `last_in_month`, `last_in_quarter` and `last_in_year`.

    Each is the group's earliest or latest date in the calendar period containing the row's date.
    """
    keys = [*by, "_month"]
    day = F.to_date(column)
    with_month = df.withColumn("_month", F.trunc(day, "month"))
    months = with_month.groupBy(*keys).agg(
        F.min(day).alias("_first"), F.max(day).alias("_last")
    )
    months = months.withColumn("_year", F.year("_month")).repartition(*by, "_year")
    year_window = Window.partitionBy(*by, "_year")
    quarter_window = Window.partitionBy(*by, "_year", F.quarter("_month"))
    bounds = months.select(
        *keys,
        F.min("_first").over(quarter_window).alias("first_in_quarter"),
        F.col("_last").alias("last_in_month"),
        F.max("_last").over(quarter_window).alias("last_in_quarter"),
        F.max("_last").over(year_window).alias("last_in_year"),
    )
    return lookup_join(with_month, bounds, keys, null_safe=True).drop("_month")
