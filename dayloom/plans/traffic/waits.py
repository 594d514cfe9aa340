"""Visitor wait time metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.dates import is_weekend
from dayloom.functions.fiscal import fiscal_year
from dayloom.operators.holidays import with_holidays
from dayloom.operators.ranking import top_n
from dayloom.plans.facts import read_visits_with_date, read_deduplicated_visits
from dayloom.policy import DEFAULT_START, DEFAULT_YEARS, Span

_PERCENTILES = {"p50_wait": 0.5, "p90_wait": 0.9, "p99_wait": 0.99}
# The relative rank error within each group is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def top_n_numbered(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_START,
    years: int = DEFAULT_YEARS,
) -> DataFrame:
    """Rank the N longest waits, where N is the number of days in `years` years from `start`."""
    visits = read_visits_with_date(spark, data_dir, "office_id", "wait_seconds")
    longest_waits = top_n(
        visits, Span.of_years(start, years).days, "wait_seconds", "visit_id"
    )
    return longest_waits.select("row_no", "visit_id", "office_id", "dt", "wait_seconds")


def approx_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate wait percentiles by office, fiscal year and day type (business, weekend, holiday).

    Each task aggregates its rows into a bounded-size sketch, avoiding a full sort of any group.
    """
    visits = read_deduplicated_visits(
        spark, data_dir, "office_id", "wait_seconds"
    ).filter("wait_seconds >= 0")
    day_type = F.when(F.col("is_holiday"), "holiday").when(is_weekend("dt"), "weekend")
    percentiles = F.percentile_approx(
        "wait_seconds", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        with_holidays(visits, "dt")
        .groupBy(
            "office_id",
            fiscal_year("dt").alias("fiscal_year"),
            day_type.otherwise("business").alias("day_type"),
        )
        .agg(F.count("*").alias("visit_count"), percentiles.alias("waits"))
        .withColumns(
            {name: F.get("waits", index) for index, name in enumerate(_PERCENTILES)}
        )
        .drop("waits")
    )
