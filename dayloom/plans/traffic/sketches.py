"""Approximate distinct visitor counts over any date range, using daily HyperLogLog sketches.

Distinct counts are not additive, but sketches are mergeable, so visits are scanned only once.
Duplicates do not affect a sketch, so no deduplication shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.functions.dates import week_start
from dayloom.functions.fiscal import fiscal_quarter_start, fiscal_year_start
from dayloom.functions.periods import period_start
from dayloom.operators.spine import build_date_spine
from dayloom.plans.facts import read_visits_with_date
from dayloom.policy import REPORTING_SPAN, Span
from dayloom.sources import StoredTable, job_folder

# 2**14 registers give a 0.8% standard error in about 8 kB (much smaller at low cardinality).
_PRECISION = 14
_TRAILING_DAYS = 28


def visitor_sketches_table(spark: SparkSession, warehouse: str) -> StoredTable:
    """Return the table that stores one `visitors` sketch per `office_id` and `dt`."""
    return StoredTable(spark, f"{warehouse}/visitor_sketches")


def build_daily_sketches(visits: DataFrame, *keys: str) -> DataFrame:
    """Aggregate `person_id` into an HLL sketch column `visitors`, grouped by `keys` and `dt`."""
    valid_visits = visits.dropna(subset=["person_id", "dt"])
    return valid_visits.groupBy(*keys, "dt").agg(
        F.hll_sketch_agg("person_id", _PRECISION).alias("visitors")
    )


def approx_visitors_by_period(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write daily sketches per office, then estimate distinct visitors at four period grains."""
    table = visitor_sketches_table(spark, warehouse or job_folder(spark, "sketches"))
    visits = read_visits_with_date(spark, data_dir, "office_id", "person_id")
    table.replace(build_daily_sketches(visits, "office_id"))
    return estimate_visitors_by_period(table.read())


def estimate_visitors_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct visitors per office by week, pay period, fiscal quarter and fiscal year."""
    start_by_grain = {
        "week": week_start("dt"),
        "pay_period": period_start("dt"),
        "fiscal_quarter": fiscal_quarter_start("dt"),
        "fiscal_year": fiscal_year_start("dt"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in start_by_grain.items()
    ]
    return (
        sketches.select("office_id", "visitors", F.inline(F.array(*periods)))
        .groupBy("office_id", "grain", "period_start")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("approx_visitors")
        )
    )


def approx_rolling_visitors(
    spark: SparkSession, data_dir: str, span: Span = REPORTING_SPAN
) -> DataFrame:
    """Estimate rolling 28-day and fiscal year-to-date distinct visitors per day, across offices.

    The window is partitioned by fiscal year. Each partition also includes the last 27 days of the
    previous year as lookback.
    """
    scan_span = Span(span.widened(366).first, span.last)
    sketches = build_daily_sketches(
        read_visits_with_date(spark, data_dir, "person_id").filter(
            scan_span.holds("dt")
        )
    )
    current_year_start = fiscal_year_start("dt")
    window_year_starts = F.array_distinct(
        F.array(
            current_year_start, fiscal_year_start(F.date_add("dt", _TRAILING_DAYS - 1))
        )
    )
    daily_sketches = (
        build_date_spine(spark, scan_span)
        .join(sketches, "dt", "left")
        .withColumn("year_start", F.explode(window_year_starts))
        .repartition("year_start")
    )
    year_window = Window.partitionBy("year_start").orderBy("dt")
    is_current_year = current_year_start == F.col("year_start")
    rolling_sketch = F.hll_union_agg("visitors").over(
        year_window.rowsBetween(1 - _TRAILING_DAYS, 0)
    )
    ytd_sketch = F.hll_union_agg(F.when(is_current_year, F.col("visitors"))).over(
        year_window
    )
    estimates = {
        "visitors_28d": F.zeroifnull(F.hll_sketch_estimate(rolling_sketch)),
        "visitors_fiscal_to_date": F.zeroifnull(F.hll_sketch_estimate(ytd_sketch)),
    }
    return (
        daily_sketches.withColumns(estimates)
        .filter(is_current_year & span.holds("dt"))
        .select("dt", *estimates)
    )
