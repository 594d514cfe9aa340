"""Order revenue, office fees and prepaid permit fees by fiscal period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.functions import fiscal
from dayloom.functions.dates import days_inclusive
from dayloom.functions.money import MONEY_TYPE, prorate, total
from dayloom.functions.periods import period_start
from dayloom.operators.intervals import split_by_fiscal_quarter
from dayloom.plans.facts import aggregate_visits, read_deduplicated_visits
from dayloom.policy import CALENDAR_SPAN, FISCAL_START_MONTH, Span
from dayloom.sources import read_table


def fiscal_quarter_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count and revenue by fiscal quarter, grouping null dates under a null label.

    Prices are rounded to cents before summing, so the total does not depend on row order. Null, NaN
    and infinite prices count as 0.
    """
    price = F.expr("if(abs(o_totalprice) < double('Infinity'), o_totalprice, NULL)")
    quarterly_totals = (
        read_table(spark, data_dir, "orders")
        .groupBy(fiscal.fiscal_quarter_start("o_orderdate").alias("quarter_start"))
        .agg(
            F.count("*").alias("order_count"),
            total(price.cast("decimal(28,2)"), "decimal(28,2)").alias("revenue"),
        )
    )
    label = fiscal.fiscal_quarter_label("quarter_start").alias("fiscal_quarter_label")
    return quarterly_totals.select(label, "order_count", "revenue")


def custom_fiscal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each office's visits and fees by quarter of its own fiscal year.

    Falls back to the standard fiscal year if the office is unknown or has no valid start month.
    Visits are pre-aggregated by month, so only the monthly totals are joined to offices.
    """
    visits = read_deduplicated_visits(spark, data_dir, "office_id", "fee")
    monthly_totals = aggregate_visits(
        visits, "office_id", F.trunc("dt", "month").alias("month")
    )
    offices = read_table(spark, data_dir, "offices").filter(
        "fiscal_start_month BETWEEN 1 AND 12"
    )
    start_month = F.coalesce("fiscal_start_month", F.lit(FISCAL_START_MONTH))
    return (
        monthly_totals.join(offices, "office_id", "left")
        .groupBy(
            "office_id",
            fiscal.fiscal_year("month", start_month).alias("fiscal_year"),
            fiscal.fiscal_quarter("month", start_month).alias("fiscal_quarter"),
            fiscal.fiscal_quarter_start("month", start_month).alias(
                "fiscal_quarter_start"
            ),
        )
        .agg(
            F.sum("visit_count").alias("visit_count"),
            total("total_fee").alias("total_fee"),
        )
    )


def fiscal_to_date_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily fees per office, with running totals by pay period, month, quarter and year."""
    visits = read_deduplicated_visits(spark, data_dir, "office_id", "fee")
    daily_fees = visits.groupBy("office_id", "dt").agg(total("fee").alias("day_fee"))
    period_starts = {
        "pay_period_to_date": period_start("dt"),
        "month_to_date": F.trunc("dt", "month"),
        "quarter_to_date": fiscal.fiscal_quarter_start("dt"),
        "fiscal_year_to_date": fiscal.fiscal_year_start("dt"),
    }
    running_totals = {
        name: F.sum("day_fee")
        .over(Window.partitionBy("office_id", start).orderBy("dt"))
        .cast(MONEY_TYPE)
        for name, start in period_starts.items()
    }
    # There is only one row per office and day here, and all four windows reuse a shuffle by office.
    return daily_fees.repartition("office_id").withColumns(running_totals)


def permit_fee_proration(
    spark: SparkSession, data_dir: str, span: Span = CALENDAR_SPAN
) -> DataFrame:
    """Prorate each prepaid fee by day count across the fiscal quarters of its term.

    Rounding is applied to the cumulative earned amount and each quarter gets the difference, so a
    permit's quarterly amounts sum exactly to its fee.
    """
    terms = (
        read_table(spark, data_dir, "permits")
        .filter(F.isnotnull("fee") & span.holds("valid_from") & span.holds("valid_to"))
        .selectExpr("*", "valid_from AS first_date", "valid_to AS last_date")
    )
    fee = F.col("fee")
    term_days = days_inclusive("valid_from", "valid_to")
    earned_before = prorate(fee, F.datediff("first_date", "valid_from"), term_days)
    earned_through = prorate(fee, days_inclusive("valid_from", "last_date"), term_days)
    return split_by_fiscal_quarter(terms).select(
        "permit_id",
        fiscal.fiscal_year("quarter_start").alias("fiscal_year"),
        fiscal.fiscal_quarter("quarter_start").alias("fiscal_quarter"),
        days_inclusive("first_date", "last_date").alias("day_count"),
        (earned_through - earned_before).cast("decimal(10,2)").alias("earned_fee"),
        (fee - earned_through).cast("decimal(10,2)").alias("deferred_fee"),
    )
