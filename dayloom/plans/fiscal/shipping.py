"""Shipping lead times by fiscal quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.fiscal import fiscal_quarter_label, fiscal_quarter_start
from dayloom.operators.business_days import BusinessCalendar
from dayloom.policy import SUPPORTED_SPAN
from dayloom.sources import read_table


def shipping_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize business days from order to shipment, by the fiscal quarter of the order.

    Lines shipped before their order date are data errors: they are counted as `early_lines` and
    excluded from the mean and maximum. Lines without a matching order or a supported date are
    dropped. Lines are pre-aggregated by order and ship date so large orders cannot skew the join.
    """
    calendar = BusinessCalendar(spark, SUPPORTED_SPAN)
    shipments = (
        read_table(spark, data_dir, "lineitem")
        .selectExpr("l_orderkey AS o_orderkey", "to_date(l_shipdate) AS shipped_on")
        .groupBy("o_orderkey", "shipped_on")
        .agg(F.count("*").alias("lines"))
    )
    weighted_mean_sql = "try_divide(sum(if(is_early, 0, lines * business_days)), sum(if(is_early, 0, lines)))"
    quarterly_stats = (
        shipments.join(read_table(spark, data_dir, "orders"), "o_orderkey")
        .transform(calendar.with_days_between, "o_orderdate", "shipped_on")
        .filter("business_days IS NOT NULL")
        .withColumn("is_early", F.expr("calendar_days < 0"))
        .groupBy(fiscal_quarter_start("o_orderdate").alias("quarter_start"))
        .agg(
            F.sum("lines").alias("line_count"),
            F.expr("sum(if(is_early, lines, 0)) AS early_lines"),
            F.expr(weighted_mean_sql).alias("mean_business_days"),
            F.expr("max(if(is_early, NULL, business_days)) AS max_business_days"),
        )
    )
    label = fiscal_quarter_label("quarter_start").alias("fiscal_quarter_label")
    return quarterly_stats.select(label, "*").drop("quarter_start")
