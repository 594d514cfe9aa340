"""Visits and visitors by fiscal period: subtotals, growth and retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from dayloom.functions import fiscal
from dayloom.functions.dates import boundaries_between, month_number
from dayloom.functions.money import total
from dayloom.operators.business_days import PERIOD_SPAN, count_business_days_per_period
from dayloom.operators.joins import join_days, lookup_join
from dayloom.plans.facts import (
    aggregate_visits,
    read_visits_with_date,
    read_deduplicated_visits,
)
from dayloom.policy import CALENDAR_SPAN, Span
from dayloom.sources import read_table

_TIME_LEVELS = ["month", "quarter", "year", "total"]
_FISCAL_COLUMNS = ["fiscal_year", "fiscal_quarter", "fiscal_month"]


def fiscal_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up visits, exact distinct visitors and fees at four time levels, by district and overall.

    A distinct count over eight grouping sets would shuffle every visit eight times. Instead, each
    of a person's active months is compared with their previous one to find the levels at which it
    is their first in the period. This makes visitor counts additive, like the other measures.
    """
    visits = read_deduplicated_visits(spark, data_dir, "office_id", "person_id", "fee")
    districts = read_table(spark, data_dir, "offices").select("office_id", "district")
    month_index = (fiscal.fiscal_year("dt") * 12 + fiscal.fiscal_month("dt") - 1).alias(
        "month"
    )
    person_months = aggregate_visits(
        lookup_join(visits, districts, ["office_id"]),
        "person_id",
        "district",
        month_index,
    )
    # A person's window partition has one row per district and month, regardless of visit count.
    previous_months = {
        "last_in_district": F.lag("month").over(_month_window("person_id", "district")),
        "last_anywhere": F.lag("month").over(_month_window("person_id")),
    }
    new_period_levels = {
        "new_in_district": _count_new_period_levels("last_in_district"),
        "new_overall": _count_new_period_levels("last_anywhere"),
    }
    monthly_totals = (
        person_months.repartition("person_id")
        .withColumns(previous_months)
        .withColumns(new_period_levels)
        .groupBy("district", "month", *new_period_levels)
        .agg(
            F.count("person_id").alias("persons"),
            F.sum("visit_count").alias("visit_count"),
            F.sum("total_fee").alias("total_fee"),
        )
        .selectExpr(
            "*",
            "int(month div 12) AS fiscal_year",
            "tinyint(month % 12 div 3 + 1) AS fiscal_quarter",
            "tinyint(month % 12 + 1) AS fiscal_month",
        )
    )

    period_keys = [_FISCAL_COLUMNS[:depth] for depth in range(len(_TIME_LEVELS))]
    grouping_sets = period_keys + [["district", *keys] for keys in period_keys]
    level_sql = " + ".join(f"int(grouping({name}))" for name in _FISCAL_COLUMNS)
    subtotals = monthly_totals.groupingSets(
        grouping_sets, "district", *_FISCAL_COLUMNS
    ).agg(
        F.expr("grouping(district) = 1 AS all_districts"),
        F.expr(level_sql).alias("level"),
        F.sum("visit_count").alias("visit_count"),
        total("total_fee").alias("total_fee"),
        *(_count_visitors_by_level(name).alias(name) for name in new_period_levels),
    )
    return subtotals.select(
        "all_districts",
        "district",
        F.get(F.lit(_TIME_LEVELS), "level").alias("time_level"),
        *_FISCAL_COLUMNS,
        "visit_count",
        F.expr(
            "if(all_districts, new_overall, new_in_district)[level] AS visitor_count"
        ),
        "total_fee",
    )


def _month_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("month")


def _count_new_period_levels(prev_month_col: str) -> Column:
    """Count the time levels, finest first, where `month` is in a later period than `prev_month_col`."""
    return F.expr(f"""
        CASE
            WHEN {prev_month_col} IS NULL THEN 4
            WHEN {prev_month_col} div 12 < month div 12 THEN 3
            WHEN {prev_month_col} div 3 < month div 3 THEN 2
            WHEN {prev_month_col} < month THEN 1
            ELSE 0
        END""")


def _count_visitors_by_level(new_levels_col: str) -> Column:
    sums = [
        f"sum(if({new_levels_col} > {level}, persons, 0))"
        for level in range(len(_TIME_LEVELS))
    ]
    return F.expr(f"array({', '.join(sums)})")


def fiscal_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year visit growth by office and fiscal month.

    `adjusted_ratio` compares visits per business day, so that an extra weekend or an early Easter
    does not look like a change in demand.
    """
    visits = read_deduplicated_visits(spark, data_dir, "office_id")
    monthly_visits = aggregate_visits(
        visits, "office_id", F.trunc("dt", "month").alias("month")
    )
    prior_year_window = (
        Window.partitionBy("office_id")
        .orderBy(month_number("month"))
        .rangeBetween(-12, -12)
    )
    monthly_visits = monthly_visits.withColumn(
        "prior_visits", F.zeroifnull(F.sum("visit_count").over(prior_year_window))
    )

    business_days = count_business_days_per_period(spark, F.trunc("dt", "month"))
    prior_business_days = business_days.withColumnRenamed(
        "business_days", "prior_business_days"
    )
    growth = F.try_divide("visit_count", "prior_visits")
    return (
        join_days(monthly_visits, "month", business_days, PERIOD_SPAN)
        .transform(
            join_days, F.add_months("month", -12), prior_business_days, PERIOD_SPAN
        )
        .select(
            "office_id",
            fiscal.fiscal_year("month").alias("fiscal_year"),
            fiscal.fiscal_month("month").alias("fiscal_month"),
            "visit_count",
            "prior_visits",
            "business_days",
            "prior_business_days",
            growth.alias("growth_ratio"),
            (growth * F.expr("prior_business_days / business_days")).alias(
                "adjusted_ratio"
            ),
        )
    )


def fiscal_cohort_retention(
    spark: SparkSession, data_dir: str, span: Span = CALENDAR_SPAN
) -> DataFrame:
    """Compute quarterly retention for visitor cohorts defined by fiscal quarter of first visit.

    Each person's visits are aggregated into a set of active quarters, which `span` keeps small.
    """
    activity = (
        read_visits_with_date(spark, data_dir, "person_id")
        .filter(F.isnotnull("person_id") & span.holds("dt"))
        .groupBy("person_id")
        .agg(F.collect_set(fiscal.fiscal_quarter_start("dt")).alias("quarters"))
        .selectExpr("array_min(quarters) AS cohort", "explode(quarters) AS quarter")
        .groupBy("cohort", "quarter")
        .agg(F.count("*").alias("active_persons"))
    )
    # Every member is active in the cohort's first quarter, so the maximum equals the cohort size.
    cohort_size = F.max("active_persons").over(Window.partitionBy("cohort"))
    return activity.select(
        fiscal.fiscal_quarter_label("cohort").alias("cohort_label"),
        boundaries_between("quarter", "cohort", "quarter").alias("quarters_later"),
        "active_persons",
        cohort_size.alias("cohort_size"),
        (F.col("active_persons") / cohort_size).alias("retention"),
    )
