"""Planned dates for cases in dependency chains.

A case ends at `max(open date, predecessor's end) + target`, counted in business days.
A chain segment has the same form, `max(earliest_end, predecessor's end + days)`, so adjacent
segments can be merged without traversing the chain one case at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.operators.business_days import BusinessCalendar
from dayloom.operators.chains import aggregate_ancestors
from dayloom.sources import read_table


def case_chain_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each case's planned start, planned end and root case from its dependency chain.

    Cases in or downstream of a cycle are blocked. If a case has no open date, or opens or ends
    outside the calendar, the planned dates are null for it and all downstream cases.
    """
    calendar = BusinessCalendar(spark)
    cases = read_table(spark, data_dir, "service_cases").withColumn(
        "days", F.expr("bigint(greatest(target_days, 0))")
    )
    # A case without a target ends on its start date, which may be a non-business day with no
    # ordinal of its own. That date is always some case's open date, so `last_opened` tracks it.
    segment_sql = """
        struct(
            opened_number IS NOT NULL AS is_dated,
            to_date(opened_at) AS last_opened,
            opened_number + days AS earliest_end,
            days,
            days AS own_days
        ) AS value"""
    nodes = calendar.attach(
        cases, "opened_at", opened_number="days_through"
    ).selectExpr("case_id AS node_id", "after_case_id AS parent_id", segment_sql)
    is_schedulable_sql = "value.is_dated AND (value.days = 0 OR end_day IS NOT NULL)"
    return (
        aggregate_ancestors(nodes, _merge_chain_segments)
        .transform(calendar.with_numbered_day, F.expr("value.earliest_end"), "end_day")
        .transform(
            calendar.with_numbered_day,
            F.expr("value.earliest_end - value.own_days"),
            "start_day",
        )
        .selectExpr(
            "node_id AS case_id",
            "root_id IS NULL AS is_blocked",
            "root_id AS root_case_id",
            "depth",
            f"if({is_schedulable_sql}, greatest(start_day, value.last_opened), NULL) AS planned_start",
            f"if({is_schedulable_sql}, greatest(end_day, value.last_opened), NULL) AS planned_end",
        )
    )


def _merge_chain_segments(upper: Column, lower: Column) -> Column:
    return F.struct(
        (upper.is_dated & lower.is_dated).alias("is_dated"),
        F.greatest(upper.last_opened, lower.last_opened).alias("last_opened"),
        F.greatest(upper.earliest_end + lower.days, lower.earliest_end).alias(
            "earliest_end"
        ),
        (upper.days + lower.days).alias("days"),
        lower.own_days.alias("own_days"),
    )
