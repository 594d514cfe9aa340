"""Tests for the query plan properties that let jobs scale to large or skewed tables."""

import pytest
from pyspark.sql import functions as F

from dayloom import Span
from dayloom.jobs import JOBS
from dayloom.operators.joins import join_days, lookup_join
from dayloom.operators.spine import build_date_spine
from dayloom.plans.facts import current_entries
from tests.support import day, get_executed_plan, collect_sorted_rows, settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
ROW_LOCAL_JOBS = [
    "date_parts",
    "date_labels",
    "week_numbers",
    "period_bounds",
    "fiscal_calendar",
    "week_ranges",
    "pay_periods",
    "date_arithmetic",
    "conditional_update",
    "permit_fee_proration",
]
LOOKUP_JOBS = [
    "holiday_tagging",
    "holiday_proximity",
    "local_date_keys",
    "business_days_between",
    "business_day_offset",
    "business_day_roll",
    "business_hours_elapsed",
    "leave_by_pay_period",
]


@pytest.mark.parametrize("name", ROW_LOCAL_JOBS)
def test_row_local_jobs_scan_once_without_exchange(spark, sample_data, name):
    plan = get_executed_plan(JOBS[name](spark, sample_data))
    assert "Exchange" not in plan
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize("name", LOOKUP_JOBS)
def test_calendar_lookups_do_not_shuffle(spark, sample_data, name):
    assert " Exchange " not in get_executed_plan(JOBS[name](spark, sample_data))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(JOBS["approx_wait_percentiles"](spark, sample_data))
    assert "GreaterThanOrEqual(wait_seconds,0)" in plan
    assert (
        "<visit_id:bigint,office_id:bigint,arrived_at:timestamp_ntz,wait_seconds:int>"
        in plan
    )


def test_read_current_entries_does_not_sort(spark, sample_data):
    assert "Sort" not in get_executed_plan(current_entries(spark, sample_data))


def test_duplicate_keys_use_window_group_limit_before_shuffle(spark, sample_data):
    plan = get_executed_plan(JOBS["constraint_report"](spark, sample_data))
    assert "row_number(), 2, Partial" in plan


def test_large_date_spine_is_not_broadcast(spark):
    span = Span(day("1000-01-01"), day("2999-12-31"))
    facts_df = build_date_spine(spark, span).toDF("on")
    assert "Broadcast" not in get_executed_plan(
        join_days(facts_df, "on", build_date_spine(spark, span), span)
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_skewed_join_key_is_spread_across_partitions(spark, hot_key):
    facts_df = spark.range(64_000, numPartitions=64).select(
        F.when(F.expr("id % 2 = 0"), F.lit(hot_key))
        .otherwise(F.expr("id % 5000"))
        .alias("key")
    )
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS value")
    with settings(spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(facts_df, lookup_df, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        partition_stats = (
            joined_df.groupBy("task")
            .agg(F.count("*"), F.expr("every(value <=> -key)"))
            .collect()
        )
    assert sum(row_count for _, row_count, _ in partition_stats) == 64_000
    assert all(matched for _, _, matched in partition_stats)
    assert max(row_count for _, row_count, _ in partition_stats) < 2 * 64_000 / 8


@pytest.mark.parametrize(("how", "null_safe"), [("left", False), ("inner", True)])
def test_salted_join_matches_broadcast_join(spark, how, null_safe):
    facts_df = spark.range(600).selectExpr(
        "id", "nullif(if(id % 3 = 0, 1, id % 40), 2) AS key"
    )
    lookup_df = spark.range(60).selectExpr("nullif(id % 30, 2) AS key", "id AS value")
    broadcast_rows = collect_sorted_rows(
        lookup_join(facts_df, lookup_df, ["key"], how, null_safe=null_safe)
    )
    with settings(spark, NO_BROADCAST):
        assert (
            collect_sorted_rows(
                lookup_join(facts_df, lookup_df, ["key"], how, null_safe=null_safe)
            )
            == broadcast_rows
        )


def test_lookup_with_overestimated_size_is_broadcast(spark):
    facts_df = spark.range(2_000_000).selectExpr("id % 5 AS key")
    plan = get_executed_plan(
        lookup_join(facts_df, facts_df.groupBy("key").count(), ["key"])
    )
    assert "BroadcastHashJoin" in plan and " Exchange " not in plan
