"""Streaming aggregation of hours by employee and pay period, handling revised and voided entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dayloom.functions.money import HOURS_TYPE, total
from dayloom.functions.periods import period_start
from dayloom.operators.journal import id_range_partition
from dayloom.sources import StoredTable
from dayloom.streaming.delivery import create_checkpointed_writer, replay
from dayloom.streaming.totals import RunningTotals

_PERIOD_KEY = ["employee_id", "pay_period_start"]


def stream_pay_period_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all timesheet revisions as a stream, and return hours by employee and pay period."""
    folder = replay(spark, data_dir, "timesheets", "submitted_at", period_hours_writer)
    return period_hours_table(spark, folder).read().drop("year")


def period_hours_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of entry counts and hours by employee and pay period.

    The table is partitioned by the `year` in which the pay period starts.
    """
    return StoredTable(spark, f"{folder}/period_hours", partition_by="year")


def period_hours_writer(revisions: DataFrame, folder: str) -> DataStreamWriter:
    """Create a writer that maintains pay period totals using each entry's highest revision."""
    table = period_hours_table(revisions.sparkSession, folder)
    journal_args = id_range_partition("entry_id"), "entry_id", "revision"
    totals = RunningTotals(
        table, _aggregate_by_pay_period, _PERIOD_KEY, "entry_count", *journal_args
    )
    records = revisions.drop("pay_code", "submitted_at")
    return create_checkpointed_writer(records, folder).foreachBatch(totals.apply_batch)


def _aggregate_by_pay_period(entries: DataFrame) -> DataFrame:
    return (
        entries.filter("NOT is_void AND work_date IS NOT NULL")
        .withColumn("pay_period_start", period_start("work_date"))
        .groupBy(F.year("pay_period_start").alias("year"), *_PERIOD_KEY)
        .agg(
            F.count("*").alias("entry_count"),
            total("hours_worked", HOURS_TYPE).alias("total_hours"),
        )
    )
