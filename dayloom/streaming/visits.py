"""Streaming jobs for visits: date dimension enrichment and weekly totals by office."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dayloom.functions.dates import week_start
from dayloom.functions.money import total
from dayloom.operators.holidays import with_holidays
from dayloom.operators.joins import join_days
from dayloom.operators.journal import month_partition
from dayloom.plans.calendars.coverage import get_or_create_date_dimension
from dayloom.policy import SUPPORTED_SPAN
from dayloom.sources import StoredTable
from dayloom.streaming.delivery import create_checkpointed_writer, replay
from dayloom.streaming.totals import RunningTotals

_DIMENSION_COLUMNS = [
    "date_key",
    "is_weekend",
    "holiday_name",
    "fiscal_quarter_label",
    "week_start",
    "pay_period_start",
]
_WEEK_KEY = ["office_id", "week_start"]


def stream_calendar_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all visits as a stream, add calendar columns, and return the stored output."""
    folder = replay(spark, data_dir, "visits", "loaded_at", enriched_visits_writer)
    enriched_df = read_enriched_visits(spark, folder)
    return enriched_df.select("visit_id", "in_calendar", *_DIMENSION_COLUMNS)


def enriched_visits_writer(visits: DataFrame, folder: str) -> DataStreamWriter:
    """Build a writer that joins visits to the stored date dimension and appends the result.

    Visits with no matching date are kept, with `in_calendar` set to false. The stream is stateless
    and has no watermark, so late rows are never dropped.
    """
    date_dim_df = (
        get_or_create_date_dimension(visits.sparkSession, folder)
        .read()
        .select("dt", *_DIMENSION_COLUMNS)
    )
    enriched_df = join_days(
        visits, "arrived_at", date_dim_df, SUPPORTED_SPAN
    ).withColumn("in_calendar", F.isnotnull("date_key"))
    return (
        create_checkpointed_writer(enriched_df, folder)
        .format("parquet")
        .option("path", _enriched_path(folder))
    )


def read_enriched_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows from all micro-batches committed by `enriched_visits_writer`."""
    return spark.read.parquet(_enriched_path(folder))


def _enriched_path(folder: str) -> str:
    return f"{folder}/enriched_visits"


def stream_weekly_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all visits as a stream and return the stored totals by office and week."""
    folder = replay(spark, data_dir, "visits", "loaded_at", weekly_visits_writer)
    return weekly_visits_table(spark, folder).read().drop("year")


def weekly_visits_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of weekly (Sun-Sat) office totals, partitioned by the Sunday's `year`."""
    return StoredTable(spark, f"{folder}/weekly_visits", partition_by="year")


def weekly_visits_writer(visits: DataFrame, folder: str) -> DataStreamWriter:
    """Build a writer that adds each visit exactly once to the totals for its event-time week.

    There is no watermark: a single future-dated visit would cause all others to be dropped as late.
    """
    table = weekly_visits_table(visits.sparkSession, folder)
    totals = RunningTotals(
        table,
        _aggregate_by_week,
        _WEEK_KEY,
        "visit_count",
        month_partition("dt"),
        "visit_id",
    )
    dated_visits_df = visits.filter("arrived_at IS NOT NULL").selectExpr(
        "visit_id",
        "office_id",
        "fee",
        "date(arrived_at) AS dt",
        "date(loaded_at) AS loaded_on",
    )
    return create_checkpointed_writer(dated_visits_df, folder).foreachBatch(
        totals.apply_batch
    )


def _aggregate_by_week(visits: DataFrame) -> DataFrame:
    return (
        with_holidays(visits, "dt")
        .withColumn("week_start", week_start("dt"))
        .groupBy(F.year("week_start").alias("year"), *_WEEK_KEY)
        .agg(
            F.count("*").alias("visit_count"),
            F.count_if("is_holiday").alias("holiday_visits"),
            F.expr("count_if(loaded_on > date_add(week_start, 6)) AS late_visits"),
            total("fee").alias("total_fee"),
        )
    )
