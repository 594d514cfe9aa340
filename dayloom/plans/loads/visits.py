"""Load the visit fact table, keyed to the date dimension, and its summary by fiscal month.

Both loads are incremental. Each run reads only new source files and looks up their visit IDs in the
matching stored partitions. No timestamp watermark is used, so each visit is processed exactly once,
even if it arrives late, early or more than once.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.dates import date_key
from dayloom.functions.fiscal import fiscal_month, fiscal_quarter, fiscal_year
from dayloom.operators.journal import Journal, month_partition
from dayloom.operators.revisions import get_new_rows
from dayloom.operators.upserts import add_to_totals
from dayloom.plans.facts import aggregate_visits
from dayloom.policy import CALENDAR_SPAN, Span
from dayloom.sources import StoredTable, job_folder, read_table
from dayloom.sources.deliveries import load_new_files

_SUMMARY_KEY = ["office_id", "fiscal_year", "fiscal_month"]
# The start of the last reported fiscal year.
_BOOKS_CLOSED_AT = datetime(2024, 4, 1)


def visit_facts_table(spark: SparkSession, warehouse: str) -> StoredTable:
    """Return the visit fact table (source columns and date keys), partitioned by `fiscal_year`."""
    return StoredTable(spark, f"{warehouse}/visit_facts", partition_by="fiscal_year")


def visit_quarantine_table(spark: SparkSession, warehouse: str) -> StoredTable:
    """Return the table of undated and out-of-calendar visits, partitioned by `loaded_year`.

    `status` holds the rejection reason.
    """
    return StoredTable(
        spark, f"{warehouse}/visit_quarantine", partition_by="loaded_year"
    )


def fiscal_summary_table(spark: SparkSession, warehouse: str) -> StoredTable:
    """Return the table of visits and fees by office and fiscal month, partitioned by `fiscal_year`.

    `visits_before` is the month's visit count as of the initial build.
    """
    return StoredTable(spark, f"{warehouse}/fiscal_summary", partition_by="fiscal_year")


def visit_fact_load(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load visits and return each with its status: 'loaded' or the rejection reason."""
    warehouse = warehouse or job_folder(spark, "visits")
    processed_files = StoredTable(spark, f"{warehouse}/visit_facts_files")
    load_new_files(
        data_dir, "visits", processed_files, partial(load_visits, warehouse=warehouse)
    )
    return (
        visit_facts_table(spark, warehouse)
        .read()
        .withColumn("status", F.lit("loaded"))
        .unionByName(
            visit_quarantine_table(spark, warehouse).read(), allowMissingColumns=True
        )
        .select(
            "visit_id",
            "status",
            "date_key",
            "fiscal_year",
            "fiscal_quarter",
            "office_id",
            "fee",
        )
    )


def load_visits(visits: DataFrame, warehouse: str, span: Span = CALENDAR_SPAN) -> None:
    """Deduplicate visits and append each new one to either the fact or the quarantine table.

    Rows are written directly from the deduplication shuffle, which distributes them evenly. This
    spreads a large fiscal year across all tasks and avoids a second shuffle.
    """
    spark = visits.sparkSession
    visit_date = F.to_date("arrived_at")
    fact_columns = {
        "date_key": date_key(visit_date),
        "fiscal_year": fiscal_year(visit_date),
        "fiscal_quarter": fiscal_quarter(visit_date),
    }
    status = (
        F.when(visit_date.isNull(), "no_date")
        .when(visit_date < span.first, "before_calendar")
        .when(visit_date > span.last, "after_calendar")
    )
    quarantine_columns = {"status": status, "loaded_year": F.year("loaded_at")}
    for table, condition, columns in (
        (visit_facts_table(spark, warehouse), status.isNull(), fact_columns),
        (
            visit_quarantine_table(spark, warehouse),
            status.isNotNull(),
            quarantine_columns,
        ),
    ):
        incoming = visits.filter(condition)
        if table.exists():
            existing = table.read(table.partitions_of(incoming.withColumns(columns)))
            table.append(
                get_new_rows(incoming, existing, "visit_id").withColumns(columns)
            )
        else:
            table.append(incoming.distinct().withColumns(columns))


def fiscal_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    first_built_at: datetime = _BOOKS_CLOSED_AT,
) -> DataFrame:
    """Refresh the fiscal month summary and flag months restated by late-arriving visits.

    If the summary does not exist, it is first built as of `first_built_at`.
    """
    table = fiscal_summary_table(spark, warehouse or job_folder(spark, "visits"))
    if not table.exists():
        refresh_summary(table, read_table(spark, data_dir, "visits"), first_built_at)
    processed_files = StoredTable(spark, f"{table.path}_files")
    load_new_files(data_dir, "visits", processed_files, partial(refresh_summary, table))
    refresh_state_sql = """
        CASE visits_before
            WHEN 0 THEN 'new'
            WHEN visit_count THEN 'unchanged'
            ELSE 'restated'
        END AS refresh_state"""
    measure_columns = "visits_before", "visit_count", "total_fee"
    return table.read().selectExpr(*_SUMMARY_KEY, *measure_columns, refresh_state_sql)


def refresh_summary(
    table: StoredTable, visits: DataFrame, loaded_before: datetime | None = None
) -> bool:
    """Add unprocessed visits to the monthly totals. Return False if there are none.

    Visits loaded at or after `loaded_before` are skipped and can be added by a later call.
    """
    if loaded_before is not None:
        visits = visits.filter(
            f"loaded_at < TIMESTAMP_NTZ '{loaded_before.isoformat()}'"
        )
    dated_visits = visits.filter("arrived_at IS NOT NULL").selectExpr(
        "visit_id", "office_id", "fee", "date(arrived_at) AS dt"
    )
    return Journal(
        table, partial(_add_visits_to_summary, table), month_partition("dt"), "visit_id"
    ).post(dated_visits)


def _add_visits_to_summary(table: StoredTable, visits: DataFrame, number: int) -> None:
    month_keys = fiscal_year("dt").alias("fiscal_year"), fiscal_month("dt").alias(
        "fiscal_month"
    )
    initial_count = F.expr("0L" if table.exists() else "visit_count")
    totals = aggregate_visits(visits, "office_id", *month_keys).withColumn(
        "visits_before", initial_count
    )
    add_to_totals(table, totals, _SUMMARY_KEY, "visit_count", number)
