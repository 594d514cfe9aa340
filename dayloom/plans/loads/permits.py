"""Clean permit dates and backfill calendar columns on the stored permits table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.dates import is_weekend
from dayloom.operators.updates import NewColumn, add_columns, update_from, update_where
from dayloom.plans.calendars.coverage import get_or_create_date_dimension
from dayloom.sources import StoredTable, job_folder, read_table

# Sentinel end date for permanent permits.
_OPEN_END_DATE = date(9999, 12, 31)

REPORTING_COLUMNS = (
    NewColumn("fiscal_quarter_label", "string", ""),
    NewColumn("pay_period_label", "string", ""),
    NewColumn("week_label", "string", ""),
    NewColumn("week_type", "string"),
    NewColumn("pay_period_end", "date"),
    NewColumn("pay_period_start", "date"),
    NewColumn("week_start", "date"),
    NewColumn("week_end", "date"),
)


def conditional_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply three date fixes to permits in sequence, recording the last one applied in `last_fix`.

    Swap reversed dates, replace the sentinel end date with null, and move weekend end dates to
    Monday. Each fix operates on the result of the previous one.
    """
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    fixes = [
        (
            valid_from > valid_to,
            {"valid_from": valid_to, "valid_to": valid_from, "last_fix": "swapped"},
        ),
        (valid_to == _OPEN_END_DATE, {"valid_to": None, "last_fix": "open_ended"}),
        (
            is_weekend(valid_to),
            {"valid_to": F.next_day(valid_to, "Monday"), "last_fix": "extended"},
        ),
    ]
    permits = read_table(spark, data_dir, "permits").select(
        "permit_id", valid_from, valid_to
    )
    permits = add_columns(permits, [NewColumn("last_fix", "string")])
    for condition, assignments in fixes:
        permits = update_where(permits, assignments, condition)
    return permits


def widen_and_backfill(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Backfill stored permits with the week, pay period and fiscal quarter of `valid_from`.

    The table is created from the source if it does not exist. Permits with no match in the date
    dimension keep the column defaults.
    """
    warehouse = warehouse or job_folder(spark, "permits")
    table = StoredTable(spark, f"{warehouse}/permits")
    if not table.exists():
        table.replace(read_table(spark, data_dir, "permits"))
    backfill_reporting_columns(
        table, "valid_from", get_or_create_date_dimension(spark, warehouse).read()
    )
    return table.read()


def backfill_reporting_columns(
    table: StoredTable, date_column: str, date_dimension: DataFrame
) -> None:
    """Add any missing `REPORTING_COLUMNS` to a table and backfill them from the date dimension.

    Both steps happen in a single idempotent rewrite, so readers never see a partial backfill.
    `date_dimension` must be unique on `dt`.
    """
    widened = add_columns(table.read(), REPORTING_COLUMNS)
    column_names = [column.name for column in REPORTING_COLUMNS]
    date_lookup = date_dimension.select(F.col("dt").alias(date_column), *column_names)
    table.replace(update_from(widened, date_lookup, [date_column], check_keys=False))
