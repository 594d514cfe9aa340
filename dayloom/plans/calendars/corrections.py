"""Manual corrections to individual days in the stored calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.dates import date_key
from dayloom.operators.columns import with_columns_once
from dayloom.operators.constraints import Constraints
from dayloom.operators.dimension import CALENDAR_WIDTHS
from dayloom.operators.joins import lookup_join
from dayloom.operators.revisions import get_latest_versions
from dayloom.operators.updates import update_from
from dayloom.plans.calendars.build import (
    calendar_shard,
    calendars_table,
    store_calendars,
)
from dayloom.sources import StoredTable, job_folder, materialize, read_table

DAY_KEY = ["calendar_id", "date_key"]
EDITABLE_COLUMNS = ["is_holiday", "holiday_name", "week_type"]
# When a day has multiple edits, the latest in this order takes precedence.
EDIT_ORDER = ["edited_at", "edit_id"]

EDIT_CONSTRAINTS = Constraints(
    key=DAY_KEY,
    not_null=["date_key", "is_holiday"],
    date_keys=["date_key"],
    widths={name: CALENDAR_WIDTHS[name] for name in ("holiday_name", "week_type")},
)


def rejected_edits_table(spark: SparkSession, warehouse: str) -> StoredTable:
    """Return the table of rejected edits, each with its `reason`."""
    return StoredTable(spark, f"{warehouse}/rejected_edits")


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming edits that would violate each dimension constraint if inserted as rows."""
    return EDIT_CONSTRAINTS.report(
        read_table(spark, data_dir, "calendar_edits"), "edit_id"
    )


def update_from_lookup(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Merge all corrections into the calendars table, building it first if it does not exist."""
    warehouse = warehouse or job_folder(spark, "calendars")
    table = calendars_table(spark, warehouse)
    if not table.exists():
        specs = read_table(spark, data_dir, "calendar_specs")
        store_calendars(specs, read_table(spark, data_dir, "holiday_rules"), warehouse)
    apply_edits(read_table(spark, data_dir, "calendar_edits"), warehouse)
    return table.read().select(*DAY_KEY, *EDITABLE_COLUMNS, "edit_id")


def apply_edits(edits: DataFrame, warehouse: str) -> None:
    """Apply the latest valid edit to each stored day, including nulls, and quarantine invalid edits.

    `edits` must be the full edit log. Only shards of the calendars it references are read, and only
    those with pending edits are rewritten, so replaying the log writes no calendar rows.
    """
    spark = edits.sparkSession
    table = calendars_table(spark, warehouse)
    shard = calendar_shard(table.progress()["shards"])
    stored_days = table.read(table.partitions_of(edits.withColumn("shard", shard)))
    spans = stored_days.groupBy("calendar_id", "shard").agg(
        F.min("dt").alias("start_date"), F.max("dt").alias("end_date")
    )
    validated = materialize(validate_edits(edits, spans), "edits")
    rejected = validated.filter("reason IS NOT NULL").select(*edits.columns, "reason")
    rejected_edits_table(spark, warehouse).replace(rejected)

    latest_edits = get_latest_versions(
        validated.filter("reason IS NULL"), DAY_KEY, EDIT_ORDER
    )
    applied = stored_days.filter("edit_id IS NOT NULL")
    pending = materialize(
        latest_edits.join(applied, [*DAY_KEY, "edit_id"], "left_anti"), "new-edits"
    )
    if affected_partitions := table.partitions_of(pending):
        new_values = pending.select(*DAY_KEY, *EDITABLE_COLUMNS, "edit_id")
        updated = update_from(
            table.read(affected_partitions), new_values, DAY_KEY, check_keys=False
        )
        table.replace_partitions(affected_partitions, updated)


def validate_edits(edits: DataFrame, calendars: DataFrame) -> DataFrame:
    """Join each edit to its calendar and add a rejection `reason`, which is null for valid edits.

    `calendars` must have one row per `calendar_id`, with its `start_date` and `end_date`.
    """
    key_range = {"first_key": date_key("start_date"), "last_key": date_key("end_date")}
    joined = lookup_join(edits, calendars.withColumns(key_range), ["calendar_id"])
    unmatched_reason = F.expr("""
        CASE
            WHEN first_key IS NULL THEN 'unknown_calendar'
            WHEN date_key NOT BETWEEN first_key AND last_key THEN 'outside_calendar'
        END""")
    reason = F.coalesce(EDIT_CONSTRAINTS.first_broken_rule(), unmatched_reason)
    return with_columns_once(joined, {"reason": reason}).drop(*key_range)
