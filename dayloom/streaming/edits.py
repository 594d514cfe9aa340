"""Maintain the latest valid edit per calendar day from a stream of possibly out-of-order edits."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dayloom.operators.journal import id_range_partition
from dayloom.operators.requests import valid_requests
from dayloom.operators.upserts import cached, upsert
from dayloom.plans.calendars.corrections import (
    DAY_KEY,
    EDIT_ORDER,
    EDITABLE_COLUMNS,
    rejected_edits_table,
    validate_edits,
)
from dayloom.sources import StoredTable, read_table
from dayloom.streaming.delivery import (
    create_checkpointed_writer,
    is_batch_pending,
    replay,
)


def stream_calendar_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all calendar edits as a stream, and return the latest valid edit for each day."""
    job = partial(
        edits_in_force_writer, specs=read_table(spark, data_dir, "calendar_specs")
    )
    folder = replay(spark, data_dir, "calendar_edits", "edited_at", job)
    current_edits = current_edits_table(spark, folder).read()
    return current_edits.select(*DAY_KEY, "edit_id", *EDITABLE_COLUMNS, "edit_count")


def current_edits_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of each day's latest valid edit and `edit_count`, partitioned by `shard`."""
    return StoredTable(spark, f"{folder}/edits_in_force", partition_by="shard")


def edits_in_force_writer(
    edits: DataFrame, folder: str, specs: DataFrame, calendars_per_shard: int = 32
) -> DataStreamWriter:
    """Upsert edits that match a day in a requested calendar, and quarantine the rest exactly once.

    Each shard is a range of calendar IDs, so the shard count grows with the number of calendars and
    a batch rewrites only affected shards. Do not change `calendars_per_shard` for an existing
    `folder`.
    """
    spark = edits.sparkSession
    calendars = valid_requests(specs).select("calendar_id", "start_date", "end_date")
    target_table = current_edits_table(spark, folder)
    quarantine_table = rejected_edits_table(spark, folder)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            validate_edits(batch_df, calendars).select(*batch_df.columns, "reason")
        ) as validated_df:
            if is_batch_pending(quarantine_table, batch_id):
                quarantine_table.append(
                    validated_df.filter("reason IS NOT NULL"), batch_id
                )
            if is_batch_pending(target_table, batch_id):
                valid_edits = validated_df.filter("reason IS NULL").select(
                    *batch_df.columns,
                    F.expr("1L AS edit_count"),
                    id_range_partition("calendar_id", calendars_per_shard).alias(
                        "shard"
                    ),
                )
                upsert(target_table, valid_edits, _get_latest_edit_per_day, batch_id)

    return create_checkpointed_writer(edits, folder).foreachBatch(apply_batch)


def _get_latest_edit_per_day(edits: DataFrame) -> DataFrame:
    latest_edit = F.max_by(
        F.struct(*EDIT_ORDER, *EDITABLE_COLUMNS), F.struct(*EDIT_ORDER)
    )
    edits_by_day = edits.groupBy("shard", *DAY_KEY).agg(
        latest_edit.alias("last"), F.sum("edit_count").alias("edit_count")
    )
    return edits_by_day.select("shard", *DAY_KEY, "last.*", "edit_count")
