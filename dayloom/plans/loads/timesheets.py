"""Maintain the table of current time entries by upserting batches of revisions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dayloom.functions.periods import period_start
from dayloom.operators.batches import arrival_batch
from dayloom.operators.journal import Journal, id_range_partition
from dayloom.operators.upserts import repartition_for_write
from dayloom.sources import StoredTable, job_folder, read_table


def entries_table(spark: SparkSession, warehouse: str) -> StoredTable:
    """Return the table of each entry's highest revision, partitioned by `pay_period_start`.

    Voided entries remain as tombstones (`is_void`), so a late, lower revision cannot restore them.
    """
    return StoredTable(
        spark, f"{warehouse}/time_entries", partition_by="pay_period_start"
    )


def timesheet_merge(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge all timesheet revisions, batched by submission time, and return non-voided entries."""
    table = entries_table(spark, warehouse or job_folder(spark, "timesheets"))
    revisions = read_table(spark, data_dir, "timesheets")
    staging = StoredTable(
        spark, job_folder(spark, "timesheet-batches"), partition_by="batch"
    )
    batch_column = arrival_batch(revisions, "submitted_at", "entry_id", batches)
    staging.replace(revisions.withColumn("batch", batch_column))
    for batch_id in range(batches):
        merge_revisions(table, staging.read([batch_id]).drop("batch"))
    return table.read().filter("NOT is_void").drop("is_void")


def merge_revisions(table: StoredTable, batch: DataFrame) -> None:
    """Insert, update and void entries, rewriting only their old and new pay period partitions.

    Only a higher revision replaces a stored one, so batches can arrive out of order and an
    interrupted merge can be retried. Each entry's stored revision and period are looked up in a
    journal, pruned to the ID ranges in the batch.
    """
    incoming = batch.drop("submitted_at").withColumn(
        "pay_period_start", period_start("work_date")
    )
    write_fn = partial(_write_changes, table)
    Journal(
        table, write_fn, id_range_partition("entry_id"), "entry_id", "revision"
    ).post(incoming)


def _write_changes(table: StoredTable, changes: DataFrame, number: int) -> None:
    entries = changes.drop("replaced")
    if not table.exists():
        table.replace(repartition_for_write(entries, table), number)
        return
    replaced = changes.filter("replaced IS NOT NULL").select("replaced.*")
    affected_partitions = table.partitions_of(entries.unionByName(replaced))
    unchanged = table.read(affected_partitions).join(replaced, "entry_id", "left_anti")
    table.replace_partitions(
        affected_partitions,
        repartition_for_write(unchanged.unionByName(entries), table),
        number,
    )
