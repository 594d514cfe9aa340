"""Helpers for exactly-once micro-batch processing and streaming backfills."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from dayloom.operators.batches import split_by_arrival
from dayloom.sources import StoredTable, job_folder, read_stream, read_table

StreamJob = Callable[[DataFrame, str], DataStreamWriter]


def create_checkpointed_writer(stream: DataFrame, folder: str) -> DataStreamWriter:
    """Create a stream writer with its checkpoint location under `folder`."""
    return stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")


def is_batch_pending(table: StoredTable, batch_id: int) -> bool:
    """Check whether a batch is still uncommitted in a table that stores batch IDs as its progress.

    Spark retries the last batch after a failure, and some tables may have already committed it.
    """
    last_batch_id = table.progress()
    return last_batch_id is None or last_batch_id < batch_id


def process_available_data(writer: DataStreamWriter) -> None:
    """Run a streaming query until all available data is processed, then stop it."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    arrival_col: str,
    job: StreamJob,
    num_batches: int = 3,
) -> str:
    """Backfill a new directory by running `job` over a table's history, and return its path.

    Rows are written unchanged to the `inbox` subdirectory, batched by their `arrival_col` time. The
    stream stops after each batch and resumes from its checkpoint, as it would in scheduled runs.
    """
    folder = job_folder(spark, f"{table_name}-stream")
    input_dir = f"{folder}/inbox"
    for batch_df in split_by_arrival(
        read_table(spark, data_dir, table_name), arrival_col, num_batches
    ):
        batch_df.write.mode("append").parquet(input_dir)
        process_available_data(job(read_stream(spark, input_dir, table_name), folder))
    return folder
