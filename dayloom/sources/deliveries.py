"""Incremental file ingestion for input tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from dayloom.sources.store import StoredTable
from dayloom.sources.tables import SCHEMAS, read_table
from dayloom.sources.workspace import materialize


def load_new_files(
    data_dir: str,
    table_name: str,
    manifest: StoredTable,
    load_fn: Callable[[DataFrame], object],
) -> None:
    """Pass rows from unprocessed files to `load_fn`, then record those files in `manifest`.

    A file whose size or modification time has changed is treated as new. Files are reprocessed
    after a failure, so `load_fn` must be idempotent and skip rows it has already loaded.
    """
    spark = manifest.spark
    path = f"{data_dir}/{table_name}.parquet"
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length", "modificationTime")
    )
    new_files = materialize(
        files.subtract(manifest.read()) if manifest.exists() else files, "new-files"
    )
    new_paths = [row.path for row in new_files.select("path").collect()]
    if new_paths:
        # Spark discovers partition columns relative to the table's base path.
        base_path = (
            data_dir if new_paths[0].endswith(f"/{table_name}.parquet") else path
        )
        load_fn(
            spark.read.schema(SCHEMAS[table_name])
            .option("basePath", base_path)
            .parquet(*new_paths)
        )
        manifest.append(new_files)
    elif not manifest.exists():
        load_fn(read_table(spark, data_dir, table_name).limit(0))
