"""Versioned Parquet tables with atomic commits.

An in-place Parquet overwrite deletes the old files before the new ones are complete, and cannot
read from the table it replaces. Instead, each change here is a regular Spark write to a new
directory, followed by a small commit file that lists the directories in the current snapshot:

    <path>/_versions/write=3f9c.../fiscal_year=2024/part-....parquet
    <path>/_commits/00000002.json

Uncommitted writes are invisible to readers. Parquet readers skip directories that start with an
underscore, so reading the root path directly finds no data rather than a mix of versions. Files are
never deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dayloom.session import unless_configured
from dayloom.sources.files import Folder

Partition = int | date | None
Audit = Callable[[DataFrame], None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MIN_TASK_BYTES = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    progress: Any = None
    written: list[str] = field(default_factory=list)


class StoredTable:
    """A Parquet table at `path`, optionally partitioned by one integer or date column.

    The write methods share two options. `progress` is a JSON value committed atomically with the
    data, so a restarted job can tell exactly what it has already applied. `audit` is a pre-commit
    callback that receives the affected partitions as they would appear after the write; if it
    raises, the commit is aborted and the table is unchanged.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self._folder = Folder(spark, self.path)
        self._versions = f"{self.path}/_versions"
        self._known = _Commit()

    def exists(self) -> bool:
        """Check whether the table has at least one commit."""
        return self._latest().version > 0

    def progress(self) -> Any:
        """Return the latest `progress` committed since the last full overwrite, or None."""
        return self._latest().progress

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, isolated from later commits."""
        commit = self._latest()
        if commit.schema is None:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        if partitions is None:
            return self._scan(commit.schema, commit.folders)
        return self._scan(commit.schema, self._folders_of(commit, partitions))

    def last_written(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        return self._scan(self._latest().schema, self._latest().written)

    def create_view(self, name: str) -> None:
        """Register the current snapshot as the temporary view `name`."""
        self.read().createOrReplaceTempView(name)

    def live_folders(self) -> list[str]:
        """List the Parquet directories in the current snapshot, for use by external tools."""
        return [f"{self._versions}/{folder}" for folder in self._latest().folders]

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct partition values in `df`, one per partition regardless of row count."""
        return [row[0] for row in df.select(self.partition_by).distinct().collect()]

    def replace(
        self, df: DataFrame, progress: Any = None, audit: Audit | None = None
    ) -> None:
        """Overwrite the table's data and schema with `df`."""
        self._commit(_Commit(self._latest().version), df, progress, audit)

    def append(
        self, df: DataFrame, progress: Any = None, audit: Audit | None = None
    ) -> None:
        """Append `df` without rewriting existing files."""
        self._commit(self._latest(), df, progress, audit)

    def replace_partitions(
        self,
        partitions: Collection[Partition],
        df: DataFrame,
        progress: Any = None,
        audit: Audit | None = None,
    ) -> None:
        """Overwrite `partitions` with `df`. Listed partitions with no rows in `df` become empty."""
        latest = self._latest()
        retained_folders = sorted(
            set(latest.folders) - set(self._folders_of(latest, partitions))
        )
        base = _Commit(latest.version, latest.schema, retained_folders, latest.progress)
        self._commit(base, df, progress, audit)

    def compact(
        self, min_writes: int, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact partitions spanning at least `min_writes` writes, rewriting them via `merge_fn`."""
        latest = self._latest()
        write_counts = Counter(map(_partition_name, latest.folders))
        retained_folders = [
            folder
            for folder in latest.folders
            if write_counts[_partition_name(folder)] < min_writes
        ]
        if folders_to_compact := sorted(set(latest.folders) - set(retained_folders)):
            base = _Commit(
                latest.version, latest.schema, retained_folders, latest.progress
            )
            self._commit(
                base,
                merge_fn(self._scan(latest.schema, folders_to_compact)),
                None,
                None,
            )

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned directories, safe to delete once no job is using the table."""
        active_folders = set(self._latest().folders)
        active_write_folders = {folder.split("/")[0] for folder in active_folders}
        write_folders = set(self._folder.names("_versions"))
        partition_folders = {
            folder
            for write_folder in active_write_folders
            for folder in self._partitions_in(write_folder)
        }
        unused = (write_folders - active_write_folders) | (
            partition_folders - active_folders
        )
        return [f"{self._versions}/{folder}" for folder in sorted(unused)]

    def _commit(
        self, base: _Commit, df: DataFrame, progress: Any, audit: Audit | None
    ) -> None:
        if base.schema is not None:
            _validate_schema(StructType.fromJson(base.schema), df.schema)
        schema = base.schema or df.schema.jsonValue()
        new_folders = self._write(df)
        folders = base.folders + new_folders
        if audit is not None:
            changed_partitions = {_partition_name(folder) for folder in new_folders}
            audit(
                self._scan(
                    schema,
                    [f for f in folders if _partition_name(f) in changed_partitions],
                )
            )
        progress = base.progress if progress is None else progress
        commit = _Commit(base.version + 1, schema, folders, progress, new_folders)
        self._folder.create_text(
            _commit_path(commit.version), json.dumps(asdict(commit))
        )

    def _write(self, df: DataFrame) -> list[str]:
        write_folder = f"write={uuid.uuid4().hex}"
        # By default, AQE coalesces a small write into one task, even with many output partitions.
        write_settings = {} if self.partition_by is None else {_MIN_TASK_BYTES: "1k"}
        with unless_configured(df.sparkSession, write_settings):
            df.write.parquet(
                f"{self._versions}/{write_folder}", partitionBy=self.partition_by
            )
        return (
            [write_folder]
            if self.partition_by is None
            else self._partitions_in(write_folder)
        )

    def _partitions_in(self, write_folder: str) -> list[str]:
        names = self._folder.names(f"_versions/{write_folder}")
        return [f"{write_folder}/{name}" for name in names if "=" in name]

    def _latest(self) -> _Commit:
        """Find the latest commit by exponential search, which relies on contiguous versions."""
        version, step = self._known.version, 1
        while step:
            if self._folder.has(_commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._known.version:
            self._known = _Commit(
                **json.loads(self._folder.read_text(_commit_path(version)))
            )
        return self._known

    def _folders_of(
        self, commit: _Commit, partitions: Collection[Partition]
    ) -> list[str]:
        if self.partition_by is None:
            raise ValueError(
                f"the table at {self.path} was opened without partition_by"
            )
        partition_names = {
            f"{self.partition_by}={_NULL_PARTITION if value is None else value}"
            for value in partitions
        }
        return [
            folder
            for folder in commit.folders
            if _partition_name(folder) in partition_names
        ]

    def _scan(self, schema_json: dict, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(schema_json)
        if not folders:
            columns = [
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            ]
            return self.spark.range(1).select(*columns).limit(0)
        reader = self.spark.read.schema(
            StructType.fromJson(schema_json).add("write", "string")
        )
        paths = [f"{self._versions}/{folder}" for folder in folders]
        # Cap file listing parallelism; by default Spark launches one task per directory.
        parallelism = self.spark.sparkContext.defaultParallelism
        with unless_configured(self.spark, {_LISTING_TASKS: str(parallelism)}):
            return (
                reader.option("basePath", self._versions)
                .parquet(*paths)
                .select(*schema.names)
            )


def _commit_path(version: int) -> str:
    return f"_commits/{version:08d}.json"


def _partition_name(folder: str) -> str:
    return folder.partition("/")[2]


def _validate_schema(expected: StructType, actual: StructType) -> None:
    def get_column_types(schema: StructType) -> dict[str, str]:
        return {column.name: column.dataType.simpleString() for column in schema}

    if get_column_types(expected) != get_column_types(actual):
        raise ValueError(
            f"rows of {actual.simpleString()} do not fit {expected.simpleString()}"
        )
