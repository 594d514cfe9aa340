"""Upsert changes into a stored table, rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.session import unless_configured
from dayloom.sources.store import StoredTable

_COALESCE_CACHED_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` within the context. Lineage is preserved, so lost blocks are recomputed."""
    # Let AQE coalesce partitions, or even a tiny result is cached with one per shuffle partition.
    with unless_configured(df.sparkSession, {_COALESCE_CACHED_KEY: "true"}):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def repartition_for_write(df: DataFrame, table: StoredTable) -> DataFrame:
    """Rebalance by the table's partition column to even out tasks and avoid small files."""
    return df.hint("rebalance", table.partition_by)


def upsert(
    table: StoredTable,
    changes: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    progress: Any = None,
) -> None:
    """Overwrite affected partitions with `merge` applied to the union of their rows and `changes`.

    `changes` must have the table's columns, and a key must always map to the same partition.
    """
    if not table.exists():
        table.replace(repartition_for_write(merge(changes), table), progress)
        return
    with cached(changes):
        affected_partitions = table.partitions_of(changes)
        merged = merge(table.read(affected_partitions).unionByName(changes))
        table.replace_partitions(
            affected_partitions, repartition_for_write(merged, table), progress
        )


def add_to_totals(
    table: StoredTable,
    amounts: DataFrame,
    key: Sequence[str],
    count: str,
    progress: Any = None,
) -> None:
    """Add signed `amounts` to stored totals by `key`; all other columns are summed.

    Rows whose `count` column sums to 0 are deleted. This operation is not idempotent, so commit a
    `progress` marker with it and check the marker before applying a batch.
    """
    group_keys = list(dict.fromkeys([table.partition_by, *key]))
    sums = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in amounts.dtypes
        if name not in group_keys
    ]

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(*sums).filter(F.col(count) != 0)

    upsert(table, amounts, aggregate_totals, progress)
