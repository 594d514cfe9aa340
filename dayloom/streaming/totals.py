"""Incremental aggregation of streams with arbitrarily late duplicates and revisions.

Exact totals require state for every record. That state is stored in a `Journal` rather than Spark's
state store, which could never evict it, has a fixed partition count, and shuffles all duplicates of
a record to a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.operators.journal import Journal
from dayloom.operators.upserts import add_to_totals
from dayloom.sources import StoredTable


@dataclass(frozen=True)
class RunningTotals:
    """Maintains running totals in `table` for all records processed so far.

    `totals_of` aggregates records into table rows, grouped by `key` and the partition column. A row
    is deleted when its `count` column reaches 0. The remaining fields configure the `Journal`,
    which deduplicates records and keeps the highest revision of each.
    """

    table: StoredTable
    totals_of: Callable[[DataFrame], DataFrame]
    key: Sequence[str]
    count: str
    partition: Column
    record_id: str
    revision: str | None = None
    compact_every: int = Journal.compact_every

    def apply_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Apply a batch's new and revised records to the totals. Batch retries are idempotent."""
        journal_args = self.partition, self.record_id, self.revision
        Journal(self.table, self._add, *journal_args, self.compact_every).post(batch_df)

    def _add(self, changes: DataFrame, number: int) -> None:
        """Add the totals of new records and retract the totals of the records they supersede."""
        deltas = self.totals_of(changes)
        if self.revision is not None:
            replaced_totals = self.totals_of(
                changes.filter("replaced IS NOT NULL").select("replaced.*")
            )
            measure_cols = set(deltas.columns) - {self.table.partition_by, *self.key}
            deltas = deltas.union(
                replaced_totals.withColumns({c: -F.col(c) for c in measure_cols})
            )
        add_to_totals(self.table, deltas, self.key, self.count, number)
