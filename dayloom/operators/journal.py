"""A journal of ingested records, used to apply each record to a table exactly once.

Duplicates and revisions can arrive arbitrarily late, so records never expire. All versions of a
record share a journal partition, and a batch reads only the partitions its records belong to.
The cost of a batch therefore scales with the batch rather than with the full history.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.operators.revisions import (
    get_latest_versions,
    get_newer_versions,
    get_new_rows,
)
from dayloom.operators.upserts import repartition_for_write
from dayloom.policy import CALENDAR_SPAN
from dayloom.sources import StoredTable

_MAX_ID_RANGES = 1024


def id_range_partition(record_id: str, width: int = 2**20) -> Column:
    """Partition by ranges of `width` IDs, wrapping around to cap the partitions for sparse IDs."""
    return F.expr(f"int(pmod(`{record_id}` div {width}, {_MAX_ID_RANGES}))")


def month_partition(date_col: str) -> Column:
    """Partition by month within the date dimension's span, and by century outside it."""
    century_start = F.make_date(
        F.year(date_col) - F.year(date_col) % 100 + 1, F.lit(1), F.lit(1)
    )
    return F.when(CALENDAR_SPAN.holds(date_col), F.trunc(date_col, "month")).otherwise(
        century_start
    )


@dataclass(frozen=True)
class Journal:
    """Deduplicates batches, passing to `apply` only the records not yet applied to `target`.

    Records are identified by `record_id`. If `revision` is set, a higher revision also counts as a
    change and includes the previous record in `replaced`. `apply` receives the changes and a batch
    number, which it must commit as the target's progress. A `partition` is compacted to one row
    per record once `compact_every` batches have appended to it.
    """

    target: StoredTable
    apply: Callable[[DataFrame, int], None]
    partition: Column
    record_id: str
    revision: str | None = None
    compact_every: int = 32

    def post(self, records: DataFrame) -> bool:
        """Journal and apply new or revised records, and return whether the target changed.

        Changes left pending by a failure are applied first, so batches can be replayed in any order.
        """
        journal_table = StoredTable(
            self.target.spark, f"{self.target.path}_journal", partition_by="part"
        )
        applied_pending = self._apply_last_news(journal_table)
        partitioned = records.withColumn("part", self.partition)
        existing = (
            journal_table.read(journal_table.partitions_of(partitioned))
            if journal_table.exists()
            else records.limit(0)
        )
        changes = self._news(records, existing.select(*records.columns))
        batch_number = (journal_table.progress() or 0) + 1
        journal_table.append(
            repartition_for_write(
                changes.withColumn("part", self.partition), journal_table
            ),
            batch_number,
        )
        return self._apply_last_news(journal_table) or applied_pending

    def _news(self, records: DataFrame, existing: DataFrame) -> DataFrame:
        if self.revision is None:
            return get_new_rows(records, existing, self.record_id)
        return get_newer_versions(records, existing, self.record_id, self.revision)

    def _apply_last_news(self, journal_table: StoredTable) -> bool:
        if journal_table.progress() in (None, self.target.progress()):
            return False
        changes = journal_table.last_written().drop("part")
        if self.target.exists() and not changes.inputFiles():
            return False
        self.apply(changes, journal_table.progress())
        journal_table.compact(
            self.compact_every,
            lambda df: repartition_for_write(self._current(df), journal_table),
        )
        return True

    def _current(self, df: DataFrame) -> DataFrame:
        if self.revision is None:
            return df
        return get_latest_versions(df, [self.record_id], [self.revision])
