"""DataFrame equivalents of SQL's ALTER TABLE ADD, UPDATE ... WHERE and UPDATE ... FROM.

All of them preserve the row count and the types of existing columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.operators.constraints import Constraints
from dayloom.operators.joins import lookup_join


class NewColumn(NamedTuple):
    """A column to add, with its Spark SQL type and the default value for existing rows."""

    name: str
    data_type: str
    default: Any = None


def add_columns(df: DataFrame, columns: Sequence[NewColumn]) -> DataFrame:
    """Add any `columns` that are missing from `df`. This operation is idempotent."""
    existing_names = {name.lower() for name in df.columns}
    return df.withColumns(
        {
            column.name: F.lit(column.default).cast(column.data_type)
            for column in columns
            if column.name.lower() not in existing_names
        }
    )


def update_where(
    df: DataFrame, assignments: Mapping[str, Any], condition: Column | None = None
) -> DataFrame:
    """Set columns to expressions or constants in rows matching `condition` (all rows by default).

    The condition and all assignments are evaluated against the original row. Rows where the
    condition evaluates to null are unchanged.
    """
    predicate = F.lit(True) if condition is None else condition
    return df.withColumns(
        {
            name: F.when(
                predicate, F.lit(value).cast(df.schema[name].dataType)
            ).otherwise(df[name])
            for name, value in assignments.items()
        }
    )


def update_from(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], *, check_keys: bool = True
) -> DataFrame:
    """Update matching rows with the non-key values from `lookup`, including nulls.

    Unmatched rows are unchanged, and unmatched lookup rows are not inserted. Duplicate lookup keys
    would fan out the join, so they raise `ConstraintViolation`. Pass `check_keys=False` to skip
    that scan when the keys are unique by construction.
    """
    if check_keys:
        Constraints(key=on).enforce(lookup)
    update_columns = [name for name in lookup.columns if name not in on]
    renamed = lookup.withColumnsRenamed(
        {name: f"_new_{name}" for name in update_columns}
    )
    joined = lookup_join(df, renamed.withColumn("_matched", F.lit(True)), on)
    assignments = {name: F.col(f"_new_{name}") for name in update_columns}
    return update_where(joined, assignments, F.col("_matched")).select(*df.columns)
