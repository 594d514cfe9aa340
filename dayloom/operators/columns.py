"""Add columns that can be referenced repeatedly without being recomputed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """Add new columns from expressions or SQL strings, evaluating each exactly once per row.

    When Spark pushes a filter below a projection, it inlines each column's expression at every
    reference. A long expression used a dozen times then generates a method too large to JIT-compile,
    which runs about 100x slower. Generator output is never inlined, so the columns are produced by
    a single-row generator. Filters on other columns are still pushed down to the scan.
    """
    fields = [
        (F.expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    ]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
