"""Operators for versioned records, which may arrive duplicated or out of order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from dayloom.operators.joins import lookup_join
from dayloom.sizing import fits_broadcast

# 32-bit revisions span about a million blocks, which bounds the sorts within and across blocks.
_REVISION_BLOCK_SIZE = 4096

_FIXED_WIDTH_TYPES = (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to `order_by`. Tied rows must be exact duplicates.

    Uses an aggregation instead of a window, so each task shuffles at most one row per key.
    """
    version = order_by[0] if len(order_by) == 1 else F.struct(*order_by)
    value_fields = [field for field in df.schema if field.name not in keys]
    if all(isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in value_fields):
        # Per-column aggregates allow hash aggregation, whereas a struct forces a sort.
        latest_values = [
            F.max_by(field.name, version).alias(field.name) for field in value_fields
        ]
        return df.groupBy(*keys).agg(*latest_values).select(*df.columns)
    latest_row = F.max_by(
        F.struct(*(field.name for field in value_fields)), version
    ).alias("_latest")
    return (
        df.groupBy(*keys).agg(latest_row).select(*keys, "_latest.*").select(*df.columns)
    )


def get_newer_versions(
    incoming: DataFrame, stored: DataFrame, key: str, revision: str
) -> DataFrame:
    """Return the latest incoming row per key if it is new or has a higher revision than `stored`.

    Adds `replaced`: the key's latest stored row as a struct, or null for a new key.
    """
    latest_stored = get_latest_versions(
        _prefilter_stored(incoming, stored, key), [key], [revision]
    )
    previous = latest_stored.selectExpr(key, "struct(*) AS replaced")
    return (
        get_latest_versions(incoming, [key], [revision])
        .join(previous, key, "left")
        .filter(F.isnull("replaced") | (F.col(revision) > F.col("replaced")[revision]))
    )


def get_new_rows(incoming: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return the deduplicated incoming rows whose key is not in `stored`.

    Rows that share a key must be exact duplicates.
    """
    existing_keys = _prefilter_stored(incoming, stored.select(key), key)
    return incoming.dropDuplicates([key]).join(existing_keys, key, "left_anti")


def _prefilter_stored(incoming: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Filter a large stored table by a small batch's broadcast keys to avoid shuffling it."""
    incoming_keys = incoming.select(key)
    if fits_broadcast(incoming_keys) and not fits_broadcast(stored):
        return stored.join(F.broadcast(incoming_keys.distinct()), key, "left_semi")
    return stored


def with_previous_version(df: DataFrame, key: str, revision: str) -> DataFrame:
    """Deduplicate rows and add `previous`: the key's preceding revision, or null if there is none.

    `previous` is a struct of all columns except `key` and `revision`. To handle skew, revisions are
    sorted within fixed-size blocks that are then linked, so a hot key cannot overload one task.
    """
    values = F.struct(*(name for name in df.columns if name not in (key, revision)))
    with_block = df.withColumn(
        "_block", F.floor(F.col(revision) / _REVISION_BLOCK_SIZE)
    )
    revision_window = Window.partitionBy(key, "_block").orderBy(revision)
    with_previous = with_block.distinct().withColumn(
        "previous", F.lag(values).over(revision_window)
    )
    outside_first_block = df.filter(
        ~F.col(revision).between(0, _REVISION_BLOCK_SIZE - 1)
    )
    if outside_first_block.isEmpty():
        return with_previous.drop("_block")

    block_window = Window.partitionBy(key).orderBy("_block")
    block_links = (
        lookup_join(
            with_block, outside_first_block.select(key).distinct(), [key], "inner"
        )
        .groupBy(key, "_block")
        .agg(F.max_by(values, revision).alias("_last"))
        .select(key, "_block", F.lag("_last").over(block_window).alias("_carried"))
    )
    return (
        lookup_join(with_previous, block_links, [key, "_block"])
        .withColumn("previous", F.coalesce("previous", "_carried"))
        .select(*df.columns, "previous")
    )
