"""Skew-resistant joins between a large fact table and a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.policy import Span
from dayloom.sizing import fits_broadcast, fits_broadcast_by_scan, get_task_count
from dayloom.sources.workspace import materialize

# About 270 years, or 40 MB with all the columns of the date dimension.
MAX_BROADCAST_DAYS = 100_000


def broadcast_days(days: DataFrame, span: Span) -> DataFrame:
    """Broadcast a table with at most one row per day, or hint a merge join if `span` is too long."""
    return F.broadcast(days) if span.days <= MAX_BROADCAST_DAYS else days.hint("merge")


def join_days(
    facts: DataFrame,
    column: Column | str,
    days: DataFrame,
    span: Span,
    key: str = "dt",
    *,
    is_small: bool = False,
) -> DataFrame:
    """Left join the non-key columns of `days` to `facts` by date. Unmatched dates get nulls.

    `days` has at most one row per date `key` in `span`. Fact columns with the same name are
    replaced. Set `is_small` to broadcast `days` regardless of the span's length.
    """
    value_cols = [name for name in days.columns if name != key]
    # Spark builds a plain array for an integer join key, but a slower hash table for a date key.
    lookup = days.select(F.unix_date(key).alias("_day_number"), *value_cols)
    keyed = facts.withColumn("_day_number", F.unix_date(F.to_date(column))).drop(
        *value_cols
    )
    lookup = F.broadcast(lookup) if is_small else broadcast_days(lookup, span)
    return keyed.join(lookup, "_day_number", "left").drop("_day_number")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    fan_out: int = 1,
) -> DataFrame:
    """Left or inner join `facts` to a lookup table with few rows per join key.

    A lookup that passes `fits_broadcast` is broadcast to avoid shuffling the facts. Spark
    overestimates the size of aggregates and joins, so a lookup that appears too large is first
    materialized and measured. If it is still too large, both sides are shuffled, salting skewed keys.

    `null_safe` lets null keys match each other.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    if not fits_broadcast(lookup, fan_out):
        lookup = materialize(lookup, "lookup")
        if not fits_broadcast_by_scan(lookup):
            return _salted_join(facts, lookup, on, how, null_safe)
    return _join(facts, F.broadcast(lookup), on, how, null_safe)


def _salted_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    # Materialize so both sides see the same salt bucket counts and chained joins keep a short plan.
    skewed_keys = F.broadcast(materialize(_find_skewed_keys(facts, on), "busy-keys"))
    hashable_cols = [
        name
        for name, dtype in facts.dtypes
        if "map<" not in dtype and dtype != "variant"
    ]
    # The salt is stable on retry because a task sees the same rows under the same partition ID.
    # The partition ID also spreads exact duplicate rows, which a content hash alone cannot.
    salt = F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), "_slices")
    salted_facts = _join(facts, skewed_keys, on, "left", null_safe=True).withColumn(
        "_salt", F.when(F.isnotnull("_slices"), salt).otherwise(0)
    )
    replicated_lookup = _join(
        lookup, skewed_keys, on, "left", null_safe=True
    ).withColumn("_salt", F.expr("explode(sequence(0, coalesce(_slices, 1) - 1))"))
    return _join(
        salted_facts.drop("_slices"),
        replicated_lookup.drop("_slices").hint("merge"),
        [*on, "_salt"],
        how,
        null_safe,
    ).drop("_salt")


def _find_skewed_keys(facts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the join keys that need more than one salt bucket, with their bucket counts.

    A bucket holds a quarter of the average rows per task, so there are fewer than four skewed keys
    per task regardless of table size.
    """
    key_counts = facts.groupBy(*on).agg(F.count("*").alias("_rows"))
    row_fraction = F.col("_rows") / key_counts.agg(F.sum("_rows")).scalar()
    num_buckets = F.ceil(row_fraction * 4 * get_task_count(facts.sparkSession)).cast(
        "int"
    )
    return key_counts.select(*on, num_buckets.alias("_slices")).filter("_slices > 1")


def _join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    aliases = {key: f"_key_{i}" for i, key in enumerate(on)}
    equality_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"`{key}` {equality_op} {alias}" for key, alias in aliases.items()
    )
    joined = facts.join(lookup.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())
