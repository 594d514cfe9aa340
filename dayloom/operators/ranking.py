"""Top-N selection without a full shuffle, for tables that may contain duplicates."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS_PER_RANK = 4


def top_n(df: DataFrame, n: int, score_col: str, id_col: str) -> DataFrame:
    """Return the top `n` rows by `score_col`, numbered from 1 in a leading `row_no` column.

    Ties are broken by the lowest `id_col`. Rows that share an ID must be exact duplicates and are
    counted once. Rows with a null score are excluded.
    """
    order = [F.desc(score_col), id_col]
    top_rows = (
        select_top_n_candidates(df, n, score_col, id_col)
        .distinct()
        .orderBy(*order)
        .limit(n)
    )
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("row_no"), "*"
    )


def select_top_n_candidates(
    df: DataFrame, n: int, score_col: str, id_col: str
) -> DataFrame:
    """Return a superset of `top_n` with a small multiple of `n` distinct rows, regardless of ties.

    IDs are hashed into a small multiple of `n` buckets, and each task keeps only the maximum score
    per bucket. Duplicates share a bucket, so the top `n` bucket maxima belong to `n` distinct rows
    and give a lower bound on the top-N scores. If many rows tie at that threshold, a second pass
    bounds their IDs in the same way.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, not {n}")
    scored = df.filter(F.isnotnull(score_col))
    bucket = F.pmod(F.xxhash64(id_col), _BUCKETS_PER_RANK * n)
    max_scores = scored.groupBy(bucket).agg(F.max(score_col).alias("value"))
    threshold, has_many_ties = _nth_value(max_scores, n, ascending=False)
    if threshold is None:
        return scored
    candidates = scored.filter(F.col(score_col) >= threshold)
    if not has_many_ties:
        return candidates
    min_ids = candidates.groupBy(bucket).agg(F.min(id_col).alias("value"))
    cutoff_id, _ = _nth_value(min_ids, n, ascending=True)
    return candidates.filter(
        (F.col(score_col) > threshold) | F.isnull(id_col) | (F.col(id_col) <= cutoff_id)
    )


def _nth_value(df: DataFrame, n: int, *, ascending: bool) -> tuple[Any, bool]:
    """Return the nth sorted `value` (None if too few) and whether the next `n` values equal it."""
    top_rows = df.select("value").orderBy("value", ascending=ascending).limit(2 * n)
    values = F.sort_array(F.collect_list("value"), ascending)
    nth, lookahead = top_rows.agg(
        F.get(values, n - 1), F.get(values, 2 * n - 1)
    ).first()
    return nth, nth == lookahead
