"""Split historical data into batches by arrival time to simulate incremental loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Return one DataFrame per `arrival_batch`, using the first column as the row id."""
    batch = arrival_batch(df, arrival_col, df.columns[0], num_batches)
    return [df.filter(batch == i) for i in range(num_batches)]


def arrival_batch(
    df: DataFrame, arrival_col: str, id_col: str, num_batches: int
) -> Column:
    """Return each row's zero-based batch index, for roughly equal batches ordered by `arrival_col`.

    Ties within a second are broken by a hash of `id_col`, so even a bulk upload is split.
    """
    if num_batches < 1:
        raise ValueError(f"there must be at least one batch, not {num_batches}")
    epoch_seconds_sql = (
        f"nvl(timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', `{arrival_col}`), 0)"
    )
    sort_key = F.expr(
        f"{epoch_seconds_sql} + pmod(xxhash64(`{id_col}`), 65536) / 65536D"
    )
    quantiles = [i / num_batches for i in range(num_batches)]
    boundaries = (
        df.select(F.percentile_approx(sort_key, quantiles, 100)).first()[0] or []
    )
    return sum(
        ((sort_key > boundary).cast("int") for boundary in boundaries[1:]), F.lit(0)
    )
