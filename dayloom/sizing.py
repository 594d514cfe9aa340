"""Size-based heuristics for broadcast joins and task counts.

Spark's size estimate ignores the rows added by generators such as `explode`, so callers pass
`fan_out`: the number of output rows per input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Size estimates are based on compressed files; uncompressed data is larger by about this factor.
_COMPRESSION_RATIO = 10
_ESTIMATED_BYTES_PER_TASK = 16 * 2**20


def get_task_count(spark: SparkSession) -> int:
    """Return the session's configured task count for a large stage."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_task_count(df: DataFrame, fan_out: int = 1) -> int:
    """Estimate the task count for `df`, clamped between one per core and `get_task_count`."""
    spark = df.sparkSession
    estimated_tasks = estimate_size_bytes(df) * fan_out // _ESTIMATED_BYTES_PER_TASK
    return max(
        spark.sparkContext.defaultParallelism,
        min(estimated_tasks, get_task_count(spark)),
    )


def fits_broadcast(df: DataFrame, fan_out: int = 1) -> bool:
    """Whether the estimated size is within `spark.sql.autoBroadcastJoinThreshold`. Runs no job."""
    return estimate_size_bytes(df) * fan_out <= _get_broadcast_threshold(df)


def fits_broadcast_by_scan(df: DataFrame) -> bool:
    """Scan `df` to check whether it fits the broadcast threshold, adjusted for compression.

    Counts eight bytes per value, plus the length of string, binary and nested values.
    """
    length_exprs = [
        f"coalesce(octet_length(string(`{name}`)), 0)"
        for name, dtype in df.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct", "variant"))
    ]
    row_bytes_expr = " + ".join([f"{8 * len(df.columns)}L", *length_exprs])
    total_bytes = df.selectExpr(f"coalesce(sum({row_bytes_expr}), 0)").first()[0]
    return total_bytes <= _get_broadcast_threshold(df) * _COMPRESSION_RATIO


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df` without running a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
