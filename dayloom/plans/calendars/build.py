"""Build, incrementally rebuild and audit the stored table of requested calendars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.operators.dimension import (
    CALENDAR_COLUMNS,
    MULTI_CALENDAR_CONSTRAINTS,
    build_calendars,
)
from dayloom.operators.requests import validate_requests, rejected_requests
from dayloom.operators.upserts import repartition_for_write
from dayloom.sources import StoredTable, job_folder, read_table

_MIN_SHARDS = 8


def calendars_table(spark: SparkSession, warehouse: str) -> StoredTable:
    """Return the calendars table, partitioned by `shard`. `edit_id` marks manually edited days."""
    return StoredTable(spark, f"{warehouse}/calendars", partition_by="shard")


def rejected_requests_table(spark: SparkSession, warehouse: str) -> StoredTable:
    """Return the table of requests rejected by the last build, each with its `reason`."""
    return StoredTable(spark, f"{warehouse}/rejected_requests")


def shard_count(specs: DataFrame) -> int:
    """Return the number of shards: a power of two near the square root of the request count.

    Calendars are overwritten in whole shards. With this sizing, the fraction of the table rewritten
    by one edit shrinks as the table grows, while the partition count stays low.
    """
    return max(_MIN_SHARDS, 2 ** (specs.count().bit_length() // 2))


def calendar_shard(shards: int) -> Column:
    """Return an expression that hashes `calendar_id` to its shard."""
    return F.pmod(F.xxhash64("calendar_id"), shards).cast("int")


def calendar_dimensions_by_spec(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build and store a date dimension for every request, and return the stored rows.

    Each dimension has its own date range, fiscal year, pay cycle and holidays.
    """
    specs = read_table(spark, data_dir, "calendar_specs")
    rules = read_table(spark, data_dir, "holiday_rules")
    table = store_calendars(specs, rules, warehouse or job_folder(spark, "calendars"))
    return table.read().select("calendar_id", *CALENDAR_COLUMNS)


def store_calendars(
    specs: DataFrame, rules: DataFrame, warehouse: str, shards: int | None = None
) -> StoredTable:
    """Overwrite the stored calendars in one commit if the new rows pass the constraint checks."""
    spark = specs.sparkSession
    shards = shards or shard_count(specs)
    rejected_requests_table(spark, warehouse).replace(rejected_requests(specs))
    table = calendars_table(spark, warehouse)
    table.replace(
        _build_storage_rows(specs, rules, shards),
        {"shards": shards},
        MULTI_CALENDAR_CONSTRAINTS.enforce,
    )
    return table


def rebuild_calendars(
    specs: DataFrame,
    rules: DataFrame,
    warehouse: str,
    shards: int | None = None,
    shards_per_step: int | None = None,
    max_steps: int | None = None,
) -> bool:
    """Rebuild the stored calendars in batches of shards, and return whether the rebuild finished.

    Each step commits its shards together with a fingerprint of the inputs, so after a failure or
    after `max_steps`, the next call resumes from the last committed step. It restarts if the inputs
    have changed or the previous rebuild finished. Readers always see a complete old or new version
    of each calendar. By default, a step covers half the shards, capped at 64.
    """
    spark = specs.sparkSession
    shards = shards or shard_count(specs)
    table = calendars_table(spark, warehouse)
    build_metadata = {"shards": shards, "inputs": _fingerprint_inputs(specs, rules)}
    checkpoint = table.progress() or {}
    shards_done = (
        checkpoint["shards_done"] % shards
        if build_metadata.items() <= checkpoint.items()
        else 0
    )
    if shards_done == 0:
        rejected_requests_table(spark, warehouse).replace(rejected_requests(specs))

    if checkpoint.get("shards", shards) != shards:
        # Each step overwrites whole shards, so reshard the existing calendars first.
        resharded = table.read().withColumn("shard", calendar_shard(shards))
        table.replace(repartition_for_write(resharded, table), {"shards": shards})

    shards_per_step = shards_per_step or min((shards + 1) // 2, 64)
    for first_shard in range(shards_done, shards, shards_per_step)[:max_steps]:
        shards_done = min(first_shard + shards_per_step, shards)
        requests = specs.filter(
            calendar_shard(shards).between(first_shard, shards_done - 1)
        )
        batch = _build_storage_rows(requests, rules, shards)
        progress = {**build_metadata, "shards_done": shards_done}
        table.replace_partitions(
            range(first_shard, shards_done),
            batch,
            progress,
            MULTI_CALENDAR_CONSTRAINTS.enforce,
        )
    return shards_done == shards


def audit_calendars(calendars: DataFrame, specs: DataFrame) -> DataFrame:
    """Return each request's status ('built' or 'rejected') and its calendar's summary statistics."""
    # Pre-aggregate so the distinct counts of weeks, pay periods and quarters scan far fewer rows.
    period_totals = calendars.groupBy(
        "calendar_id", "week_start", "pay_period_start", "fiscal_quarter_label"
    ).agg(
        F.min("dt").alias("first_date"),
        F.max("dt").alias("last_date"),
        F.count("*").alias("day_count"),
        F.expr("count_if(month = 2 AND day_of_month = 29) AS leap_days"),
        F.count_if("is_weekend").alias("weekend_days"),
        F.count_if("is_holiday").alias("holiday_count"),
    )
    sum_columns = ["day_count", "leap_days", "weekend_days", "holiday_count"]
    totals = period_totals.groupBy("calendar_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        *(F.sum(name).alias(name) for name in sum_columns),
        F.count_distinct("week_start").alias("week_count"),
        F.count_distinct("pay_period_start").alias("pay_period_count"),
        F.count_distinct("fiscal_quarter_label").alias("fiscal_quarter_count"),
    )
    requests = validate_requests(specs).selectExpr(
        "calendar_id", "if(reason IS NULL, 'built', 'rejected') AS status"
    )
    return requests.join(totals, "calendar_id", "left").fillna(0)


def _build_storage_rows(specs: DataFrame, rules: DataFrame, shards: int) -> DataFrame:
    metadata_columns = {
        "edit_id": F.lit(None).cast("bigint"),
        "shard": calendar_shard(shards),
    }
    return build_calendars(specs, rules, calendar_shard(shards)).withColumns(
        metadata_columns
    )


def _fingerprint_inputs(specs: DataFrame, rules: DataFrame) -> str:
    """Return a fingerprint of the contents of both tables, independent of row order."""
    row_hash = "xxhash64(to_json(struct(*))) AS row_hash"
    hashes = specs.selectExpr(row_hash).union(rules.selectExpr(row_hash))
    return hashes.selectExpr(
        "concat_ws(':', count(*), hex(bit_xor(row_hash)))"
    ).first()[0]
