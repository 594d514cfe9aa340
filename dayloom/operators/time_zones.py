"""Convert timestamps from the warehouse time zone to each event's local time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.functions.dates import date_key, week_start
from dayloom.operators.columns import with_columns_once
from dayloom.operators.joins import lookup_join
from dayloom.operators.spine import repartition_for_fan_out
from dayloom.policy import SUPPORTED_SPAN, WAREHOUSE_UTC_OFFSET
from dayloom.sources import materialize

# The JVM also accepts offsets, abbreviations and SystemV/ zones, which are not IANA location names.
_IANA_ZONE_PATTERN = r"\A(?!SystemV/)[A-Za-z]+(/[A-Za-z0-9_+-]+)+\z"
_SUPPORTED_WEEKS = SUPPORTED_SPAN.days // 7 + 1


def with_local_time(
    df: DataFrame,
    column: str,
    zone_col: str,
    zones: DataFrame | None = None,
    source_tz: str = WAREHOUSE_UTC_OFFSET,
) -> DataFrame:
    """Add `local_time`, `local_date_key` and `day_shift` for a naive timestamp in `source_tz`.

    All three are null unless `zone_col` holds an exact IANA name of the form Area/Location.

    Spark parses both zone names for every row it converts, which is ten times slower than adding an
    offset. To avoid this, pass the expected values of `zone_col` as `zones`. Their offsets are
    precomputed per week, and only rows in other zones or in weeks with an offset transition fall
    back to per-row conversion. The result is the same either way.
    """
    local_time = F.convert_timezone(
        F.lit(source_tz), _zone_or_null(F.col(zone_col)), column
    )
    source_df = df
    if zones is not None:
        with_week = df.withColumn("_week", week_start(F.to_date(column)))
        offsets = materialize(
            _build_weekly_offsets(zones, zone_col, source_tz), "zone-offsets"
        )
        source_df = lookup_join(with_week, offsets, [zone_col, "_week"])
        local_time = F.coalesce(F.col(column) + F.col("_offset"), local_time)
    return (
        source_df.withColumn("local_time", local_time)
        .withColumn("local_date_key", date_key("local_time"))
        .withColumn("day_shift", F.datediff("local_time", column))
        .drop("_week", "_offset")
    )


def _build_weekly_offsets(zones: DataFrame, zone_col: str, source_tz: str) -> DataFrame:
    """Return each zone's `_offset` from `source_tz` per supported week, null in transition weeks."""

    def offset_at(days: Column) -> Column:
        midnight = F.date_add("_week", days).cast("timestamp_ntz")
        return F.convert_timezone(F.lit(source_tz), F.col("_zone"), midnight) - midnight

    start, end = SUPPORTED_SPAN.ends()
    weeks = F.sequence(week_start(start), end, F.expr("INTERVAL 7 DAYS"))
    offsets = F.array_distinct(F.transform(F.sequence(F.lit(0), F.lit(7)), offset_at))
    return (
        repartition_for_fan_out(
            zones.select(zone_col), zone_col, fan_out=_SUPPORTED_WEEKS
        )
        .distinct()
        .transform(with_columns_once, {"_zone": _zone_or_null(F.col(zone_col))})
        .withColumn("_week", F.explode(weeks))
        .transform(with_columns_once, {"_offsets": offsets})
        .select(
            zone_col,
            "_week",
            F.expr("if(size(_offsets) = 1, _offsets[0], NULL) AS _offset"),
        )
    )


def _zone_or_null(zone_name: Column) -> Column:
    sample_timestamp_parts = [F.lit(part) for part in (2000, 1, 1, 0, 0, 0)]
    is_known_zone = F.isnotnull(
        F.try_make_timestamp(*sample_timestamp_parts, zone_name)
    )
    return F.when(zone_name.rlike(_IANA_ZONE_PATTERN) & is_known_zone, zone_name)
