"""Defaults and validation for date dimension requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom import policy
from dayloom.operators.spine import explode_days, repartition_for_fan_out
from dayloom.policy import SUPPORTED_SPAN
from dayloom.sizing import estimate_task_count

_DEFAULTS = {
    "start_date": policy.DEFAULT_START,
    "num_years": policy.DEFAULT_YEARS,
    "fiscal_start_month": policy.FISCAL_START_MONTH,
    "period_length": policy.PAY_PERIOD_DAYS,
    "period_anchor": policy.PAY_PERIOD_ANCHOR,
}
_MAX_YEARS = SUPPORTED_SPAN.last.year - SUPPORTED_SPAN.first.year + 1


def validate_requests(specs: DataFrame) -> DataFrame:
    """Fill null parameters with their defaults, and add an inclusive `end_date` and a `reason`.

    `reason` identifies the validation failure and is null for valid requests.
    """
    # Check the range first so that a large num_years cannot overflow.
    end_date_sql = f"""
        CASE WHEN num_years BETWEEN 1 AND {_MAX_YEARS}
            THEN date_sub(add_months(start_date, 12 * num_years), 1)
        END"""
    reason_sql = f"""
        CASE
            WHEN num_years < 1 THEN 'no_years'
            WHEN period_length < 1 THEN 'bad_period_length'
            WHEN fiscal_start_month NOT BETWEEN 1 AND 12 THEN 'bad_fiscal_start_month'
            WHEN start_date < DATE '{SUPPORTED_SPAN.first}' THEN 'starts_too_early'
            WHEN end_date IS NULL OR end_date > DATE '{SUPPORTED_SPAN.last}' THEN 'ends_too_late'
        END"""
    filled_columns = {
        name: F.coalesce(name, F.lit(default)) for name, default in _DEFAULTS.items()
    }
    return (
        specs.withColumns(filled_columns)
        .withColumn("end_date", F.expr(end_date_sql))
        .withColumn("reason", F.expr(reason_sql))
    )


def valid_requests(specs: DataFrame) -> DataFrame:
    """Return the valid requests, with defaults applied and `end_date` added."""
    return validate_requests(specs).filter("reason IS NULL").drop("reason")


def rejected_requests(specs: DataFrame) -> DataFrame:
    """Return the invalid requests with their original values and a rejection `reason`."""
    validated = validate_requests(specs.withColumn("_as_made", F.struct("*")))
    return validated.filter("reason IS NOT NULL").select("_as_made.*", "reason")


def explode_request_days(
    specs: DataFrame, range_key: Column | None = None
) -> DataFrame:
    """Return one row per valid request and date `dt`, partitioned by `calendar_id`.

    A calendar has at most 73,049 days, so no request can overload a task, and windows and
    aggregations by calendar need no further shuffle. If `range_key` is given, requests are
    range-partitioned by that expression and `calendar_id` instead.
    """
    requests = valid_requests(specs)
    days = policy.CALENDAR_SPAN.days
    if range_key is None:
        requests = repartition_for_fan_out(requests, "calendar_id", fan_out=days)
    else:
        requests = requests.repartitionByRange(
            estimate_task_count(requests, days), range_key, "calendar_id"
        )
    return explode_days(requests, "start_date", "end_date")
