"""Pre-build checks: a holiday rule audit and a dry run of calendar corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.dates import date_from_key, is_weekend
from dayloom.functions.holidays import RULE_FIELDS
from dayloom.operators.dimension import with_requested_holidays
from dayloom.operators.requests import valid_requests
from dayloom.operators.revisions import get_latest_versions
from dayloom.operators.rule_sets import (
    VALID_VALUE_CONDITIONS,
    max_dates_per_rule,
    generate_rule_dates,
)
from dayloom.operators.spine import repartition_for_fan_out
from dayloom.plans.calendars.corrections import DAY_KEY, EDIT_ORDER, validate_edits
from dayloom.plans.calendars.requested import holiday_rule_expansion
from dayloom.sources import read_table


def holiday_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holiday rule's validation status and its usage in the requested calendars.

    An invalid rule never fails a build; its holiday is silently omitted. `status` identifies such
    rules: 'unknown_kind', 'bad_field' (a required field is null or invalid), 'never_falls' (matches
    no date from 1900 to 2099), otherwise 'ok'. `calendar_count` and `holiday_count` count the
    calendars and days on which the rule applies after resolving precedence.
    """
    rules = read_table(spark, data_dir, "holiday_rules")
    rule_date_ranges = (
        generate_rule_dates(
            repartition_for_fan_out(rules, "rule_id", fan_out=max_dates_per_rule())
        )
        .groupBy("rule_id")
        .agg(F.min("dt").alias("first_date"), F.max("dt").alias("last_date"))
    )
    usage = (
        holiday_rule_expansion(spark, data_dir)
        .groupBy("rule_id")
        .agg(
            F.count_distinct("calendar_id").alias("calendar_count"),
            F.count("*").alias("holiday_count"),
        )
    )
    valid_fields_sql = " OR ".join(
        " AND ".join(
            [
                f"rule_kind = '{kind}'",
                *(
                    VALID_VALUE_CONDITIONS.get(field, f"{field} IS NOT NULL")
                    for field in fields
                ),
            ]
        )
        for kind, fields in RULE_FIELDS.items()
    )
    status = (
        F.when(~F.col("rule_kind").isin(*RULE_FIELDS), "unknown_kind")
        .when(F.expr(f"({valid_fields_sql}) IS NOT TRUE"), "bad_field")
        .when(F.isnull("first_date"), "never_falls")
        .otherwise("ok")
    )
    return (
        rules.join(rule_date_ranges, "rule_id", "left")
        .join(usage, "rule_id", "left")
        .select(
            "rule_id",
            "rule_set_id",
            status.alias("status"),
            "first_date",
            "last_date",
            F.zeroifnull("calendar_count").alias("calendar_count"),
            F.zeroifnull("holiday_count").alias("holiday_count"),
        )
    )


def calendar_edit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how corrections would change each calendar's holidays and business days.

    These changes affect due dates and pay, so review this dry run before applying them. Only the
    edited days are evaluated; no calendar is built.
    """
    calendars = valid_requests(read_table(spark, data_dir, "calendar_specs")).select(
        "calendar_id", "rule_set_id", "start_date", "end_date"
    )
    edits = validate_edits(read_table(spark, data_dir, "calendar_edits"), calendars)
    edited_days = get_latest_versions(
        edits.filter("reason IS NULL"), DAY_KEY, EDIT_ORDER
    ).select(
        "calendar_id",
        "rule_set_id",
        date_from_key(F.col("date_key")).alias("dt"),
        F.struct("is_holiday", "holiday_name").alias("edited"),
    )
    business_day_delta = F.when(is_weekend("dt"), 0).otherwise(
        F.expr("int(is_holiday) - int(edited.is_holiday)")
    )
    is_renamed_sql = (
        "is_holiday AND edited.is_holiday AND NOT holiday_name <=> edited.holiday_name"
    )
    return (
        with_requested_holidays(
            edited_days, read_table(spark, data_dir, "holiday_rules")
        )
        .groupBy("calendar_id")
        .agg(
            F.count("*").alias("days_edited"),
            F.expr("count_if(edited.is_holiday AND NOT is_holiday) AS holidays_added"),
            F.expr(
                "count_if(is_holiday AND NOT edited.is_holiday) AS holidays_removed"
            ),
            F.expr(f"count_if({is_renamed_sql}) AS holidays_renamed"),
            F.sum(business_day_delta).alias("business_day_change"),
        )
    )
