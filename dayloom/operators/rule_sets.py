"""Expand holiday rules from any number of rule sets into holiday dates.

A rule table has a `rule_id`, a `rule_set_id` and the fields of `HolidayRule`. Rules with an unknown
kind or a missing or invalid field are skipped without an error. A rule also produces nothing in a
year where its date does not exist, such as February 29 or a fifth Monday.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.dates import SATURDAY, SUNDAY
from dayloom.functions.holidays import SUBSTITUTE_SUFFIX, HolidayRule, easter_sunday_sql
from dayloom.operators.columns import with_columns_once
from dayloom.operators.joins import lookup_join
from dayloom.operators.spine import repartition_for_fan_out
from dayloom.policy import SUPPORTED_SPAN, Span
from dayloom.sources.tables import SCHEMAS

VALID_VALUE_CONDITIONS = {
    "rule_month": "rule_month BETWEEN 1 AND 12",
    "rule_day": "rule_day BETWEEN 1 AND 31",
    "day_of_week": "day_of_week BETWEEN 1 AND 7",
    "nth": "nth BETWEEN -5 AND 5 AND nth != 0",
}

# The maximum distance between two dates. A larger shift can never produce a valid date.
_MAX_SHIFT_DAYS = (date.max - date.min).days


def build_rule_table(spark: SparkSession, rules: Sequence[HolidayRule]) -> DataFrame:
    """Build a rule table from `rules`, with sequential rule IDs and a null `rule_set_id`."""
    rows = [
        {"rule_id": rule_id, **asdict(rule)}
        for rule_id, rule in enumerate(rules, start=1)
    ]
    parsed = F.from_json(
        F.lit(json.dumps(rows)), f"array<struct<{SCHEMAS['holiday_rules']}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def expand_rules(rules: DataFrame, span: Span = SUPPORTED_SPAN) -> DataFrame:
    """Return the highest-priority holiday for each `rule_set_id` and holiday `dt` in `span`."""
    repartitioned = repartition_for_fan_out(
        rules, "rule_id", fan_out=max_dates_per_rule(span)
    )
    return resolve_conflicts(generate_rule_dates(repartitioned, span))


def with_rule_set_holidays(
    df: DataFrame, rules: DataFrame, name: str, span: Span = SUPPORTED_SPAN
) -> DataFrame:
    """Add the column `name` with the holiday name for each row's `rule_set_id` and `dt`.

    The join is null-safe, so rows with a null `rule_set_id` match rules without one, such as those
    from `build_rule_table`. A date outside `span` fails the query, since a null name would be
    indistinguishable from a non-holiday.
    """
    join_keys = ["rule_set_id", "dt"]
    holidays = expand_rules(rules, span).select(
        *join_keys, F.col("holiday_name").alias(name)
    )
    joined = lookup_join(
        df, holidays, join_keys, null_safe=True, fan_out=max_dates_per_rule(span)
    )
    error_message = F.expr(
        f"dt || ' lies outside the holidays of {span.first}..{span.last}'"
    )
    return joined.withColumn(
        name,
        F.when(~span.holds("dt"), F.raise_error(error_message)).otherwise(F.col(name)),
    )


def max_dates_per_rule(span: Span = SUPPORTED_SPAN) -> int:
    """Return an upper bound on a rule's dates in `span`: a holiday and a substitute per year."""
    return 2 * (span.last.year - span.first.year + 2)


def generate_rule_dates(rules: DataFrame, span: Span = SUPPORTED_SPAN) -> DataFrame:
    """Generate every holiday date `dt` in `span` for each rule, before conflict resolution.

    `actual_date` differs from `dt` only for substitute days, where it is the original weekend date.
    """
    rule_years = _explode_rule_years(_explode_shifts(rules), span)
    shifted_date = "if(NOT is_substitute OR dayofweek(origin) = only_on, date_add(origin, shift), NULL)"
    return (
        _with_base_date(rule_years)
        .selectExpr(
            "rule_set_id",
            "rule_id",
            "rule_kind",
            f"{shifted_date} AS dt",
            f"concat(holiday_name, if(is_substitute, '{SUBSTITUTE_SUFFIX}', '')) AS holiday_name",
            "is_substitute",
            "date_add(origin, if(is_substitute, 0, shift)) AS actual_date",
        )
        .filter(span.holds("dt"))
    )


def resolve_conflicts(rule_dates: DataFrame) -> DataFrame:
    """Deduplicate the output of `generate_rule_dates` to one row per rule set and date.

    Easter-based holidays take priority, then substitute days, then all others. Ties are broken by
    the lowest `rule_id`, except among substitutes, where the highest is used.
    """
    top_priority_sql = """
        min_by(
            struct(rule_id, holiday_name, is_substitute, actual_date),
            struct(
                CASE WHEN rule_kind = 'easter' THEN 0 WHEN is_substitute THEN 1 ELSE 2 END,
                if(is_substitute, ~rule_id, rule_id)
            )
        ) AS winner"""
    resolved = rule_dates.groupBy("rule_set_id", "dt").agg(F.expr(top_priority_sql))
    return resolved.select("rule_set_id", "dt", "winner.*")


def _explode_shifts(rules: DataFrame) -> DataFrame:
    """Explode each rule into one row for the holiday and one per configured substitute day.

    `shift` is the offset in days from the rule's base date. A substitute applies only in years when
    the base date falls on weekday `only_on`. Invalid values are set to null and produce no date
    downstream.
    """
    shifts_sql = f"""
        stack(3,
            false, NULL, if(rule_kind = 'easter', easter_offset, 0),
            true, {SATURDAY}, if(rule_kind = 'fixed' AND sat_shift != 0, sat_shift, NULL),
            true, {SUNDAY}, if(rule_kind = 'fixed' AND sun_shift != 0, sun_shift, NULL)
        ) AS (is_substitute, only_on, shift)"""
    return rules.selectExpr(
        f"* EXCEPT ({', '.join(VALID_VALUE_CONDITIONS)})",
        *(
            f"if({condition}, {name}, NULL) AS {name}"
            for name, condition in VALID_VALUE_CONDITIONS.items()
        ),
        shifts_sql,
    ).filter(f"abs(bigint(shift)) <= {_MAX_SHIFT_DAYS}")


def _explode_rule_years(shifts: DataFrame, span: Span) -> DataFrame:
    """Explode each rule into the years when it is active and its shifted date may be in `span`."""
    # Start a year early: the first matching weekday from a late December date can be in January.
    start_year = f"greatest(year(date_sub(DATE '{span.first}', shift)) - 1, first_year, {date.min.year})"
    end_year = (
        f"least(year(date_sub(DATE '{span.last}', shift)), last_year, {date.max.year})"
    )
    years = f"if({start_year} <= {end_year}, sequence({start_year}, {end_year}), NULL)"
    return shifts.selectExpr("*", f"explode({years}) AS year")


def _with_base_date(rule_years: DataFrame) -> DataFrame:
    """Add `origin`: the rule's unshifted date in `year`, or null if that date does not exist."""
    month_start = "make_date(year, rule_month, 1)"
    month_length = f"day(last_day({month_start}))"
    # The nth weekday falls in the nth seven-day block, counted from either end of the month.
    earliest_day = f"""
        CASE
            WHEN rule_kind != 'nth_weekday' THEN if(rule_day <= {month_length}, rule_day, NULL)
            WHEN nth > 0 THEN 7 * nth - 6
            ELSE {month_length} + 7 * nth + 1
        END"""
    first_weekday = "date_add(earliest, pmod(day_of_week - dayofweek(earliest), 7))"
    base_date = f"""
        CASE rule_kind
            WHEN 'fixed' THEN earliest
            WHEN 'weekday_from' THEN {first_weekday}
            WHEN 'nth_weekday' THEN if(month({first_weekday}) = rule_month, {first_weekday}, NULL)
            WHEN 'easter' THEN {easter_sunday_sql("year")}
        END"""
    rule_years = rule_years.selectExpr(
        "*", f"date_add({month_start}, {earliest_day} - 1) AS earliest"
    )
    return with_columns_once(rule_years, {"origin": base_date})
