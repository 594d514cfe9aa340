"""Input table schemas and readers. Explicit schemas avoid schema inference at planning time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # One row per date dimension request.
    "calendar_specs": """
        calendar_id bigint, calendar_name string, start_date date, num_years int,
        fiscal_start_month int, period_length int, period_anchor date, rule_set_id bigint""",
    # One row per annual local holiday rule.
    "holiday_rules": """
        rule_id bigint, rule_set_id bigint, holiday_name string, rule_kind string, rule_month int,
        rule_day int, day_of_week int, nth int, easter_offset int, sat_shift int, sun_shift int,
        first_year int, last_year int""",
    # One row per manual correction to a calendar day.
    "calendar_edits": """
        edit_id bigint, calendar_id bigint, date_key int, is_holiday boolean, holiday_name string,
        week_type string, edited_at timestamp_ntz""",
    # One row per service office.
    "offices": """
        office_id bigint, office_code string, office_name string, district string,
        time_zone string, rule_set_id bigint, fiscal_start_month int""",
    # One row per ingested office visit record. Rows with the same visit_id are duplicates.
    "visits": """
        visit_id bigint, office_id bigint, person_id bigint, arrived_at timestamp_ntz,
        channel string, service_code string, wait_seconds int, fee decimal(10,2), note string,
        loaded_at timestamp_ntz""",
    # One row per employment term.
    "employees": """
        employee_id bigint, office_id bigint, hired_on date, left_on date,
        weekly_hours decimal(5,2), hourly_rate decimal(7,2), period_length int,
        period_anchor date""",
    # One row per time entry revision. Rows with the same entry_id and revision are duplicates.
    "timesheets": """
        entry_id bigint, revision int, employee_id bigint, work_date date,
        hours_worked decimal(5,2), pay_code string, is_void boolean, submitted_at timestamp_ntz""",
    # One row per booked absence.
    "leave_spans": """
        leave_id bigint, employee_id bigint, leave_type string, starts_on date, ends_on date""",
    # One row per back-office case.
    "service_cases": """
        case_id bigint, office_id bigint, case_type string, opened_at timestamp_ntz,
        closed_at timestamp_ntz, target_days int, after_case_id bigint""",
    # One row per prepaid permit.
    "permits": """
        permit_id bigint, office_id bigint, valid_from date, valid_to date, fee decimal(10,2)""",
    # One row per raw line of a point-of-sale export file.
    "receipt_feed": "line_id bigint, file_name string, raw_line string",
    # One row per sales order.
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    # One row per shipped sales order line item.
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string,
        l_linestatus string, l_shipdate timestamp_ntz""",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `input_dir` using the schema of `table_name`."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)
