"""Parse point-of-sale export lines (`receipt_no|office_code|paid_on|amount|memo`) into receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.dates import date_from_key
from dayloom.operators.columns import with_columns_once
from dayloom.operators.revisions import get_latest_versions
from dayloom.policy import CALENDAR_SPAN, Span
from dayloom.sources import StoredTable, job_folder, read_table

_FIELDS = ["receipt_no", "office_code", "paid_on", "amount", "memo"]

# The feed uses three date formats (yyyyMMdd, yyyy-MM-dd, MM/dd/yyyy) and one amount format.
_YEAR_FIRST_PATTERN = r"\A([0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2})\z"
_MONTH_FIRST_PATTERN = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
_AMOUNT_PATTERN = r"\A-?[0-9]{1,8}(\.[0-9]{1,2})?\z"


def receipts_table(spark: SparkSession, warehouse: str) -> StoredTable:
    """Return the receipts table: one typed row per receipt number, from its latest valid line."""
    return StoredTable(spark, f"{warehouse}/receipts")


def receipt_quarantine_table(spark: SparkSession, warehouse: str) -> StoredTable:
    """Return the quarantine table: raw lines that were not loaded, each with its `status`."""
    return StoredTable(spark, f"{warehouse}/receipt_quarantine")


def receipt_feed_load(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load the receipt feed and return each line's status, with parsed values for loaded lines."""
    warehouse = warehouse or job_folder(spark, "receipts")
    load_receipts(read_table(spark, data_dir, "receipt_feed"), warehouse)
    return (
        receipts_table(spark, warehouse)
        .read()
        .withColumn("status", F.lit("loaded"))
        .unionByName(
            receipt_quarantine_table(spark, warehouse).read(), allowMissingColumns=True
        )
        .select("line_id", "status", "receipt_no", "paid_on", "date_key", "amount")
    )


def load_receipts(feed: DataFrame, warehouse: str, span: Span = CALENDAR_SPAN) -> None:
    """Overwrite the receipts and quarantine tables, routing each line to exactly one of them.

    A valid line is 'superseded' by a later valid line with the same receipt number. Quarantined
    lines come from an anti join on the unique `line_id`, which avoids skew from frequently repeated
    receipt numbers.
    """
    valid_lines = parse_lines(feed, span).filter("problem IS NULL")
    parsed_receipts = valid_lines.select("line_id", "file_name", *_FIELDS, "date_key")
    receipts = receipts_table(feed.sparkSession, warehouse)
    receipts.replace(get_latest_versions(parsed_receipts, ["receipt_no"], ["line_id"]))

    rejected_lines = parse_lines(
        feed.join(receipts.read(), "line_id", "left_anti"), span
    )
    receipt_quarantine_table(feed.sparkSession, warehouse).replace(
        rejected_lines.selectExpr(
            *feed.columns, "coalesce(problem, 'superseded') AS status"
        )
    )


def parse_lines(feed: DataFrame, span: Span = CALENDAR_SPAN) -> DataFrame:
    """Parse `raw_line` into five typed fields, and add `date_key` and `problem`.

    Malformed input never raises: `problem` holds the first validation error, or null if the line
    is valid. Quotes are treated as literal characters, and surrounding spaces are trimmed.
    """
    split_lines = with_columns_once(
        feed, {"_fields": F.split("raw_line", r"\|", len(_FIELDS) + 1)}
    )
    raw_fields = split_lines.withColumns(
        {
            name: F.trim(F.get("_fields", position))
            for position, name in enumerate(_FIELDS)
        }
    )
    date_text = F.col("paid_on")
    amount_text = F.col("amount")
    date_digits = F.when(
        date_text.rlike(_YEAR_FIRST_PATTERN), F.replace(date_text, F.lit("-"))
    ).when(
        date_text.rlike(_MONTH_FIRST_PATTERN),
        F.regexp_replace(date_text, _MONTH_FIRST_PATTERN, "$3$1$2"),
    )
    parsed_columns = {
        "date_key": date_digits.try_cast("int"),
        "_amount": F.when(amount_text.rlike(_AMOUNT_PATTERN), amount_text).try_cast(
            "decimal(10,2)"
        ),
    }
    validation_sql = f"""
        CASE
            WHEN _fields IS NULL OR size(_fields) != {len(_FIELDS)} THEN 'malformed'
            WHEN receipt_no = '' THEN 'malformed'
            WHEN receipt_no = 'receipt_no' THEN 'header'
            WHEN paid_on IS NULL THEN 'bad_date'
            WHEN amount IS NULL THEN 'bad_amount'
            WHEN date_key NOT BETWEEN {span.first:%Y%m%d} AND {span.last:%Y%m%d}
                THEN 'out_of_calendar'
        END"""
    return (
        with_columns_once(raw_fields, parsed_columns)
        .withColumns(
            {"paid_on": date_from_key(F.col("date_key")), "amount": F.col("_amount")}
        )
        .withColumn("problem", F.expr(validation_sql))
        .drop("_fields", "_amount")
    )
