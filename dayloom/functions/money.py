"""Exact sums and proration of money and hours. Ties round away from zero (HALF_UP)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(20,2)"
HOURS_TYPE = "decimal(18,2)"


def total(amount: Column | str, data_type: str = MONEY_TYPE) -> Column:
    """Sum `amount`, treating nulls as 0, and round once to `data_type`."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(data_type)


def prorate(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Return `amount * numerator / denominator`, rounded to the cent.

    `denominator` must be positive. Uses integer cents to avoid the intermediate rounding of
    decimal division.
    """
    cents = F.abs(amount * 100).cast("bigint")
    rounded_cents = F.call_function(
        "div", cents * numerator * 2 + denominator, denominator * 2
    )
    return F.when(amount < 0, -rounded_cents).otherwise(rounded_cents) * F.expr("0.01")
