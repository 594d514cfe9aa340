"""Primary key, not-null and string length constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from dayloom.functions.dates import date_from_key

_MIN_EIGHT_DIGIT_KEY = 10_000_000


class ConstraintViolation(ValueError):
    """Raised when a table violates its constraints."""


@dataclass(frozen=True)
class Constraints:
    """Data quality constraints for a table.

    `key` must be unique among rows with no null key column. `not_null` columns are required.
    `date_keys` columns must hold valid eight-digit yyyymmdd dates. `widths` sets maximum string
    lengths in Unicode code points, including spaces. Nulls pass the last two checks.
    """

    key: Sequence[str] = ()
    not_null: Sequence[str] = ()
    date_keys: Sequence[str] = ()
    widths: Mapping[str, int] = field(default_factory=dict)

    def first_broken_rule(self) -> Column:
        """Return the name of the first row-level rule that each row violates, or null."""
        return _first_violation(self._null_rules() | self._value_rules())

    def enforce(self, df: DataFrame) -> None:
        """Raise `ConstraintViolation` with an example if any row violates a rule.

        Not-null checks use a separate filter, which Parquet can evaluate from its null count
        statistics without reading the columns.
        """
        violations = [
            df.filter(reduce(or_, rules.values())).select(
                _first_violation(rules), *self.key
            )
            for rules in (self._null_rules(), self._value_rules())
            if rules
        ]
        if self.key and not self._is_key_proven_by_masks(df):
            key_counts = (
                df.filter(self._has_key())
                .groupBy(*self.key)
                .agg(F.expr("count(*) AS _rows"))
            )
            violations.append(
                key_counts.filter("_rows > 1").select(F.lit("primary_key"), *self.key)
            )
        if not violations:
            return
        example = (
            reduce(DataFrame.union, violations)
            .selectExpr("any_value(struct(*))")
            .first()[0]
        )
        if example is not None:
            rule_name, *key_values = example
            location = (
                f" at {dict(zip(self.key, key_values, strict=True))}"
                if key_values
                else ""
            )
            raise ConstraintViolation(f"{rule_name} is violated{location}")

    def report(self, df: DataFrame, row_id: str) -> DataFrame:
        """Return one row per rule: `rule_name`, `violations`, `rows_checked` and `first_<row_id>`.

        `row_id` names a unique column, and `first_<row_id>` is its minimum among the violating rows.
        For a duplicate key, every row except the one with the lowest ID counts as a violation.
        """
        rules = self._null_rules() | self._value_rules()
        agg_exprs = [
            F.count("*").alias("rows_checked"),
            F.count_if(self._has_key()).alias("keyed"),
        ]
        report_entries = []
        for i, (name, is_violated) in enumerate(rules.items()):
            agg_exprs.append(F.count_if(is_violated).alias(f"count_{i}"))
            agg_exprs.append(
                F.min(F.when(is_violated, F.col(row_id))).alias(f"first_{i}")
            )
            report_entries.append((name, f"count_{i}", f"first_{i}"))
        totals = df.agg(*agg_exprs)

        if self.key:
            combined = totals.unionByName(
                self._key_totals(df, row_id), allowMissingColumns=True
            )
            totals = combined.agg(
                *(F.max(name).alias(name) for name in combined.columns)
            )
            report_entries.append(
                ("primary_key", "keyed - distinct_keys", "first_repeat")
            )

        rows = [
            F.struct(
                F.lit(name).alias("rule_name"),
                F.expr(count_sql).alias("violations"),
                "rows_checked",
                F.col(first_id_col).alias(f"first_{row_id}"),
            )
            for name, count_sql, first_id_col in report_entries
        ]
        return totals.select(F.inline(F.array(*rows)))

    def _null_rules(self) -> dict[str, Column]:
        return {f"{name}_not_null": F.isnull(name) for name in self.not_null}

    def _value_rules(self) -> dict[str, Column]:
        rules = {}
        for name in self.date_keys:
            key = F.col(name)
            is_invalid_date = F.isnotnull(key) & F.isnull(date_from_key(key))
            rules[f"{name}_is_date"] = (key < _MIN_EIGHT_DIGIT_KEY) | is_invalid_date
        for name, max_length in self.widths.items():
            rules[f"{name}_width"] = F.length(name) > max_length
        return rules

    def _key_totals(self, df: DataFrame, row_id: str) -> DataFrame:
        # Spark also applies the rank limit before the shuffle, so each task shuffles at most two
        # rows per key regardless of the number of duplicates.
        row_number = F.row_number().over(Window.partitionBy(*self.key).orderBy(row_id))
        ranked = df.filter(self._has_key()).select(row_id, row_number.alias("_place"))
        return ranked.filter("_place <= 2").agg(
            F.count_if(F.expr("_place = 1")).alias("distinct_keys"),
            F.min(F.when(F.expr("_place = 2"), F.col(row_id))).alias("first_repeat"),
        )

    def _is_key_proven_by_masks(self, df: DataFrame) -> bool:
        """Return whether the last key column is an integer and bitmasks show the key is unique.

        Each mask covers 64 values, so date keys shuffle one or two rows per month, not one per day.
        """
        *prefix_cols, last_col = self.key
        if not isinstance(df.schema[last_col].dataType, IntegralType):
            return False
        has_duplicates_sql = f"count(*) > bit_count(bit_or(shiftleft(1L, int(`{last_col}` & 63)))) AS _repeats"
        buckets = df.filter(self._has_key()).groupBy(
            *prefix_cols, F.shiftright(last_col, 6)
        )
        return buckets.agg(F.expr(has_duplicates_sql)).filter("_repeats").isEmpty()

    def _has_key(self) -> Column:
        return F.expr(
            " AND ".join(["true", *(f"`{name}` IS NOT NULL" for name in self.key)])
        )


def _first_violation(rules: Mapping[str, Column]) -> Column:
    """Return the first violated rule's name, or null. `rules` maps names to violation conditions."""
    names = [F.when(is_violated, name) for name, is_violated in rules.items()]
    return F.coalesce(*names, F.lit(None).cast("string")).alias("rule_name")
