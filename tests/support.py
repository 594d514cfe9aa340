"""Helpers for building small test tables and comparing job results against DuckDB."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dayloom.crosscheck import resolve_uses
from dayloom.sources import SCHEMAS

day = date.fromisoformat


def date_range(start_date: date, end_date: date) -> list[date]:
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def make_arrow_table(schema: str, rows: Sequence) -> pa.Table:
    """Build an Arrow table from tuples of all columns, or dicts where missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Sequence) -> DataFrame:
    """Build a DataFrame from `rows`. `schema` is a DDL string or the name of an input table."""
    ddl = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(ddl, rows), StructType.fromDDL(ddl))


def write_tables(data_dir: Path, tables: Mapping[str, Sequence]) -> str:
    """Write all input tables to `data_dir` as Parquet. Those not in `tables` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = (tuple(row) for row in (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def query(sql: str, data_dir: str, uses: str) -> list[dict]:
    """Run a DuckDB query that may reference the library's SQL relations listed in `uses`."""
    return run_sql(resolve_uses(f"-- uses: {uses}\n{sql}"), data_dir).to_pylist()


def assert_same_table(result_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual = result_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    exact_columns = [
        column.name for column in actual.schema if not pa.types.is_floating(column.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if not all(actual[name].equals(expected[name]) for name in exact_columns):
        actual_counts, expected_counts = (
            Counter(zip(*table.select(exact_columns).to_pydict().values(), strict=True))
            for table in (actual, expected)
        )
        raise AssertionError(
            f"{exact_columns}\nunexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"
        )
    for name in set(actual.schema.names) - set(exact_columns):
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-12
        )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
