"""Every job with an exact result matches its DuckDB cross-check query."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from dayloom.crosscheck import build_crosscheck_sql, find_sql_files
from dayloom.jobs import JOBS
from tests.support import assert_same_table, get_executed_plan, run_sql, settings

EXACT_JOBS = [name for name in JOBS if name in find_sql_files()]
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
]


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        extra_datasets = (
            ["sample_data", "empty_data"]
            if metafunc.config.getoption("--all-data")
            else []
        )
        metafunc.parametrize("tables", ["awkward_data", *extra_datasets])


def assert_job_matches_sql(spark, job_name, data_dir):
    """Assert that the job matches its cross-check query and uses no unscalable operators.

    Checks the physical plans of the result and of every intermediate Parquet write.
    """
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", spy_write):
        result = JOBS[job_name](spark, data_dir)
    assert_same_table(result, run_sql(build_crosscheck_sql(job_name), data_dir))
    plans.append(get_executed_plan(result))
    assert [
        operator
        for operator in UNSCALABLE_OPERATORS
        if any(operator in plan for plan in plans)
    ] == []


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql(spark, request, name, tables):
    assert_job_matches_sql(spark, name, request.getfixturevalue(tables))


@pytest.mark.parametrize(
    "name",
    [
        "custom_periods",
        "observed_period_bounds",
        "holiday_rule_expansion",
        "local_holiday_tagging",
    ],
)
def test_job_matches_sql_with_auto_broadcast_disabled(spark, awkward_data, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_job_matches_sql(spark, name, awkward_data)


@pytest.mark.parametrize(
    "name", ["top_n_numbered", "constraint_report", "fiscal_rollup"]
)
def test_job_matches_sql_regardless_of_partitioning(spark, samples, name):
    small_partitions_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with settings(spark, small_partitions_conf):
        assert_job_matches_sql(spark, name, str(samples / "sf0.1"))


@pytest.mark.parametrize(
    ("scale", "orders", "revenue"),
    [
        ("sf0.001", 60, "16101576.68"),
        ("sf0.01", 551, "133948391.84"),
        ("sf0.1", 5516, "1367490793.02"),
    ],
)
def test_fiscal_quarter_revenue_on_sample_data(spark, samples, scale, orders, revenue):
    quarters = sorted(
        JOBS["fiscal_quarter_revenue"](spark, str(samples / scale)).collect()
    )
    first = quarters[0]
    assert len(quarters) == 27
    assert (first[0], first[1], str(first[2])) == ("FY1994-95 QTR4", orders, revenue)


def test_only_approximate_and_model_jobs_lack_sql():
    modules = {
        JOBS[name].__module__
        for name in JOBS.keys() - EXACT_JOBS
        if "approx" not in name
    }
    assert all(module.startswith("dayloom.plans.models.") for module in modules)
