"""Tests for sketch-based estimates against exact results."""

from shutil import copytree

import duckdb
import pytest

from dayloom.jobs import JOBS
from tests.support import query, collect_sorted_rows


@pytest.fixture(scope="module")
def crowded_data(spark, awkward_data, tmp_path_factory):
    """Generate visits whose daily visitor cardinality is too high for sketches to stay exact."""
    output_dir = tmp_path_factory.mktemp("crowded")
    copytree(awkward_data, output_dir, dirs_exist_ok=True)
    duckdb.sql("""
        SELECT
            range AS visit_id,
            nullif(range % 3, 0) AS office_id,
            (hash(range) % 150000)::BIGINT AS person_id,
            TIMESTAMP '2020-03-10' + to_days((range % 41)::INT) AS arrived_at,
            (hash(-range) % 100000)::INT AS wait_seconds
        FROM range(300000)
    """).write_parquet(str(output_dir / "visits.parquet"))
    return str(output_dir)


@pytest.fixture(params=["awkward_data", "crowded_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close(estimates, exact_counts):
    assert estimates.keys() == exact_counts.keys()
    for key, count in exact_counts.items():
        assert abs(estimates[key] - count) <= max(0.05 * count, 2), key
        assert (estimates[key] == 0) == (count == 0), key


def test_visitors_by_period(spark, data_dir):
    exact_rows = query(
        """
        SELECT office_id, grain, period_start, count(DISTINCT person_id) AS visitors
        FROM (
            SELECT
                office_id,
                person_id,
                unnest(['week', 'pay_period', 'fiscal_quarter', 'fiscal_year']) AS grain,
                unnest([
                    week_start, pay_period_start, quarter_start, make_date(fiscal_year - 1, 4, 1)
                ]) AS period_start
            FROM unique_visits JOIN standard_calendar USING (dt)
            WHERE person_id IS NOT NULL
        )
        GROUP BY ALL
        """,
        data_dir,
        uses="unique_visits, standard_calendar",
    )
    estimates = collect_sorted_rows(JOBS["approx_visitors_by_period"](spark, data_dir))
    assert len(estimates) == len(exact_rows)
    assert_close(
        {row[:3]: row[3] for row in estimates},
        {tuple(row.values())[:3]: row["visitors"] for row in exact_rows},
    )


def test_rolling_visitors(spark, data_dir):
    exact_rows = query(
        """
        SELECT
            days.dt,
            count(DISTINCT person_id) FILTER (seen.dt > days.dt - 28) AS visitors_28d,
            count(DISTINCT person_id) FILTER (seen.dt >= make_date(fiscal_year - 1, 4, 1))
                AS visitors_fiscal_to_date
        FROM reporting_days AS days
        LEFT JOIN unique_visits AS seen
            ON seen.dt BETWEEN least(days.dt - 27, make_date(fiscal_year - 1, 4, 1)) AND days.dt
        GROUP BY ALL
        """,
        data_dir,
        uses="unique_visits, reporting_days",
    )
    estimates = JOBS["approx_rolling_visitors"](spark, data_dir).collect()
    assert len(estimates) == 2922
    for column in ("visitors_28d", "visitors_fiscal_to_date"):
        assert_close(
            *(
                {row["dt"]: row[column] for row in rows}
                for rows in (estimates, exact_rows)
            )
        )


def test_wait_percentiles(spark, data_dir):
    groups = query(
        """
        SELECT
            office_id,
            fiscal_year,
            if(is_holiday, 'holiday', if(is_weekend, 'weekend', 'business')),
            list(wait_seconds) AS waits
        FROM unique_visits JOIN standard_calendar USING (dt)
        WHERE wait_seconds >= 0
        GROUP BY ALL
        """,
        data_dir,
        uses="unique_visits, standard_calendar",
    )
    waits_by_group = {tuple(group.values())[:3]: group["waits"] for group in groups}
    estimates = collect_sorted_rows(JOBS["approx_wait_percentiles"](spark, data_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        waits = waits_by_group[row[:3]]
        assert row[3] == len(waits)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            assert estimate in waits
            assert sum(wait < estimate for wait in waits) <= (quantile + 0.005) * len(
                waits
            )
            assert sum(wait <= estimate for wait in waits) >= (quantile - 0.005) * len(
                waits
            )
