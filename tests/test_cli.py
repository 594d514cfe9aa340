"""Tests for the command-line interface."""

import csv

import pytest

from dayloom import cli
from dayloom.jobs import JOBS
from dayloom.streaming.visits import read_enriched_visits
from tests.support import make_df


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_readme_mentions_every_job(pytestconfig):
    readme = (pytestconfig.rootpath / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_run_writes_output_and_does_not_overwrite(spark, sample_data, tmp_path):
    command = ["run", "fiscal_quarter_revenue", "--data", sample_data]
    command += ["--output", f"{tmp_path}/out"]
    cli.main(command)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        cli.main(command)
    assert spark.read.parquet(f"{tmp_path}/out").count() == 27


def test_run_passes_options_to_job(spark, awkward_data, tmp_path):
    options = ["--set", "span=2024-02-28..2024-03-01", "--output", f"{tmp_path}/out"]
    cli.main(["run", "calendar_grid", "--data", awkward_data, *options])
    assert spark.read.parquet(f"{tmp_path}/out").count() == 11 * 3


@pytest.mark.parametrize(
    ("options", "message"),
    [
        (["--warehouse", "somewhere"], "no option warehouse"),
        (["--set", "span=2024-03-01"], "cannot use span"),
    ],
)
def test_run_rejects_invalid_job_options(options, message):
    with pytest.raises(SystemExit, match=message):
        cli.main(["run", "calendar_grid", "--data", "anywhere", *options])


def test_rebuild_writes_audit_report(spark, samples, warehouse, tmp_path):
    options = [
        "--warehouse",
        warehouse,
        "--shards",
        "2",
        "--output",
        f"{tmp_path}/audit",
    ]
    cli.main(["rebuild", "--data", str(samples / "sf0.001"), *options])
    audit_rows = spark.read.parquet(f"{tmp_path}/audit").collect()
    assert audit_rows and all(
        (row.status == "built") == (row.day_count > 0) for row in audit_rows
    )


def test_stream_rerun_is_idempotent(spark, warehouse, tmp_path):
    make_df(spark, "visits", [{"visit_id": 1}]).write.parquet(f"{tmp_path}/inbox")
    command = [
        "stream",
        "enriched_visits",
        "--inbox",
        f"{tmp_path}/inbox",
        "--folder",
        warehouse,
    ]
    cli.main(command)
    cli.main(command)
    assert read_enriched_visits(spark, warehouse).count() == 1


def test_calendar_csv_preserves_label_whitespace(tmp_path):
    options = ["--years", "1", "--fiscal-start-month", "7", "--format", "csv"]
    cli.main(["calendar", *options, "--output", f"{tmp_path}/out"])
    (path,) = tmp_path.glob("out/*.csv")
    rows = list(csv.DictReader(path.read_text().splitlines()))
    assert len(rows) == 365
    assert (rows[0]["week_label"], rows[0]["fiscal_month"]) == ("Dec 26 - Jan  1 ", "7")
