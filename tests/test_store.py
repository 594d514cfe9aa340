"""Tests for stored tables and job working directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from dayloom import Constraints, ConstraintViolation, StoredTable, build_calendar
from dayloom.operators.upserts import add_to_totals
from dayloom.sources import job_folder
from dayloom.sources.files import Folder
from tests.support import assert_same_table, day, make_df, collect_sorted_rows, settings

JANUARY = day("2024-01-01")
FEBRUARY = day("2024-02-01")


@pytest.fixture
def table(spark, warehouse):
    return StoredTable(spark, warehouse, partition_by="month")


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "month date, id int", values)


def test_replace_is_idempotent_and_round_trips_data(spark, warehouse):
    calendar_df = build_calendar(spark)
    table = StoredTable(spark, warehouse)
    table.replace(calendar_df)
    table.replace(calendar_df)
    assert_same_table(table.read(), calendar_df.toArrow())


def test_external_readers_do_not_see_stale_versions(spark, table, rows):
    table.replace(rows((JANUARY, 1)))
    table.replace(rows((JANUARY, 2)))
    with pytest.raises(AnalysisException):
        spark.read.parquet(table.path)
    table.create_view("months")
    assert collect_sorted_rows(spark.sql("SELECT * FROM months")) == [(JANUARY, 2)]
    assert collect_sorted_rows(spark.read.parquet(*table.live_folders())) == [(2,)]


def test_missing_table_has_no_progress_and_raises_on_read(table):
    assert not table.exists() and table.progress() is None
    with pytest.raises(FileNotFoundError):
        table.read()


def test_new_reader_finds_latest_commit(spark, table, rows):
    for commit_number in range(1, 10):
        table.append(rows(), progress=commit_number)
        assert StoredTable(spark, table.path).progress() == commit_number


def test_empty_table_preserves_schema(table, rows):
    table.replace(rows())
    assert (table.read().dtypes, table.read().count()) == (rows().dtypes, 0)


def test_only_specified_partitions_are_replaced(table, rows):
    table.replace(rows((JANUARY, 1), (FEBRUARY, 2), (None, 3)), progress="first")
    before_df = table.read()
    january_files = table.read([JANUARY]).inputFiles()
    table.replace_partitions([FEBRUARY, None], rows((None, 4)))
    assert collect_sorted_rows(table.read()) == [(None, 4), (JANUARY, 1)]
    assert table.read([JANUARY]).inputFiles() == january_files
    assert (before_df.count(), table.progress()) == (3, "first")
    unused_partitions = [Path(folder).name for folder in table.unused_folders()]
    assert unused_partitions == ["month=2024-02-01", "month=__HIVE_DEFAULT_PARTITION__"]


def test_uncommitted_write_is_not_visible(table, rows, crash_at_commit):
    table.replace(rows((JANUARY, 1)), progress=1)
    crash_at_commit(1)
    with pytest.raises(OSError):
        table.append(rows((JANUARY, 2)), progress=2)
    assert (collect_sorted_rows(table.read()), table.progress()) == ([(JANUARY, 1)], 1)
    (orphaned_dir,) = table.unused_folders()
    assert Path(orphaned_dir).is_dir()


def test_append_audit_validates_existing_and_new_rows_together(table, rows):
    table.replace(rows((JANUARY, 1)))
    with pytest.raises(ConstraintViolation):
        table.append(rows((JANUARY, 1)), audit=Constraints(key=["id"]).enforce)
    assert table.read().count() == 1


def test_append_rejects_schema_mismatch(table, rows):
    table.replace(rows((JANUARY, 1)))
    with pytest.raises(ValueError, match="do not fit"):
        table.append(rows((JANUARY, 2)).selectExpr("month", "string(id) AS id"))


def test_create_text_does_not_overwrite_existing_file(spark, warehouse):
    folder = Folder(spark, warehouse)
    folder.create_text("note", "première")
    with pytest.raises(FileExistsError):
        folder.create_text("note", "second")
    assert folder.read_text("note") == "première"


def test_add_to_totals_deletes_rows_with_zero_total(spark, table):
    def make_deltas_df(*values):
        return make_df(spark, "month date, id int, n bigint", values)

    add_to_totals(
        table, make_deltas_df((JANUARY, None, 2), (FEBRUARY, 1, 1)), ["id"], "n"
    )
    add_to_totals(
        table, make_deltas_df((JANUARY, None, 3), (FEBRUARY, 1, -1)), ["id"], "n"
    )
    assert collect_sorted_rows(table.read()) == [(JANUARY, None, 5)]


def test_job_folders_are_unique_and_under_checkpoint_dir():
    stub_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"},
        sparkContext=SimpleNamespace(master="yarn"),
    )
    first_dir = job_folder(stub_session, "job")
    second_dir = job_folder(stub_session, "job")
    assert first_dir.startswith("hdfs:///shared/job-") and first_dir != second_dir


def test_job_folder_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        job_folder(SimpleNamespace(conf={}, sparkContext=stub_context), "job")


def test_read_preserves_session_config(spark, table, rows):
    table.replace(rows((JANUARY, 1)))
    original_conf = spark.conf.getAll
    table.read()
    assert spark.conf.getAll == original_conf
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with settings(spark, {key: "3"}):
        table.read()
        assert spark.conf.get(key) == "3"
