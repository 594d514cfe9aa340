"""Incremental updates to stored tables lose no data and touch only the affected partitions."""

import re
from datetime import datetime

import pytest

from dayloom import StoredTable, read_table
from dayloom.crosscheck import build_crosscheck_sql
from dayloom.jobs import JOBS
from dayloom.operators.batches import arrival_batch
from dayloom.operators.journal import Journal, id_range_partition
from dayloom.plans.calendars import build
from dayloom.plans.calendars.corrections import apply_edits
from dayloom.plans.loads import timesheets, visits
from dayloom.sources import read_stream
from dayloom.streaming.delivery import process_available_data
from dayloom.streaming.edits import current_edits_table, edits_in_force_writer
from dayloom.streaming.timesheets import period_hours_writer
from dayloom.streaming.visits import weekly_visits_writer
from tests.support import (
    assert_same_table,
    day,
    make_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

NOON = datetime(2024, 1, 1, 12)
VISITS = [
    {
        "visit_id": year,
        "arrived_at": datetime(year, 5, 5),
        "loaded_at": datetime(year, 5, 6),
    }
    for year in range(2015, 2025)
]
ENTRIES = [
    {
        "entry_id": year << 20,
        "revision": 1,
        "work_date": day(f"202{year}-05-05"),
        "is_void": False,
    }
    for year in range(6)
]
REVISION = {**ENTRIES[3], "revision": 2}


@pytest.fixture
def partitions_read(monkeypatch):
    """Record the (table, partition) pairs read as input to each StoredTable write."""
    original_write = StoredTable._write
    partitions = set()

    def spy_write(table, df):
        partitions.update(
            re.findall(r"(\w+)/_versions/write=\w+/(\w+=[\w-]+)", str(df.inputFiles()))
        )
        return original_write(table, df)

    monkeypatch.setattr(StoredTable, "_write", spy_write)
    return partitions


@pytest.fixture(scope="module")
def requests(spark):
    specs = [
        {"calendar_id": n, "start_date": day("2024-01-01"), "num_years": 1}
        for n in range(96)
    ]
    return make_df(spark, "calendar_specs", specs), make_df(spark, "holiday_rules", [])


def make_edits_df(spark, *calendar_ids):
    edit = {"date_key": 20240102, "is_holiday": True, "edited_at": NOON}
    rows = [
        {**edit, "edit_id": calendar_id, "calendar_id": calendar_id}
        for calendar_id in calendar_ids
    ]
    return make_df(spark, "calendar_edits", rows)


def get_rewritten_shards(before_df, after_df):
    return set(
        re.findall(
            r"shard=\d+", str(set(before_df.inputFiles()) ^ set(after_df.inputFiles()))
        )
    )


@pytest.mark.parametrize("name", ["visit_fact_load", "fiscal_summary_refresh"])
def test_late_arriving_file_is_loaded_after_future_dated_file(
    spark, tmp_path, warehouse, name
):
    first_batch = [*VISITS[:5], {**VISITS[5], "loaded_at": datetime(2099, 12, 31)}]
    late_batch = [
        *VISITS[6:],
        VISITS[0],
        {"visit_id": 1, "loaded_at": datetime(2001, 1, 1)},
    ]
    for batch in (first_batch, late_batch):
        make_df(spark, "visits", batch).write.parquet(
            f"{tmp_path}/a b/visits.parquet", "append"
        )
        result = JOBS[name](spark, f"{tmp_path}/a b", warehouse)
    result = result.drop("visits_before", "refresh_state")
    full_data_dir = write_tables(tmp_path / "all", {"visits": first_batch + late_batch})
    assert_same_table(
        result,
        run_sql(build_crosscheck_sql(name), full_data_dir).select(result.columns),
    )


def test_incremental_load_reads_only_affected_year_and_month(
    spark, warehouse, partitions_read
):
    summary_table = visits.fiscal_summary_table(spark, warehouse)
    for batch in (VISITS, [VISITS[4]]):
        partitions_read.clear()
        visits.load_visits(make_df(spark, "visits", batch), warehouse)
        visits.refresh_summary(summary_table, make_df(spark, "visits", batch))
    assert partitions_read == {
        ("visit_facts", "fiscal_year=2020"),
        ("fiscal_summary_journal", "part=2019-05-01"),
    }


def test_incremental_merge_reads_only_affected_id_range_and_period(
    spark, warehouse, partitions_read
):
    table = timesheets.entries_table(spark, warehouse)
    for batch in (ENTRIES, [REVISION]):
        partitions_read.clear()
        timesheets.merge_revisions(table, make_df(spark, "timesheets", batch))
    assert partitions_read == {
        ("time_entries_journal", "part=3"),
        ("time_entries", "pay_period_start=2023-04-23"),
    }


@pytest.mark.parametrize(
    ("writer", "table", "batches", "partition"),
    [
        (weekly_visits_writer, "visits", (VISITS, [VISITS[4]]), "part=2019-05-01"),
        (period_hours_writer, "timesheets", (ENTRIES, [REVISION]), "part=3"),
    ],
)
def test_micro_batch_reads_only_affected_journal_partition(
    spark, warehouse, partitions_read, writer, table, batches, partition
):
    for batch in batches:
        partitions_read.clear()
        make_df(spark, table, batch).write.parquet(f"{warehouse}/inbox", "append")
        process_available_data(
            writer(read_stream(spark, f"{warehouse}/inbox", table), warehouse)
        )
    assert {part for name, part in partitions_read if name.endswith("journal")} == {
        partition
    }


def test_interrupted_merge_completes_before_next_merge(
    spark, warehouse, crash_at_commit
):
    def merge(revision, work_date):
        revised_entry = {
            **ENTRIES[0],
            "revision": revision,
            "work_date": day(work_date),
        }
        timesheets.merge_revisions(table, make_df(spark, "timesheets", [revised_entry]))

    table = timesheets.entries_table(spark, warehouse)
    merge(1, "2024-01-01")
    crash_at_commit(2)
    with pytest.raises(OSError):
        merge(2, "2024-03-01")
    merge(3, "2024-05-01")
    assert collect_sorted_rows(table.read(), "revision", "work_date") == [
        (3, day("2024-05-01"))
    ]


def test_journal_compacts_only_partitions_at_write_threshold(spark, warehouse):
    target = StoredTable(spark, f"{warehouse}/news")
    journal = Journal(
        target,
        target.append,
        id_range_partition("id", 10),
        "id",
        "revision",
        compact_every=2,
    )
    for batch in ([(1, 1), (11, 1)], [(1, 2)]):
        assert journal.post(make_df(spark, "id int, revision int", batch))
    journal_table = StoredTable(spark, f"{warehouse}/news_journal", "part")
    assert collect_sorted_rows(journal_table.read(), "id", "revision") == [
        (1, 2),
        (11, 1),
    ]
    assert collect_sorted_rows(journal_table.last_written(), "id") == [(1,)]
    assert not journal.post(make_df(spark, "id int, revision int", [(1, 2), (1, 1)]))


def test_rows_with_identical_timestamps_split_into_even_batches(spark):
    df = spark.range(3000).selectExpr("id", f"TIMESTAMP_NTZ '{NOON}' AS arrived")
    batch_sizes = collect_sorted_rows(
        df.groupBy(arrival_batch(df, "arrived", "id", 3)).count()
    )
    assert [size for _, size in batch_sizes] == pytest.approx([1000] * 3, abs=100)


def test_shard_count_scales_with_calendar_count(spark):
    assert [build.shard_count(spark.range(10**n)) for n in (1, 4, 6)] == [8, 128, 1024]


def test_edit_rewrites_one_shard_and_is_idempotent(
    spark, warehouse, requests, partitions_read
):
    table = build.store_calendars(*requests, warehouse)
    original_df = table.read()
    apply_edits(make_edits_df(spark, 5), warehouse)
    edited_df = table.read()
    apply_edits(make_edits_df(spark, 5), warehouse)
    assert (
        len(get_rewritten_shards(original_df, edited_df)) == len(partitions_read) == 1
    )
    assert get_rewritten_shards(edited_df, table.read()) == set()


def test_streamed_edit_rewrites_only_affected_shard(spark, warehouse, requests):
    snapshots, input_dir = [], f"{warehouse}/inbox"
    for calendar_ids in ((0, 40, 80), (41,)):
        make_edits_df(spark, *calendar_ids).write.parquet(input_dir, "append")
        stream_df = read_stream(spark, input_dir, "calendar_edits")
        process_available_data(edits_in_force_writer(stream_df, warehouse, requests[0]))
        snapshots.append(current_edits_table(spark, warehouse).read())
    assert get_rewritten_shards(*snapshots) == {"shard=1"}


def test_rebuild_step_uses_full_parallelism_and_keeps_all_calendars_readable(
    spark, warehouse, requests
):
    table = build.store_calendars(*requests, warehouse, shards=5)
    assert not build.rebuild_calendars(*requests, warehouse, shards=8, max_steps=1)
    assert collect_sorted_rows(table.read().groupBy("calendar_id").count()) == [
        (n, 366) for n in range(96)
    ]
    task_ids = set(re.findall(r"part-(\d+)", str(table.last_written().inputFiles())))
    assert len(task_ids) >= min(spark.sparkContext.defaultParallelism, 32)


@pytest.mark.parametrize(
    ("name", "facts"),
    [("fact_calendar_enrich", "lineitem"), ("local_date_keys", "visits")],
)
def test_fact_table_is_scanned_once_and_not_during_planning(
    spark, tmp_path, name, facts
):
    office = {"office_id": 1, "time_zone": "America/Vancouver"}
    data_dir = write_tables(tmp_path, {"offices": [office]})
    # Replace the fact table with invalid Parquet so any Spark job that reads it fails.
    (tmp_path / f"{facts}.parquet").write_text("no Parquet file")
    leaves = (
        JOBS[name](spark, data_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .collectLeaves()
    )
    assert leaves.toString().count(read_table(spark, data_dir, facts).columns[0]) == 1
