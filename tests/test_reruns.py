"""Jobs that write tables are idempotent and recover from a failure at any point."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dayloom import read_table
from dayloom.crosscheck import build_crosscheck_sql
from dayloom.jobs import JOBS
from dayloom.plans.calendars import build
from dayloom.plans.calendars.corrections import rejected_edits_table
from dayloom.plans.loads import receipts, timesheets, visits
from tests.support import (
    assert_same_table,
    day,
    make_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def expected(job_name, data_dir):
    return run_sql(build_crosscheck_sql(job_name), data_dir)


@pytest.mark.parametrize(
    ("name", "last_commit"),
    [
        ("calendar_extend", 2),
        ("widen_and_backfill", 3),
        ("visit_fact_load", 2),
        ("receipt_feed_load", 2),
        ("fiscal_summary_refresh", 2),
        ("fiscal_summary_refresh", 5),
    ],
)
def test_reruns_after_crash_are_idempotent(
    spark, awkward_data, warehouse, crash_at_commit, name, last_commit
):
    crash_at_commit(last_commit)
    with pytest.raises(OSError):
        JOBS[name](spark, awkward_data, warehouse)
    JOBS[name](spark, awkward_data, warehouse)
    assert_same_table(
        JOBS[name](spark, awkward_data, warehouse), expected(name, awkward_data)
    )


def test_second_load_appends_only_new_visits_and_preserves_columns(
    spark, awkward_data, warehouse
):
    raw_df = read_table(spark, awkward_data, "visits")
    visits.load_visits(raw_df.filter("year(loaded_at) < 2022"), warehouse)
    first_load_files = visits.visit_facts_table(spark, warehouse).read().inputFiles()
    visits.load_visits(raw_df, warehouse)
    facts_df = visits.visit_facts_table(spark, warehouse).read()
    assert set(first_load_files) < set(facts_df.inputFiles())
    quarantine_df = visits.visit_quarantine_table(spark, warehouse).read()
    assert all("/fiscal_year=20" in path for path in facts_df.inputFiles())
    stored_df = facts_df.select(raw_df.columns).union(
        quarantine_df.select(raw_df.columns)
    )
    assert_same_table(stored_df, raw_df.distinct().toArrow())


def test_resent_receipt_supersedes_original(spark, warehouse):
    # Synthetic export lines.
    lines = [
        (1, "a.txt", "R1|C1|20240229|1|"),
        (2, "b.txt", "R1| C2 |03/01/2024|-2.5|again"),
    ]
    receipts.load_receipts(make_df(spark, "receipt_feed", lines), warehouse)
    loaded_df = receipts.receipts_table(spark, warehouse).read()
    assert collect_sorted_rows(loaded_df, "office_code", "paid_on", "memo") == [
        ("C2", day("2024-03-01"), "again")
    ]
    assert collect_sorted_rows(
        receipts.receipt_quarantine_table(spark, warehouse).read()
    ) == [(*lines[0], "superseded")]


@pytest.fixture
def requests(spark, tmp_path):
    specs = [
        {
            "calendar_id": calendar_id,
            "start_date": day("2020-03-01"),
            "num_years": calendar_id % 3,
        }
        for calendar_id in range(20)
    ]
    edit = {"calendar_id": 1, "is_holiday": True, "edited_at": datetime(2024, 1, 1)}
    edits = [
        {**edit, "edit_id": 1, "date_key": 20200701},
        {**edit, "edit_id": 2, "date_key": 20200701, "is_holiday": None},
        {**edit, "edit_id": 3, "date_key": 20200631},
        {**edit, "edit_id": 4, "date_key": 20210301},
        {**edit, "edit_id": 5, "date_key": 20200701, "calendar_id": 3},
    ]
    return write_tables(
        tmp_path / "data", {"calendar_specs": specs, "calendar_edits": edits}
    )


def test_rerun_applies_or_quarantines_each_edit_once(spark, requests, warehouse):
    JOBS["update_from_lookup"](spark, requests, warehouse)
    rerun_df = JOBS["update_from_lookup"](spark, requests, warehouse)
    assert_same_table(rerun_df, expected("update_from_lookup", requests))
    assert collect_sorted_rows(
        rejected_edits_table(spark, warehouse).read(), "edit_id", "reason"
    ) == [
        (2, "is_holiday_not_null"),
        (3, "date_key_is_date"),
        (4, "outside_calendar"),
        (5, "unknown_calendar"),
    ]
    rejected_df = build.rejected_requests_table(spark, warehouse).read()
    assert collect_sorted_rows(
        rejected_df, "calendar_id", "period_length", "reason"
    ) == [(calendar_id, None, "no_years") for calendar_id in range(0, 20, 3)]


def test_rebuild_resumes_after_crash(spark, requests, warehouse, crash_at_commit):
    specs_df, rules_df = (
        read_table(spark, requests, n) for n in ("calendar_specs", "holiday_rules")
    )
    old_specs_df = specs_df.withColumns(
        {"calendar_id": F.expr("calendar_id + 5"), "num_years": F.lit(3)}
    )
    table = build.store_calendars(old_specs_df, rules_df, warehouse)

    crash_at_commit(3)
    with pytest.raises(OSError):
        build.rebuild_calendars(specs_df, rules_df, warehouse)
    first_step_files = sorted(table.read(range(4)).inputFiles())
    assert build.rebuild_calendars(specs_df, rules_df, warehouse)

    assert sorted(table.read(range(4)).inputFiles()) == first_step_files
    stored_df = table.read().drop("edit_id", "shard")
    assert_same_table(stored_df, expected("calendar_dimensions_by_spec", requests))
    audit_df = build.audit_calendars(stored_df, specs_df).filter("calendar_id < 2")
    assert collect_sorted_rows(audit_df) == [
        (0, "rejected", None, None, 0, 0, 0, 0, 0, 0, 0),
        (1, "built", day("2020-03-01"), day("2021-02-28"), 365, 0, 105, 14, 53, 14, 5),
    ]


@pytest.mark.parametrize("older_shards", [2, 5])
def test_rebuild_restarts_when_inputs_change(spark, requests, warehouse, older_shards):
    specs_df, rules_df = (
        read_table(spark, requests, n) for n in ("calendar_specs", "holiday_rules")
    )
    old_specs_df = specs_df.withColumn("period_length", F.lit(7))
    assert not build.rebuild_calendars(
        old_specs_df, rules_df, warehouse, older_shards, older_shards - 1, 1
    )
    assert build.rebuild_calendars(specs_df, rules_df, warehouse, shards=2)
    stored_df = build.calendars_table(spark, warehouse).read().drop("edit_id", "shard")
    assert_same_table(stored_df, expected("calendar_dimensions_by_spec", requests))


def test_merge_revisions_is_order_independent_and_idempotent(
    spark, warehouse, crash_at_commit
):
    def make_batch(*revisions):
        columns = ["entry_id", "revision", "work_date", "is_void"]
        return make_df(
            spark, "timesheets", [dict(zip(columns, r, strict=True)) for r in revisions]
        )

    january = day("2005-01-03")
    march = day("2005-03-03")
    early_df = make_batch(
        (1, 1, january, False), (2, 2, january, True), (3, 1, None, False)
    )
    late_df = make_batch(
        (1, 2, march, False), (2, 1, march, False), (3, 2, march, True)
    )
    table = timesheets.entries_table(spark, warehouse)
    timesheets.merge_revisions(table, early_df)
    crash_at_commit(1)
    with pytest.raises(OSError):
        timesheets.merge_revisions(table, late_df)
    for batch_df in (late_df, early_df, make_batch((3, 3, march, False))):
        timesheets.merge_revisions(table, batch_df)

    assert collect_sorted_rows(
        table.read(), "entry_id", "revision", "is_void", "pay_period_start"
    ) == [
        (1, 2, False, day("2005-02-20")),
        (2, 2, True, day("2004-12-26")),
        (3, 3, False, day("2005-02-20")),
    ]


def test_incremental_refreshes_match_full_build(
    spark, awkward_data, warehouse, crash_at_commit
):
    raw_df = read_table(spark, awkward_data, "visits")
    table = visits.fiscal_summary_table(spark, warehouse)
    assert visits.refresh_summary(table, raw_df, datetime(2021, 12, 24, 8, 30))
    crash_at_commit(1)
    with pytest.raises(OSError):
        visits.refresh_summary(table, raw_df)
    assert visits.refresh_summary(table, raw_df)
    assert not visits.refresh_summary(table, raw_df)
    assert not visits.refresh_summary(table, raw_df, datetime(2022, 1, 1))
    summary_df = table.read().drop("visits_before")
    full_build = expected("fiscal_summary_refresh", awkward_data).select(
        summary_df.columns
    )
    assert_same_table(summary_df, full_build)
