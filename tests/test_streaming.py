"""Streaming results match batch results despite out-of-order rows and mid-batch failures."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from dayloom import Span, read_table, with_calendar
from dayloom.crosscheck import build_crosscheck_sql
from dayloom.plans.calendars.corrections import rejected_edits_table
from dayloom.sources import read_stream
from dayloom.streaming import edits, timesheets, totals, visits
from dayloom.streaming.delivery import (
    process_available_data,
    create_checkpointed_writer,
)
from tests.awkward_tables import make_edge_case_tables
from tests.support import assert_same_table, day, make_df, run_sql


@pytest.fixture
def stream_with_a_crash(spark, warehouse, crash_at_commit):
    """Return a function that streams a table in three batches with an injected failure.

    Rows are split round-robin so duplicates and revisions land in different batches.
    The second batch fails at its commit number `commit`, and the stream is then restarted.
    """

    def run(table_name, create_writer, commit):
        input_dir = f"{warehouse}/inbox"
        for batch_index in range(3):
            batch_df = make_df(
                spark, table_name, make_edge_case_tables()[table_name][batch_index::3]
            )
            batch_df.write.mode("append").parquet(input_dir)
            if batch_index == 1:
                crash_at_commit(commit)
                with pytest.raises(StreamingQueryException, match="simulated crash"):
                    process_available_data(
                        create_writer(
                            read_stream(spark, input_dir, table_name), warehouse
                        )
                    )
            process_available_data(
                create_writer(read_stream(spark, input_dir, table_name), warehouse)
            )

    return run


def assert_matches(table, job_name, data_dir):
    expected = run_sql(build_crosscheck_sql(job_name), data_dir)
    assert_same_table(table.read().select(expected.schema.names), expected)


@pytest.mark.parametrize("commit", [1, 2])
def test_weekly_visits_match_sql_after_crash(
    spark, awkward_data, warehouse, stream_with_a_crash, commit
):
    stream_with_a_crash("visits", visits.weekly_visits_writer, commit)
    table = visits.weekly_visits_table(spark, warehouse)
    assert_matches(table, "stream_weekly_visits", awkward_data)


def test_replay_of_written_but_uncheckpointed_batch_is_idempotent(
    spark, awkward_data, warehouse, monkeypatch
):
    add_to_totals = totals.add_to_totals
    input_dir = f"{warehouse}/inbox"

    def add_and_crash(*args):
        add_to_totals(*args)
        raise OSError("simulated crash")

    def stream_all_visits():
        read_table(spark, awkward_data, "visits").write.mode("append").parquet(
            input_dir
        )
        process_available_data(
            visits.weekly_visits_writer(
                read_stream(spark, input_dir, "visits"), warehouse
            )
        )

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(totals, "add_to_totals", add_and_crash)
        stream_all_visits()
    stream_all_visits()
    table = visits.weekly_visits_table(spark, warehouse)
    assert_matches(table, "stream_weekly_visits", awkward_data)


def test_period_hours_match_sql_after_crash(
    spark, awkward_data, warehouse, stream_with_a_crash, monkeypatch
):
    monkeypatch.setattr(
        timesheets, "RunningTotals", partial(totals.RunningTotals, compact_every=2)
    )
    stream_with_a_crash("timesheets", timesheets.period_hours_writer, commit=2)
    table = timesheets.period_hours_table(spark, warehouse)
    assert_matches(table, "stream_pay_period_hours", awkward_data)


def test_each_edit_is_accepted_or_quarantined_exactly_once(
    spark, awkward_data, warehouse, stream_with_a_crash
):
    specs_df = read_table(spark, awkward_data, "calendar_specs")
    create_writer = partial(edits.edits_in_force_writer, specs=specs_df)
    stream_with_a_crash("calendar_edits", create_writer, commit=2)
    current_edits = edits.current_edits_table(spark, warehouse)
    assert_matches(current_edits, "stream_calendar_edits", awkward_data)

    rejected_df = (
        rejected_edits_table(spark, warehouse).read().filter("reason IS NOT NULL")
    )
    accepted_count = current_edits.read().selectExpr("sum(edit_count)").first()[0]
    assert rejected_df.count() == rejected_df.select("edit_id").distinct().count()
    assert rejected_df.count() + accepted_count == len(
        make_edge_case_tables()["calendar_edits"]
    )


def test_streaming_calendar_columns_match_batch(spark, awkward_data, warehouse):
    span = Span.of_years(day("2021-01-01"), 2)
    input_dir = f"{warehouse}/in"
    output_dir = f"{warehouse}/out"
    visits_df = read_table(spark, awkward_data, "visits")
    visits_df.repartition(2).write.parquet(input_dir)
    stream_df = read_stream(spark, input_dir, "visits", files_per_batch=1)
    enriched_df = with_calendar(stream_df, "arrived_at", span)
    process_available_data(
        create_checkpointed_writer(enriched_df, warehouse)
        .format("parquet")
        .option("path", output_dir)
    )
    assert_same_table(
        spark.read.parquet(output_dir),
        with_calendar(visits_df, "arrived_at", span).toArrow(),
    )
