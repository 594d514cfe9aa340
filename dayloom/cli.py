"""Command-line interface for running jobs, building calendars and processing streams."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from dayloom import policy
from dayloom.jobs import JOBS
from dayloom.operators.dimension import CalendarSettings, build_calendar
from dayloom.plans.calendars import build
from dayloom.policy import Span
from dayloom.session import build_session
from dayloom.sources import read_stream, read_table
from dayloom.streaming.delivery import process_available_data
from dayloom.streaming.edits import edits_in_force_writer
from dayloom.streaming.timesheets import period_hours_writer
from dayloom.streaming.visits import enriched_visits_writer, weekly_visits_writer

# Maps each stream name to its source table and writer.
_STREAM_WRITERS = {
    "enriched_visits": ("visits", enriched_visits_writer),
    "weekly_visits": ("visits", weekly_visits_writer),
    "period_hours": ("timesheets", period_hours_writer),
    "edits_in_force": ("calendar_edits", edits_in_force_writer),
}

# Job option parsers, keyed by the type of the option's default value.
_OPTION_PARSERS: dict[type, Callable[[str], Any]] = {
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Span: Span.from_text,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, which defaults to the command-line arguments."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("dayloom").setLevel(logging.INFO)
    args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dayloom", description="Calendar analytics for PySpark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    output_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    output_parser.add_argument(
        "--output", help="a new folder for the result; without it, rows are shown"
    )
    output_parser.add_argument(
        "--format", choices=["parquet", "orc", "csv", "json"], default="parquet"
    )

    run_parser = subparsers.add_parser(
        "run", parents=[output_parser], help="run one job"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    run_parser.add_argument(
        "--warehouse", help="the folder of the tables that the job maintains"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job, such as span=2024-04-01..2025-03-31",
    )
    run_parser.set_defaults(command=_run)

    calendar_parser = subparsers.add_parser(
        "calendar", parents=[output_parser], help="build one date dimension"
    )
    calendar_parser.add_argument(
        "--start", type=date.fromisoformat, default=policy.DEFAULT_START
    )
    calendar_parser.add_argument("--years", type=int, default=policy.DEFAULT_YEARS)
    calendar_parser.add_argument(
        "--fiscal-start-month", type=int, default=policy.FISCAL_START_MONTH
    )
    calendar_parser.add_argument(
        "--period-length", type=int, default=policy.PAY_PERIOD_DAYS
    )
    calendar_parser.add_argument(
        "--period-anchor", type=date.fromisoformat, default=policy.PAY_PERIOD_ANCHOR
    )
    calendar_parser.set_defaults(command=_calendar)

    rebuild_parser = subparsers.add_parser(
        "rebuild",
        parents=[output_parser],
        help="rebuild the stored calendars, or resume that, and audit",
    )
    rebuild_parser.add_argument(
        "--data", required=True, help="the folder of the requests and rules"
    )
    rebuild_parser.add_argument(
        "--warehouse", required=True, help="the folder of the stored calendars"
    )
    rebuild_parser.add_argument(
        "--shards", type=int, help="by default, more for more requests"
    )
    rebuild_parser.set_defaults(command=_rebuild)

    stream_parser = subparsers.add_parser(
        "stream",
        parents=[session_parser],
        help="process the files that are new in an inbox",
    )
    stream_parser.add_argument("stream", choices=_STREAM_WRITERS)
    stream_parser.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--folder", required=True, help="this stream's tables and checkpoint"
    )
    stream_parser.add_argument(
        "--data", help="the folder of calendar_specs, for edits_in_force"
    )
    stream_parser.set_defaults(command=_stream)
    return parser


def _list(_: argparse.Namespace) -> None:
    lines = [
        f"{name:29}{inspect.getdoc(job).splitlines()[0]}\n"
        for name, job in JOBS.items()
    ]
    print("".join(lines), end="")


def _run(args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    raw_options = dict(setting.partition("=")[::2] for setting in args.set)
    if args.warehouse is not None:
        raw_options["warehouse"] = args.warehouse
    options = {
        name: _parse_option(job, name, value) for name, value in raw_options.items()
    }
    _write_output(job(build_session(args.master), args.data, **options), args)


def _parse_option(job: Callable[..., DataFrame], name: str, value: str) -> Any:
    optional_params = list(inspect.signature(job).parameters.values())[2:]
    defaults = {parameter.name: parameter.default for parameter in optional_params}
    if name not in defaults:
        raise SystemExit(
            f"dayloom: {job.__name__} has no option {name}; it has {list(defaults)}"
        )
    try:
        return _OPTION_PARSERS.get(type(defaults[name]), str)(value)
    except ValueError as error:
        raise SystemExit(f"dayloom: cannot use {name}={value}: {error}") from error


def _calendar(args: argparse.Namespace) -> None:
    settings = CalendarSettings(
        args.fiscal_start_month, args.period_length, args.period_anchor
    )
    _write_output(
        build_calendar(build_session(args.master), args.start, args.years, settings),
        args,
    )


def _rebuild(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    specs_df = read_table(spark, args.data, "calendar_specs")
    rules_df = read_table(spark, args.data, "holiday_rules")
    build.rebuild_calendars(specs_df, rules_df, args.warehouse, args.shards)
    calendars_df = build.calendars_table(spark, args.warehouse).read()
    _write_output(build.audit_calendars(calendars_df, specs_df), args)


def _stream(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    table, writer = _STREAM_WRITERS[args.stream]
    if writer is edits_in_force_writer:
        if args.data is None:
            raise SystemExit(f"dayloom: {args.stream} needs --data")
        writer = partial(writer, specs=read_table(spark, args.data, "calendar_specs"))
    process_available_data(writer(read_stream(spark, args.inbox, table), args.folder))


def _write_output(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output is None:
        df.show(truncate=False)
    elif args.format == "csv":
        # The CSV writer trims whitespace by default, but it is significant in week labels.
        df.write.csv(
            args.output,
            header=True,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    else:
        df.write.format(args.format).save(args.output)
