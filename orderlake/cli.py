"""Command-line interface for scheduled and manual runs. Exits with status 1 if a job fails."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from itertools import groupby
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from orderlake.errors import OrderlakeError
from orderlake.functions.quoting import identifier
from orderlake.ingestion.audit_log import wall_clock
from orderlake.ingestion.compaction import compact_batches
from orderlake.ingestion.control import ControlStore
from orderlake.jobs import Job, all_jobs, area_of, check_job_outcome
from orderlake.operations.tables import OperationalSource
from orderlake.plans.backfill import backfill_days
from orderlake.plans.daily import run_warehouse
from orderlake.plans.serving import register_stream_results, register_warehouse
from orderlake.quality.inputs import input_report
from orderlake.schemas import SOURCE_TABLES, VERSIONED_TABLES
from orderlake.security.callers import Caller
from orderlake.security.roles import read_entitlements, resolve_reader, user_rights
from orderlake.session import build_session
from orderlake.settings import DEFAULT_LOOKBACK
from orderlake.sources.bronze import Bronze
from orderlake.sources.extract import ParquetSource, Source
from orderlake.sources.jdbc import JdbcSource
from orderlake.sources.lake import Lake
from orderlake.streaming.standard import standard_streams
from orderlake.warehouse.facts import fact_table, find_duplicate_orders
from orderlake.warehouse.refresh import stored_drift

_DURATION_UNITS = {"m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as 5m, 36h or 30d."""
    if text[-1:] not in _DURATION_UNITS:
        raise ValueError(f"{text!r} is not a number followed by m, h or d")
    return timedelta(**{_DURATION_UNITS[text[-1]]: float(text[:-1])})


# Parsers for job option values, keyed by the option's type annotation.
_OPTION_PARSERS = {
    "int": int,
    "float": float,
    "str | None": str,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
    "timedelta": duration,
}


def _cli_option_types(job_fn: Job) -> dict[str, str]:
    """Return the type annotations of the job options that can be set from the CLI."""
    parameters = inspect.signature(job_fn).parameters.values()
    return {
        parameter.name: parameter.annotation
        for parameter in parameters
        if parameter.annotation in _OPTION_PARSERS
    }


def parse_job_options(job_fn: Job, settings: Sequence[str]) -> dict[str, object]:
    """Parse `name=value` strings into a job's keyword arguments. `run_time` defaults to the current time."""
    option_types = _cli_option_types(job_fn)
    options = {"run_time": wall_clock()} if "run_time" in option_types else {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in option_types:
            raise OrderlakeError(
                f"{job_fn.__name__} has no option {name}; it has {', '.join(option_types) or 'none'}"
            )
        try:
            options[name] = _OPTION_PARSERS[option_types[name]](raw_value)
        except ValueError as error:
            raise OrderlakeError(f"bad value for {name}: {error}") from error
    return options


def _list_jobs(_: argparse.Namespace) -> None:
    for area, area_jobs in groupby(all_jobs().values(), key=area_of):
        print(area)
        for job_fn in area_jobs:
            options = "".join(f" [{name}]" for name in _cli_option_types(job_fn))
            print(
                f"  {job_fn.__name__:<32}{inspect.getdoc(job_fn).splitlines()[0]}{options}"
            )


def _open_lake(args: argparse.Namespace) -> Lake:
    return Lake(build_session(args.master), args.lake, args.database)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def _run_job(args: argparse.Namespace) -> None:
    job_fn = all_jobs().get(args.name)
    if job_fn is None:
        raise OrderlakeError(f"there is no job {args.name}; see the list command")
    if not (args.data or args.lake):
        raise OrderlakeError("give --data, --lake or both")
    options = parse_job_options(job_fn, args.set)
    if args.lake and "lake" in inspect.signature(job_fn).parameters:
        options["lake"] = _open_lake(args)
    result = job_fn(build_session(args.master), args.data or args.lake, **options)
    _write_or_show(result, args.output)
    check_job_outcome(job_fn, result)


def _build_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if args.data:
        return ParquetSource(spark, args.data)
    return JdbcSource(spark, **json.loads(args.jdbc.read_text(encoding="utf-8")))


def _run_warehouse(args: argparse.Namespace) -> None:
    lake = _open_lake(args)
    if args.config:
        ControlStore(lake).set_up(
            lake.spark.read.json(args.config, multiLine=True, mode="FAILFAST")
        )
    source = _build_source(lake.spark, args)
    if args.operational:
        source = OperationalSource(lake, source)
    report = run_warehouse(
        source, lake, args.run_time or wall_clock(), args.lookback, args.overlap
    )
    _write_or_show(report, args.output)


def _backfill(args: argparse.Namespace) -> None:
    lake = _open_lake(args)
    days = backfill_days(Bronze.landed_in(lake), lake, args.first, args.last)
    print(f"refreshed {len(days)} days")


def _run_stream(args: argparse.Namespace) -> None:
    lake = _open_lake(args)
    streams = standard_streams(lake, wall_clock())
    if args.name not in streams:
        raise OrderlakeError(
            f"there is no stream {args.name}; choose from {', '.join(streams)}"
        )
    streams[args.name].start(
        Bronze.landed_in(lake), args.every, args.max_files
    ).awaitTermination()


def _check_inputs(args: argparse.Namespace) -> None:
    bronze = Bronze.landed_in(_open_lake(args))
    _write_or_show(input_report(bronze), args.output)
    bronze.check(SOURCE_TABLES)


def _show_drift(args: argparse.Namespace) -> None:
    _write_or_show(stored_drift(_open_lake(args)), args.output)


def _show_repeats(args: argparse.Namespace) -> None:
    _write_or_show(
        find_duplicate_orders(fact_table(_open_lake(args)).read()), args.output
    )


def _compact(args: argparse.Namespace) -> None:
    lake = _open_lake(args)
    for spec in VERSIONED_TABLES:
        cutoff = min(args.before, ControlStore(lake).mark(spec.name).date())
        months = compact_batches(
            lake.spark, Bronze.landed_in(lake).paths[spec.name], spec.schema, cutoff
        )
        print(f"merged {len(months)} months of {spec.name}")


def _open_sql_session(lake: Lake, args: argparse.Namespace) -> SparkSession | Caller:
    if args.principal is not None:
        permissions = user_rights(
            *read_entitlements(lake.spark, args.roles or args.lake)
        )
        return Caller.connect(lake, resolve_reader(args.principal, permissions))
    register_warehouse(lake)
    register_stream_results(lake, wall_clock())
    lake.spark.sql(f"USE {identifier(lake.database.name)}")
    return lake.spark


def _run_sql(args: argparse.Namespace) -> None:
    session = _open_sql_session(_open_lake(args), args)
    try:
        result = session.sql(args.statement)
    except AnalysisException as error:
        raise OrderlakeError(str(error).strip().splitlines()[0]) from error
    _write_or_show(result, args.output)


def _list_superseded(args: argparse.Namespace) -> None:
    for folder in _open_lake(args).superseded_folders(args.keep):
        print(folder)


def _parser() -> argparse.ArgumentParser:
    session_opts = argparse.ArgumentParser(add_help=False)
    session_opts.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    session_opts.add_argument(
        "--database", default="orderlake", help="catalog database for the lake's tables"
    )
    lake_opts = argparse.ArgumentParser(add_help=False, parents=[session_opts])
    lake_opts.add_argument("--lake", required=True, help="root folder of the lake")
    out_opts = argparse.ArgumentParser(add_help=False)
    out_opts.add_argument(
        "--output",
        help="new folder for the result; without it the first rows are shown",
    )

    parser = argparse.ArgumentParser(
        prog="orderlake", description="A retail order warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the jobs and their options").set_defaults(
        action=_list_jobs
    )

    run = commands.add_parser(
        "run",
        parents=[lake_opts, out_opts],
        help="ingest, then update Silver and the star",
    )
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder with the source tables as Parquet")
    source.add_argument(
        "--jdbc", type=Path, help="JSON file with url, properties and max_connections"
    )
    run.add_argument(
        "--config",
        help="JSON file with a list of source objects, to replace the stored ones",
    )
    run.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="in UTC, without a zone; by default now",
    )
    run.add_argument(
        "--lookback",
        type=duration,
        default=DEFAULT_LOOKBACK,
        help="least age of merged changes",
    )
    run.add_argument(
        "--overlap",
        type=duration,
        default=timedelta(0),
        help="how far to reread before each mark",
    )
    run.add_argument(
        "--operational",
        action="store_true",
        help="load the tables that update jobs keep in the lake",
    )
    run.set_defaults(action=_run_warehouse)

    job = commands.add_parser(
        "job", parents=[session_opts, out_opts], help="run one job"
    )
    job.add_argument("name")
    job.add_argument(
        "--data",
        help="folder with one <table>.parquet per input; by default the lake is read",
    )
    job.add_argument(
        "--lake",
        help="root folder for stored tables; without it a scratch lake is used",
    )
    job.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="such as n=10 or lookback=36h",
    )
    job.set_defaults(action=_run_job)

    stream = commands.add_parser(
        "stream", parents=[lake_opts], help="follow the lake's Bronze tables"
    )
    stream.add_argument("name")
    stream.add_argument(
        "--every",
        type=duration,
        help="time between batches; by default, catch up and end",
    )
    stream.add_argument(
        "--max-files", type=int, help="most files of each table in one batch"
    )
    stream.set_defaults(action=_run_stream)

    sql = commands.add_parser(
        "sql",
        parents=[lake_opts, out_opts],
        help="run Spark SQL over the lake's named tables",
    )
    sql.add_argument("statement")
    sql.add_argument(
        "--as",
        dest="principal",
        help="user or group whose rights apply; only the star is served",
    )
    sql.add_argument(
        "--roles",
        help="folder with db_principals and db_role_members; by default the lake",
    )
    sql.set_defaults(action=_run_sql)

    backfill = commands.add_parser(
        "backfill", parents=[lake_opts], help="catch up on missed daily refreshes"
    )
    backfill.add_argument(
        "--first",
        type=date.fromisoformat,
        required=True,
        help="first midnight to refresh at",
    )
    backfill.add_argument(
        "--last",
        type=date.fromisoformat,
        required=True,
        help="last midnight to refresh at",
    )
    backfill.set_defaults(action=_backfill)

    inputs = commands.add_parser(
        "inputs", parents=[lake_opts, out_opts], help="check that Silver can be built"
    )
    inputs.set_defaults(action=_check_inputs)

    drift = commands.add_parser(
        "drift",
        parents=[lake_opts, out_opts],
        help="compare the stored fact with a rebuild",
    )
    drift.set_defaults(action=_show_drift)

    dupes = commands.add_parser(
        "repeats",
        parents=[lake_opts, out_opts],
        help="list orders that the fact holds twice",
    )
    dupes.set_defaults(action=_show_repeats)

    compact = commands.add_parser(
        "compact",
        parents=[lake_opts],
        help="merge old Bronze batches into monthly ones",
    )
    compact.add_argument(
        "--before",
        type=date.fromisoformat,
        required=True,
        help="first day to leave as it is",
    )
    compact.set_defaults(action=_compact)

    superseded = commands.add_parser(
        "superseded",
        parents=[lake_opts],
        help="list folders that only old versions use",
    )
    superseded.add_argument(
        "--keep",
        type=int,
        default=2,
        help="versions of each table that count as in use",
    )
    superseded.set_defaults(action=_list_superseded)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderlake").setLevel(logging.INFO)
    try:
        args.action(args)
    except OrderlakeError as error:
        print(f"orderlake: {error}", file=sys.stderr)
        return 1
    return 0
