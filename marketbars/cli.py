"""Command-line interface for scheduled jobs. Exits with code 1 if a quality check fails."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.marts import catalog, lookback, refresh
from marketbars.marts.restatement import AdjustedMarts
from marketbars.marts.staging import stage_bars
from marketbars.plans import build
from marketbars.plans.backfill import FAILED, Backfill, parse_date_range
from marketbars.plans.daily import DailyIngest
from marketbars.quality.coverage import CHUNK_DAYS
from marketbars.quality.model_tests import run_model_tests
from marketbars.queries import discover_queries
from marketbars.runtime import build_session
from marketbars.schemas import LANDED_SCHEMA, RAW_SCHEMA, Schema
from marketbars.sources.archive import archive_responses
from marketbars.sources.inputs import Inputs
from marketbars.sources.seeds import read_seed_files
from marketbars.storage.warehouse import Warehouse
from marketbars.streaming.alerts import VolumeAlerts
from marketbars.streaming.bursts import FetchBursts
from marketbars.streaming.ingest import FetchIngest
from marketbars.streaming.load_waits import LoadWaits
from marketbars.streaming.marts import MartStream
from marketbars.streaming.monitors import FeedHealth, GateReadiness, SymbolFreshness
from marketbars.streaming.replay import read_file_stream
from marketbars.vendors import VENDORS

Command = Callable[[SparkSession, Namespace], bool]

# Maps each streaming job to the sources passed to its constructor after the warehouse.
_STREAM_JOBS = {
    FetchIngest: ("extracts", "watched", "holidays"),
    MartStream: ("raw",),
    VolumeAlerts: ("raw",),
    SymbolFreshness: ("raw",),
    GateReadiness: ("landed", "watched"),
    FeedHealth: ("extracts",),
    FetchBursts: ("extracts",),
    LoadWaits: ("landed", "raw"),
}

_OPTIONS = {
    "inputs": dict(required=True, help="folder of input tables"),
    "warehouse": dict(required=True, help="root folder of the stored tables"),
    "publish": dict(metavar="NAMESPACE", help="afterwards, publish the layers for SQL"),
    "start": dict(default="", help="first day, yyyy-mm-dd; if blank, nothing runs"),
    "end": dict(default="", help="last day, inclusive; if blank, nothing runs"),
    "chunk-days": dict(type=int, default=CHUNK_DAYS, help="length of a chunk"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in discover_queries().items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketbars").setLevel(logging.INFO)
    spark = spark or build_session()
    passed = options.command(spark, options)
    if getattr(options, "publish", None):
        catalog.publish(Warehouse(spark, options.warehouse), options.publish)
    return 0 if passed else 1


def _import_history(spark: SparkSession, options: Namespace) -> bool:
    """Initialize a warehouse from the raw history input table."""
    history = Inputs(spark, options.inputs).raw_table()
    build.import_history(Warehouse(spark, options.warehouse), history)
    return True


def _archive(spark: SparkSession, options: Namespace) -> bool:
    """Add vendor responses to the inputs, partitioned by day so runs read only what they need."""
    archive_responses(Inputs(spark, options.responses).extracts(), options.inputs)
    return True


def _daily(spark: SparkSession, options: Namespace) -> bool:
    """Ingest trading days, then refresh and test the marts."""
    job = _build_daily_job(spark, options, with_holidays=options.holidays)
    return not any(run.failed_stage for run in job.run_days(options.days))


def _catch_up(spark: SparkSession, options: Namespace) -> bool:
    """Ingest the missing trading days in a date range, then refresh and test the marts."""
    date_range = parse_date_range(options.start, options.end)
    runs = (
        _build_daily_job(spark, options, with_holidays=True).catch_up(*date_range)
        if date_range
        else []
    )
    return not any(run.failed_stage for run in runs)


def _build_daily_job(
    spark: SparkSession, options: Namespace, with_holidays: bool
) -> DailyIngest:
    inputs = Inputs(spark, options.inputs)
    warehouse = Warehouse(spark, options.warehouse)
    holidays = inputs.holidays() if with_holidays else None
    return DailyIngest(warehouse, inputs.extracts(), inputs.watched(), holidays)


def _adjust(spark: SparkSession, options: Namespace) -> bool:
    """Update the adjusted-price marts from the raw history and corporate action inputs."""
    inputs = Inputs(spark, options.inputs)
    AdjustedMarts(spark, options.warehouse).update(
        inputs.raw(), inputs.corporate_actions()
    )
    return True


def _backfill(spark: SparkSession, options: Namespace) -> bool:
    """Run or resume a backfill of a date range. Marts are not updated until the next refresh."""
    date_range = parse_date_range(options.start, options.end)
    if date_range is None:
        return True
    inputs = Inputs(spark, options.inputs)
    sources = (inputs.extracts(), inputs.watched(), inputs.holidays())
    job = Backfill(
        Warehouse(spark, options.warehouse), *sources, *date_range, options.chunk_days
    )
    return job.run().filter(F.col("status") == FAILED).isEmpty()


def _refresh(spark: SparkSession, options: Namespace) -> bool:
    """Refresh the marts, then test them."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.mode == "full":
        refresh.full_refresh(warehouse)
    elif options.mode == "lookback":
        lookback.refresh_with_lookback(warehouse, stage_bars(warehouse.raw.read()))
    else:
        refresh.refresh_changes(warehouse)
    return not run_model_tests(warehouse).failed_tests


def _seed(spark: SparkSession, options: Namespace) -> bool:
    """Build, test and publish a test environment from CSV files."""
    seed_files = read_seed_files(spark, options.files)
    relations = build.build_from_seed(
        Warehouse(spark, options.warehouse), seed_files, options.namespace
    )
    relations.show(truncate=False)
    return relations.filter("failed_tests > 0").isEmpty()


def _stream(spark: SparkSession, options: Namespace) -> bool:
    """Run a streaming job on the Parquet files that arrive in <inbox>/<table name>."""
    inputs = Inputs(spark, options.inputs)

    def read_stream(table: str, schema: Schema) -> DataFrame:
        return read_file_stream(spark, f"{options.inbox}/{table}", schema)

    source_factories = {
        "raw": lambda: read_stream("raw_ohlcv", RAW_SCHEMA),
        "landed": lambda: read_stream("landed_bars", LANDED_SCHEMA),
        "extracts": lambda: {
            v: read_stream(v.extract_table, v.extract_schema) for v in VENDORS
        },
        "watched": inputs.watched,
        "holidays": inputs.holidays,
    }
    job_class = next(job for job in _STREAM_JOBS if job.name == options.job)
    job = job_class(
        Warehouse(spark, options.warehouse),
        *(source_factories[name]() for name in _STREAM_JOBS[job_class]),
    )
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()
    return True


def _query(spark: SparkSession, options: Namespace) -> bool:
    """Run a predefined query and either preview the result or write it to Parquet."""
    result = discover_queries()[options.name](spark, options.inputs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)
    return True


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketbars", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=_get_docstring_summary(command))
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    add_command("import-history", _import_history, "inputs", "warehouse", "publish")
    add_command(
        "backfill",
        _backfill,
        "inputs",
        "warehouse",
        "publish",
        "start",
        "end",
        "chunk-days",
    )

    archive_parser = add_command("archive", _archive, "inputs")
    archive_parser.add_argument(
        "--responses", required=True, help="folder of the new extract tables"
    )

    daily_parser = add_command("daily", _daily, "inputs", "warehouse", "publish")
    daily_parser.add_argument("days", nargs="+", type=date.fromisoformat, metavar="DAY")
    daily_parser.add_argument(
        "--holidays", action="store_true", help="expect nothing of a closed market"
    )
    add_command("catch-up", _catch_up, "inputs", "warehouse", "publish", "start", "end")
    add_command("adjust", _adjust, "inputs", "warehouse")

    refresh_parser = add_command("refresh", _refresh, "warehouse", "publish")
    refresh_parser.add_argument(
        "--mode", choices=["changes", "full", "lookback"], default="changes"
    )

    seed_parser = add_command("seed", _seed, "warehouse")
    seed_parser.add_argument(
        "--files", required=True, help="CSV file, folder or pattern"
    )
    seed_parser.add_argument(
        "--namespace", required=True, help="where to publish the layers"
    )

    stream_parser = add_command("stream", _stream, "inputs", "warehouse")
    stream_parser.add_argument("job", choices=[job.name for job in _STREAM_JOBS])
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which files arrive"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    query_parser = add_command("query", _query, "inputs")
    query_parser.add_argument("name", choices=list(discover_queries()), metavar="NAME")
    query_parser.add_argument("--output", help="new folder for the result, as Parquet")

    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser
