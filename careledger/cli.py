"""Run a job over a folder of Parquet tables: ``python -m careledger COMMAND --help``."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from careledger.layouts import SERVICES, LayoutError
from careledger.plans.appointments import exports, quality
from careledger.plans.appointments import queries as appointment_queries
from careledger.plans.appointments.inputs import AppointmentInputs
from careledger.plans.deliveries import files, folders
from careledger.plans.deliveries import queries as delivery_queries
from careledger.plans.extracts import catalogue, dashboards, jobs, publishing
from careledger.plans.extracts import queries as extract_queries
from careledger.plans.extracts.selections import current_issues
from careledger.plans.extracts.windows import SOURCE_DATE_COLUMNS, Days
from careledger.plans.forecasts import no_show, wait_days
from careledger.plans.forecasts import queries as forecast_queries
from careledger.plans.incremental import corrections, periods, summaries
from careledger.plans.indicators import queries as indicator_queries
from careledger.session import build_session
from careledger.sinks.tables import StoredTable
from careledger.sources import extracts
from careledger.sources.landed import read_files
from careledger.sources.reports import read_report
from careledger.sources.tables import read_table, table_location
from careledger.streaming import queries as stream_queries

Arguments = argparse.Namespace


def _discover_queries(*modules) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


REPORTS = _discover_queries(
    appointment_queries,
    delivery_queries,
    extract_queries,
    indicator_queries,
    forecast_queries,
)
STREAMS = _discover_queries(stream_queries)

# Maps each nightly job to its publish function and source tables.
NIGHTLY_JOBS = {
    "outpatient": (jobs.publish_outpatient, "bookings", "agenda", "services"),
    "consults": (jobs.publish_consults, "inpatient_consults"),
    "discharges": (jobs.publish_discharges, "discharges"),
    "readmissions": (jobs.publish_readmissions, "discharges"),
    "production": (jobs.publish_production, "production_lines"),
    "record-usage": (jobs.publish_record_usage, "record_usage"),
    "pharmacy": (jobs.publish_pharmacy, "pharmacy_issues", "pharmacy_stock"),
}


def _resolve_source(
    spark: SparkSession, args: Arguments, table_name: str
) -> extracts.Source:
    """Resolve a table from the database at --url if given, otherwise from the data folder."""
    if args.url and table_name != "services":
        return _database_table(args, table_name)
    return read_table(spark, args.data, table_name)


def _database_table(args: Arguments, table_name: str) -> extracts.DatabaseTable:
    database = extracts.Database(args.url)
    return extracts.DatabaseTable(
        database, table_name, args.split_column, args.connections
    )


def _load_catalogue(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, catalogue.Extractor]:
    """Return the job descriptors, including any optional columns, and their extractor."""
    sources = {
        name: (
            _database_table(args, name) if args.url else table_location(args.data, name)
        )
        for name in SOURCE_DATE_COLUMNS
    }
    descriptors = spark.read.parquet(table_location(args.data, "extract_jobs"))
    return descriptors, catalogue.with_transforms(catalogue.from_tables(sources))


def appointments(spark: SparkSession, args: Arguments) -> None:
    """Write the five appointment workbooks from the bookings, agenda and service lookup."""
    inputs = args.bookings, args.agenda, args.services
    exports.run_appointment_job(spark, *inputs, args.output, args.strict).show()


def validate(spark: SparkSession, args: Arguments) -> None:
    """Export rows with an invalid date or duration for review."""
    reports = AppointmentInputs.from_tables(spark, args.data).reports
    quality.validate_reports(reports, args.output, args.strict)


def deliveries(spark: SparkSession, args: Arguments) -> None:
    """Validate the files in a landing folder and write reports for each delivery."""
    landed_files = read_files(spark, args.landing)
    files.validate_files(landed_files, f"{args.output}/quarantine").groupBy(
        "verdict"
    ).count().show()
    folders.write_folder_reports(
        landed_files, read_report(spark, args.services, SERVICES), args.output
    )


def nightly(spark: SparkSession, args: Arguments) -> None:
    """Run a nightly extract for one date, or backfill every date through --until."""
    publish, *tables = NIGHTLY_JOBS[args.job]
    sources = [_resolve_source(spark, args, table) for table in tables]
    publish(
        spark,
        *sources,
        args.output,
        Days(args.date, args.until or args.date),
        resume=args.resume,
    )


def inventory(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the pharmacy inventory snapshot."""
    jobs.publish_inventory(
        spark, _resolve_source(spark, args, "pharmacy_stock"), args.output
    )


def obligations(spark: SparkSession, args: Arguments) -> None:
    """Publish one fiscal year of contract obligations."""
    source = _resolve_source(spark, args, "obligations")
    jobs.publish_obligations(spark, source, args.output, args.year)


def night(spark: SparkSession, args: Arguments) -> int:
    """Run every job in the descriptor table for one date; exit with 1 if any job fails."""
    run_log = catalogue.run_catalogue(
        *_load_catalogue(spark, args), args.output, args.date, args.resume
    )
    run_log.groupBy("status").count().show()
    return 0 if run_log.filter("status = 'failed'").isEmpty() else 1


def deliver(spark: SparkSession, args: Arguments) -> None:
    """Write every extract in the descriptor table to one folder, using fixed file names."""
    run_dates = Days(args.date, args.until or args.date).each()
    dashboards.deliver_nightly_files(
        *_load_catalogue(spark, args), args.output, run_dates
    ).show(truncate=False)


def window(spark: SparkSession, args: Arguments) -> None:
    """Publish a date window from a Parquet table, or from a database table if --url is given."""
    date_range = Days(args.date, args.until or args.date)
    source = args.source
    if args.url:
        source = _database_table(args, args.source)
    df = extracts.extract_window(spark, source, args.column, *date_range)
    publishing.overwrite_dataset(
        df, date_range.label(args.name), args.output, args.format
    )


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Refresh pharmacy issues for open months; without --look-back, load every month."""
    issues = read_table(spark, args.data, "pharmacy_issues")
    periods.refresh_periods(
        issues, "issued_at", args.output, args.date, args.look_back, current_issues
    )


def merge(spark: SparkSession, args: Arguments) -> None:
    """Upsert a batch of pharmacy issues into the table of current revisions."""
    corrections.upsert_issues(
        read_table(spark, args.data, "pharmacy_issues"), args.output
    )


def load(spark: SparkSession, args: Arguments) -> None:
    """Ingest the data folder's bookings into a stored summary as a numbered load."""
    summaries.ingest_load(
        AppointmentInputs.from_tables(spark, args.data), args.number, args.output
    )


def restate(spark: SparkSession, args: Arguments) -> None:
    """Restate the summary with the updated --services lookup, publishing it first if missing."""
    inputs = AppointmentInputs.from_tables(spark, args.data)
    summary_path = f"{args.output}/summary"
    if not StoredTable(spark, summary_path).exists():
        summaries.publish_summary(inputs, summary_path)
    moved_groups = summaries.restate_summary(
        inputs, read_report(spark, args.services, SERVICES), summary_path
    )
    publishing.overwrite_dataset(moved_groups, "moved_groups", args.output, args.format)


def train(spark: SparkSession, args: Arguments) -> None:
    """Train the no-show and wait-time models on all bookings and save them to a new folder."""
    bookings = read_table(spark, args.data, "bookings")
    no_show.train(no_show.build_booking_features(bookings), f"{args.output}/no_show")
    wait_days.train(
        wait_days.prepare_training_requests(bookings), f"{args.output}/wait_days"
    )


def score(spark: SparkSession, args: Arguments) -> None:
    """Score bookings with the saved models."""
    bookings = read_table(spark, args.data, "bookings")
    no_show_predictions = no_show.score(
        no_show.build_booking_features(bookings), no_show.load(f"{args.models}/no_show")
    )
    wait_predictions = wait_days.score(
        wait_days.prepare_scoring_requests(bookings),
        wait_days.load(spark, f"{args.models}/wait_days"),
    )
    publishing.overwrite_dataset(
        no_show_predictions, "no_show", args.output, args.format
    )
    publishing.overwrite_dataset(
        wait_predictions, "wait_days", args.output, args.format
    )


def report(spark: SparkSession, args: Arguments) -> None:
    """Publish one report, audit or indicator under its name."""
    publishing.overwrite_dataset(
        REPORTS[args.report](spark, args.data), args.report, args.output, args.format
    )


def stream(spark: SparkSession, args: Arguments) -> None:
    """Update a stream's stored table with newly arrived files."""
    STREAMS[args.stream](spark, args.data, args.output)


def status(spark: SparkSession, args: Arguments) -> None:
    """List a published folder's current files by dataset, followed by any superseded runs."""
    table = StoredTable(spark, args.output)
    if not table.exists():
        raise FileNotFoundError(f"nothing is published in {table.root}")
    for dataset, locations in sorted(table.locations().items()):
        print(dataset, *locations, sep="\n  ")
    if superseded := table.superseded():
        print("(superseded)", *superseded, sep="\n  ")


_REPORT_FILE = (
    "a .csv, .xlsx or .parquet location, or a stem: its CSV, else its workbook"
)
_OPTIONS = {
    "job": {"choices": NIGHTLY_JOBS},
    "report": {"choices": REPORTS, "metavar": "REPORT", "help": ", ".join(REPORTS)},
    "stream": {"choices": STREAMS, "metavar": "STREAM", "help": ", ".join(STREAMS)},
    "--data": {
        "required": True,
        "help": "folder that holds each table as NAME.parquet",
    },
    "--output": {"required": True, "help": "folder to publish in"},
    "--bookings": {"required": True, "help": _REPORT_FILE},
    "--agenda": {"required": True, "help": _REPORT_FILE},
    "--services": {"required": True, "help": _REPORT_FILE},
    "--landing": {"required": True, "help": "folder with one subfolder per delivery"},
    "--models": {"required": True, "help": "output folder of an earlier train command"},
    "--source": {
        "required": True,
        "help": "Parquet location, or table name with --url",
    },
    "--column": {"required": True, "help": "the source's date column"},
    "--name": {"required": True, "help": "stem of the published name"},
    "--url": {"help": "JDBC address of a database to read the source tables from"},
    "--split-column": {
        "help": "whole-number column that shares a table among the connections"
    },
    "--connections": {"type": int, "default": extracts.DatabaseTable.connections},
    "--date": {"required": True, "type": dt.date.fromisoformat, "help": "YYYY-MM-DD"},
    "--until": {"type": dt.date.fromisoformat, "help": "last date of a range"},
    "--year": {"required": True, "type": int},
    "--number": {
        "required": True,
        "type": int,
        "help": "a load is only ever added once",
    },
    "--look-back": {"type": int, "help": "days for which a month stays open"},
    "--format": {"choices": publishing.FILE_FORMATS, "default": "xlsx"},
    "--strict": {"action": "store_true", "help": "fail on an invalid date or duration"},
    "--resume": {
        "action": "store_true",
        "help": "skip what a stopped run already published",
    },
}
_DATABASE = "--url --split-column --connections"
_COMMANDS = {
    appointments: "--bookings --agenda --services --strict",
    validate: "--data --strict",
    deliveries: "--landing --services",
    nightly: f"job --data {_DATABASE} --date --until --resume",
    inventory: f"--data {_DATABASE}",
    obligations: f"--data {_DATABASE} --year",
    night: f"--data {_DATABASE} --date --resume",
    deliver: f"--data {_DATABASE} --date --until",
    window: f"--source {_DATABASE} --column --name --date --until --format",
    refresh: "--data --date --look-back",
    merge: "--data",
    load: "--data --number",
    restate: "--data --services --format",
    train: "--data",
    score: "--data --models --format",
    report: "report --data --format",
    stream: "stream --data",
    status: "",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(prog="careledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in [*options.split(), "--output"]:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    if getattr(args, "until", None) and args.until < args.date:
        parser.error("--until is before --date")
    try:
        return args.command(build_session(), args) or 0
    except (LayoutError, quality.InvalidValueError, FileNotFoundError) as error:
        print(f"careledger: {error}", file=sys.stderr)
        return 1
