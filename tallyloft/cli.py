"""Command-line interface that runs one job per invocation, for use with any scheduler.

The exit status is 0 only if the job's table was published.
"""

from __future__ import annotations

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import NamedTuple, get_args

from pyspark.sql import DataFrame, SparkSession

from tallyloft import storage
from tallyloft.analytics.revenue import monthly_channel_revenue
from tallyloft.errors import LoadError
from tallyloft.operators.conform import columns_to_ddl
from tallyloft.plans import daily, downloads, forecasts, name_lists, summaries
from tallyloft.plans.replication import Replication, source_columns
from tallyloft.session import create_job_session
from tallyloft.sources import datasets
from tallyloft.sources.csv_bodies import Header
from tallyloft.sources.csv_files import (
    SINGLE_COLUMN_NULL_MARKER,
    CsvFormat,
    csv_folder_source,
)
from tallyloft.sources.databases import DatabaseTable
from tallyloft.sources.downloads import Fetcher
from tallyloft.sources.text_files import read_text_files
from tallyloft.streaming.feeds import read_file_stream
from tallyloft.streaming.loads import upsert_latest
from tallyloft.warehouse.loader import Mode, bulk_load
from tallyloft.warehouse.partitions import list_unreferenced_versions
from tallyloft.warehouse.statements import run_sql
from tallyloft.warehouse.tables import BucketSpec, Schema, Table

log = logging.getLogger(__name__)

OPTIONS = {
    "source": dict(
        required=True, help="schema of the raw tables, or a folder of NAME.parquet"
    ),
    "run-date": dict(
        required=True, type=date.fromisoformat, help="the (first) date to process"
    ),
    "last-date": dict(
        required=True, type=date.fromisoformat, help="the last date to process"
    ),
    "header": dict(
        choices=get_args(Header), default="always", help="when line 1 is dropped"
    ),
    "zone": dict(default="UTC", help="time zone in which forecasts are dated"),
    "url-list": dict(
        required=True, help="text file, or folder of them, with one URL per line"
    ),
    "allow-scheme": dict(
        nargs="+", default=Fetcher.schemes, help="URL schemes to follow"
    ),
    "url": dict(
        required=True, help="address with {location_id}, ending where the key goes"
    ),
    "locations": dict(
        default="weather_forecast", help="source table with a location_id column"
    ),
    "key-file": dict(type=Path, help="file that holds the access key"),
    "source-table": dict(default="nps", help="name of the table to replicate"),
    "jdbc-options": dict(
        type=Path, help="JSON file of JDBC options, if the source is a database"
    ),
    "primary-key": dict(nargs="+", default=["id"], help="columns that identify a row"),
    "order-key": dict(
        nargs="+", default=["created_at"], help="columns that order its versions"
    ),
    "time-column": dict(default="created_at", help="column that dates a row"),
    "personal-data": dict(nargs="+", default=[], help="columns to hide from analysts"),
    "staging": dict(
        help="folder for the staged CSV files; by default next to the table"
    ),
    "refuse-leftovers": dict(
        action="store_true", help="fail if the staging folder holds files"
    ),
    "slice-by": dict(
        help="number or text column to cut by; by default the first key column"
    ),
    "slices": dict(
        type=int, default=DatabaseTable.slices, help="how many ranges to read at once"
    ),
    "retry-pause": dict(
        type=float, default=daily.RETRY_PAUSE_SECONDS, help="in seconds"
    ),
    "declare": dict(
        required=True, help="columns in SQL, such as 'id BIGINT, note VARCHAR(8)'"
    ),
    "buckets": dict(
        type=int, help="bucket by the primary key, so that upserts shuffle less"
    ),
    "partition-by": dict(help="a date column, so that loads can rewrite single days"),
    "files": dict(required=True, help="folder of input files"),
    "follow": dict(
        type=float, metavar="SECONDS", help="keep running, and publish this often"
    ),
    "mode": dict(required=True, choices=get_args(Mode)),
    "columns": dict(
        nargs="+", default=[], help="the columns in the files; by default all"
    ),
    "delimiter": dict(default=","),
    "skip-header": dict(
        action="store_true", help="each file begins with a header line"
    ),
    "csv-option": dict(
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="as Spark takes it",
    ),
    "row": dict(
        nargs="+", action="append", required=True, metavar="VALUE", help=r"\N is null"
    ),
    "sql-file": dict(
        required=True, type=Path, help="Spark SQL query with :name markers"
    ),
    "parameter": dict(nargs=2, action="append", default=[], metavar=("NAME", "VALUE")),
}
KEY_OPTIONS = ("primary-key", "order-key", "personal-data")
FETCH_OPTIONS = ("key-file", "allow-scheme")
FORMAT_OPTIONS = ("delimiter", "skip-header", "csv-option")
STAGING_OPTIONS = ("staging", "refuse-leftovers", *FORMAT_OPTIONS)
DATABASE_OPTIONS = ("jdbc-options", "slice-by", "slices")
REPLICATION_OPTIONS = (
    "source",
    "source-table",
    "time-column",
    *DATABASE_OPTIONS,
    *KEY_OPTIONS,
    *STAGING_OPTIONS,
)


class Job(NamedTuple):
    run: Callable[[Table, Namespace], object]
    default_table: str | None
    options: Sequence[str]


def create_table(target: Table, args: Namespace) -> None:
    """Create an empty table if it does not exist."""
    bucket_spec = BucketSpec(args.primary_key, args.buckets) if args.buckets else None
    target.create_if_missing(args.declare, args.partition_by, bucket_spec)


def load_files(target: Table, args: Namespace) -> None:
    """Load delimited files into a table in append, replace or upsert mode."""
    bulk_load(
        csv_folder_source(target.spark, args.files, _build_csv_format(args)),
        target,
        args.mode,
        primary_key=args.primary_key,
        order_key=args.order_key,
        columns=args.columns,
        personal_data=args.personal_data,
    )


def append_rows(target: Table, args: Namespace) -> None:
    """Append literal rows, matching columns by position."""
    target.insert(
        [
            [None if value == SINGLE_COLUMN_NULL_MARKER else value for value in row]
            for row in args.row
        ]
    )


def append_sql(target: Table, args: Namespace) -> None:
    """Append the result of a SQL query, matching columns by position."""
    target.insert(_query(target, args))


def stream_upsert(target: Table, args: Namespace) -> None:
    """Upsert the Parquet files that have arrived in a folder since the last run."""
    stream = read_file_stream(
        target.spark, args.files, columns_to_ddl(target.columns())
    )
    upsert_job = upsert_latest(stream, target, args.primary_key, args.order_key)
    if args.follow:
        upsert_job.follow(args.follow)
    else:
        upsert_job.catch_up()


def publish_sql(target: Table, args: Namespace) -> None:
    """Publish the result of a SQL query, unless it is empty."""
    summaries.publish_summary(_query(target, args), target)


def list_retired(target: Table, args: Namespace) -> None:
    """Print the folders of a table's unreferenced versions, for retention cleanup."""
    for folder in list_unreferenced_versions(target):
        print(folder)


def download(target: Table, args: Namespace) -> None:
    """Download a list of URLs into a table, with the status or error of each."""
    requests = downloads.read_url_lists(target.spark, args.url_list)
    downloads.land_downloads(requests, target, _build_fetcher(args))


def land_files(target: Table, args: Namespace) -> None:
    """Ingest a folder of text files into a table, in the same format as downloads."""
    target.publish(read_text_files(target.spark, args.files))


def refresh_names(target: Table, args: Namespace) -> None:
    """Replace the name table with the downloaded CSV lists."""
    name_lists.refresh_names(
        _read_raw_table(target, args, "name_gender_files"), target, args.header
    )


def poll_forecasts(target: Table, args: Namespace) -> None:
    """Call the weather API for every location and store the raw responses."""
    locations = _read_raw_table(target, args, args.locations)
    downloads.poll_forecasts(locations, target, args.url, _build_fetcher(args))


def refresh_forecasts(target: Table, args: Namespace) -> None:
    """Replace the forecast table with the latest valid response for each location."""
    forecasts.refresh_forecasts(
        _read_raw_table(target, args, "forecast_responses"), target, args.zone
    )


def upsert_forecasts(target: Table, args: Namespace) -> None:
    """Upsert all valid responses into the forecast table."""
    forecasts.upsert_forecasts(
        _read_raw_table(target, args, "forecast_responses"), target, args.zone
    )


def replicate_snapshot(target: Table, args: Namespace) -> None:
    """Replace the replica with a full snapshot of the source table."""
    _build_replication(target, args).snapshot()


def replicate_table(target: Table, args: Namespace) -> None:
    """Load a full snapshot of any source table in append, replace or upsert mode."""
    _build_replication(target, args).snapshot(args.mode)


def replicate_repair(target: Table, args: Namespace) -> None:
    """Reload and print the days before the run date where the replica differs from the source."""
    for day in _build_replication(target, args).repair(args.run_date):
        print(day or "undated")


def replicate_day(target: Table, args: Namespace) -> None:
    """Upsert the source rows for the run date into the replica."""
    _build_replication(target, args).days(args.run_date)


def replicate_backfill(target: Table, args: Namespace) -> None:
    """Backfill a range of run dates, resuming where an earlier run stopped."""
    _build_replication(target, args).backfill(args.run_date, args.last_date)


def nps_daily_run(target: Table, args: Namespace) -> None:
    """Replicate the run date, then publish its NPS from the replica as nps_summary."""
    summary = target.schema.table("nps_summary")
    daily.run_nps_day(
        _build_replication(target, args), summary, args.run_date, args.retry_pause
    )


def nps_summary(target: Table, args: Namespace) -> None:
    """Publish the net promoter score for the run date."""
    summaries.publish_nps_summary(
        _read_raw_table(target, args, "nps"), target, args.run_date
    )


def nps_history(target: Table, args: Namespace) -> None:
    """Recompute the daily NPS history for a date range."""
    summaries.refresh_nps_history(
        _read_raw_table(target, args, "nps"), target, args.run_date, args.last_date
    )


def channel_summary(target: Table, args: Namespace) -> None:
    """Publish every user's first and last channel."""
    channels = _read_raw_table(target, args, "user_session_channel")
    summaries.publish_channel_summary(
        channels, _read_raw_table(target, args, "session_timestamp"), target
    )


def monthly_active_users(target: Table, args: Namespace) -> None:
    """Rebuild the summary of active users per month."""
    channels = _read_raw_table(target, args, "user_session_channel")
    times = _read_raw_table(target, args, "session_timestamp")
    summaries.publish_monthly_active_users(channels, times, target)


def session_facts(target: Table, args: Namespace) -> None:
    """Publish one deduplicated row per session."""
    session_tables = [
        _read_raw_table(target, args, name) for name in datasets.SESSION_TABLES
    ]
    summaries.publish_session_facts(*session_tables, target)


def monthly_revenue(target: Table, args: Namespace) -> None:
    """Publish users, conversion and revenue by month and channel."""
    session_tables = [
        _read_raw_table(target, args, name) for name in datasets.SESSION_TABLES
    ]
    summaries.publish_summary(monthly_channel_revenue(*session_tables), target)


def monthly_kpis(target: Table, args: Namespace) -> None:
    """Publish active users, net revenue and net promoter score by month."""
    session_tables = [
        _read_raw_table(target, args, name) for name in datasets.SESSION_TABLES
    ]
    summaries.publish_monthly_kpis(
        *session_tables, _read_raw_table(target, args, "nps"), target
    )


JOBS = {
    "create-table": Job(
        create_table, None, ["declare", "primary-key", "buckets", "partition-by"]
    ),
    "load-files": Job(
        load_files, None, ["files", "mode", "columns", *FORMAT_OPTIONS, *KEY_OPTIONS]
    ),
    "append-rows": Job(append_rows, None, ["row"]),
    "append-sql": Job(append_sql, None, ["sql-file", "parameter"]),
    "stream-upsert": Job(
        stream_upsert, None, ["files", "primary-key", "order-key", "follow"]
    ),
    "publish-sql": Job(publish_sql, None, ["sql-file", "parameter"]),
    "list-retired": Job(list_retired, None, []),
    "download": Job(download, "name_gender_files", ["url-list", *FETCH_OPTIONS]),
    "land-files": Job(land_files, "name_gender_files", ["files"]),
    "refresh-names": Job(refresh_names, "name_gender", ["source", "header"]),
    "poll-forecasts": Job(
        poll_forecasts,
        "forecast_responses",
        ["source", "locations", "url", *FETCH_OPTIONS],
    ),
    "refresh-forecasts": Job(refresh_forecasts, "weather_forecast", ["source", "zone"]),
    "upsert-forecasts": Job(upsert_forecasts, "weather_forecast", ["source", "zone"]),
    "replicate-snapshot": Job(replicate_snapshot, "nps_replica", REPLICATION_OPTIONS),
    "replicate-table": Job(replicate_table, None, [*REPLICATION_OPTIONS, "mode"]),
    "replicate-repair": Job(
        replicate_repair, "nps_replica", [*REPLICATION_OPTIONS, "run-date"]
    ),
    "replicate-day": Job(
        replicate_day, "nps_replica", [*REPLICATION_OPTIONS, "run-date"]
    ),
    "replicate-backfill": Job(
        replicate_backfill,
        "nps_replica",
        [*REPLICATION_OPTIONS, "run-date", "last-date"],
    ),
    "nps-daily-run": Job(
        nps_daily_run, "nps_replica", [*REPLICATION_OPTIONS, "run-date", "retry-pause"]
    ),
    "nps-summary": Job(nps_summary, "nps_summary", ["source", "run-date"]),
    "nps-history": Job(nps_history, "nps_history", ["source", "run-date", "last-date"]),
    "channel-summary": Job(channel_summary, "channel_summary", ["source"]),
    "monthly-active-users": Job(
        monthly_active_users, "monthly_active_user_summary", ["source"]
    ),
    "session-facts": Job(session_facts, "session_fact", ["source"]),
    "monthly-revenue": Job(monthly_revenue, "monthly_channel_revenue", ["source"]),
    "monthly-kpis": Job(monthly_kpis, "monthly_kpi_summary", ["source"]),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the job specified in ``argv`` and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyloft").setLevel(logging.INFO)
    session = spark or create_job_session(args.job)
    schema = Schema.open(session, args.schema, args.schema_location)
    try:
        JOBS[args.job].run(schema.table(args.table), args)
    except LoadError as error:
        log.error("%s", error)
        return 1
    finally:
        if spark is None:
            storage.discard_work_folders(session)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyloft", description=__doc__)
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        command = commands.add_parser(
            name, help=job.run.__doc__, description=job.run.__doc__
        )
        command.add_argument(
            "--schema", required=True, help="catalog database of the table"
        )
        command.add_argument(
            "--schema-location", help="folder of the schema, if it is new"
        )
        command.add_argument(
            "--table", default=job.default_table, required=not job.default_table
        )
        for option in job.options:
            command.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def _read_raw_table(target: Table, args: Namespace, name: str) -> DataFrame:
    if "/" in args.source:
        return datasets.read_table(target.spark, args.source, name)
    return Schema(target.spark, args.source).table(name).read()


def _query(target: Table, args: Namespace) -> DataFrame:
    return run_sql(
        target.spark, args.sql_file.read_text(encoding="utf-8"), dict(args.parameter)
    )


def _build_csv_format(args: Namespace) -> CsvFormat:
    return CsvFormat(args.delimiter, args.skip_header, options=dict(args.csv_option))


def _build_fetcher(args: Namespace) -> Fetcher:
    api_key = args.key_file.read_text().strip() if args.key_file else ""
    return Fetcher(api_key, schemes=tuple(args.allow_scheme))


def _build_replication(target: Table, args: Namespace) -> Replication:
    if args.jdbc_options:
        source = DatabaseTable(
            target.spark,
            json.loads(args.jdbc_options.read_text()),
            f"{args.source}.{args.source_table}",
            columns_to_ddl(source_columns(target)),
            slice_by=args.slice_by or args.primary_key[0],
            slices=args.slices,
        )
    else:
        source = _read_raw_table(target, args, args.source_table)
    return Replication(
        source,
        target,
        primary_key=args.primary_key,
        order_key=args.order_key,
        time_column=args.time_column,
        personal_data=args.personal_data,
        staging=args.staging,
        allow_leftovers=not args.refuse_leftovers,
        layout=_build_csv_format(args),
    )
