"""Split shared expenses across program cohorts: load, allocate, check and report."""

from __future__ import annotations

import argparse
import inspect
import json
import os
import re
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from apportion import queries
from apportion.errors import ApportionError, StoreError
from apportion.functions.dates import DateRange
from apportion.model import (
    ALLOCATION_FEED,
    ENTRIES,
    ENTRY_EDITS,
    ENTRY_FEED,
    FEEDS,
    LEDGER,
    LEDGER_BACKUP,
    RULE_EDITS,
    SETUP_FEEDS,
    quarantine_of,
)
from apportion.operators import reports
from apportion.operators.audit import store_integrity_audit
from apportion.operators.reconciliation import ledger_changes
from apportion.plans import edits, exports, ledger, loading, runs, summaries
from apportion.queries.allocation import allocation_run_counts
from apportion.session import build_session
from apportion.sources.csv_files import write_csv
from apportion.sources.database import Database
from apportion.sources.store import Store
from apportion.sources.tables import TableFolder, read_table
from apportion.sources.workspace import Workspace
from apportion.streaming import alerts, ingest, totals
from apportion.streaming.runtime import read_parquet_stream

URL_VARIABLE = "APPORTION_JDBC_URL"

# Maps each streaming job name to its builder and the tables it reads from the landing folder.
STREAMING_JOBS = {
    "load-entries": (ingest.load_entries, [ENTRY_FEED]),
    "apply": (ingest.apply_allocations, [ENTRIES]),
    "center-monthly": (totals.center_monthly, [ENTRIES]),
    "cohort-monthly": (totals.cohort_monthly, [ENTRIES]),
    "entry-status": (totals.entry_status, [ENTRIES, LEDGER]),
    "overdue": (alerts.overdue_entries, [ENTRIES, LEDGER]),
    "duplicates": (alerts.duplicate_alerts, [ENTRIES]),
}

# Append-only tables: every load or micro-batch adds a new folder.
APPEND_ONLY_LOGS = (
    *map(quarantine_of, (*FEEDS, RULE_EDITS, ENTRY_EDITS)),
    ingest.SEEN_LINES,
    totals.STATUS_CHANGES,
    alerts.SEEN_PAYMENTS,
)


def calendar_day(text: str) -> date:
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(text)
    return date.fromisoformat(text)


def location(text: str) -> str:
    if not text.strip():
        raise ValueError(text)
    return text


ARGUMENTS: dict[str, dict[str, Any]] = {
    "store": {"type": location, "help": "location of the store"},
    "folder": {"type": location, "help": "a store, or a folder of tables"},
    "tables": {
        "type": location,
        "help": "folder that holds the stored tables as <name>.parquet",
    },
    "feeds": {
        "type": location,
        "help": "folder that holds the feeds and edit logs as <name>.parquet or <name>.csv",
    },
    "landing": {
        "type": location,
        "help": "folder in which Parquet files land, in one subfolder per table",
    },
    "output": {"type": location, "help": "folder to write to"},
    "backup": {
        "type": location,
        "help": "Parquet file or folder with a copy of the ledger",
    },
    "start": {"type": calendar_day, "help": "first day, as yyyy-mm-dd"},
    "end": {"type": calendar_day, "help": "last day, as yyyy-mm-dd"},
    "run": {"help": "name of the run; give it again to resume after a stop"},
    "name": {
        "choices": sorted(queries.catalog()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "job": {"choices": list(STREAMING_JOBS)},
    "statement": {"help": "SQL over the five tables and the views v_<report>"},
    "--start": {
        "type": calendar_day,
        "help": "first day of the period, for queries that have one",
    },
    "--end": {"type": calendar_day, "help": "last day of the period"},
    "--feeds": {"type": location, "help": "load the four feeds from this folder"},
    "--only": {
        "nargs": "+",
        "choices": [feed.name for feed in SETUP_FEEDS],
        "help": "load just these feeds",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail a feed's load on an invalid line",
    },
    "--run": {
        "help": "name of the run; feeds that it has loaded already are passed over"
    },
    "--months-per-step": {
        "type": int,
        "default": 1,
        "help": "months to commit together (default: %(default)s)",
    },
    "--keep-ledger": {
        "action": "store_true",
        "help": "change the rules without reallocating",
    },
    "--every": {"help": 'keep running, with a batch this often, such as "1 minute"'},
    "--format": {
        "choices": ["parquet", "csv"],
        "default": "parquet",
        "help": "file format (default: %(default)s)",
    },
    "--since": {
        "type": int,
        "help": "the earlier version (default: the one before the later)",
    },
    "--until": {"type": int, "help": "the later version (default: the latest)"},
    "--schema": {"help": "database schema that holds the tables"},
    "--save": {
        "type": location,
        "help": "write the whole result to this new folder instead of printing its start",
    },
    "--csv": {"action": "store_true", "help": "save as CSV rather than Parquet"},
    "--rows": {
        "type": int,
        "default": 50,
        "help": "how many rows to print (default: %(default)s)",
    },
}
TABLE_OUTPUT_OPTIONS = ("--save", "--csv", "--rows")

Result = DataFrame | dict[str, Any] | None
Handler = Callable[[SparkSession, argparse.Namespace], Result]
COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def command(*arguments: str) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand named after it, using its docstring as help text."""

    def register(handler: Handler) -> Handler:
        COMMANDS[handler.__name__.replace("_", "-")] = (handler, arguments)
        return handler

    return register


@command("store", "--feeds", "--only", "--strict", "--run")
def setup(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any] | None:
    """Create the store if it does not exist, and optionally load the feeds."""
    Store.create(spark, args.store)
    return load(spark, args) if args.feeds else None


@command("store", "tables")
def adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize a store from existing Parquet tables without copying them."""
    Store.adopt(TableFolder(spark, args.tables), args.store)


@command("store", "feeds", "--only", "--strict", "--run")
def load(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    """Load centers, cohorts, expenses and rules from their feeds."""
    feeds = [feed for feed in SETUP_FEEDS if not args.only or feed.name in args.only]
    counts = loading.load_feeds(
        Store(spark, args.store),
        TableFolder(spark, args.feeds),
        feeds,
        args.strict,
        args.run,
    )
    return {table: count._asdict() for table, count in counts.items()}


@command("store", "feeds", *TABLE_OUTPUT_OPTIONS)
def load_batches(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load each batch of expenses atomically."""
    return loading.load_entry_batches(
        Store(spark, args.store), TableFolder(spark, args.feeds).read(ENTRY_FEED)
    )


@command("store", "start", "end", *TABLE_OUTPUT_OPTIONS)
def preview(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the rows that applying or recalculating a date range would change."""
    return allocation_run_counts(spark, args.store, _get_date_range(args))


@command("store", "start", "end")
def apply(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    """Insert missing allocations into the ledger for a date range."""
    return {
        "inserted_count": ledger.apply_allocations(
            Store(spark, args.store), _get_date_range(args)
        )
    }


@command("store", "start", "end")
def recalculate(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    """Recompute and overwrite all allocations in a date range using the current rules."""
    return ledger.recalculate_allocations(
        Store(spark, args.store), _get_date_range(args)
    )._asdict()


@command("store", "start", "end")
def clear(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    """Delete all allocations in a date range."""
    return {
        "deleted_count": ledger.clear_allocations(
            Store(spark, args.store), _get_date_range(args)
        )
    }


@command("store", "run", "--months-per-step")
def backfill(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    """Backfill allocations for all history in resumable steps."""
    months = ledger.backfill_allocations(
        Store(spark, args.store), args.run, args.months_per_step
    )
    return {"months": [month.isoformat() for month in months]}


@command("store", *TABLE_OUTPUT_OPTIONS)
def restate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Recalculate every month that has no conflicting rules."""
    return ledger.recalculate_month_by_month(Store(spark, args.store))


@command("store", "feeds")
def post(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    """Upsert manual allocations into the ledger."""
    feed_df = TableFolder(spark, args.feeds).read(ALLOCATION_FEED)
    return {
        "posted_count": ledger.post_manual_allocations(
            Store(spark, args.store), feed_df
        ).count()
    }


@command("store", "feeds", *TABLE_OUTPUT_OPTIONS)
def insert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Insert manual allocations atomically per entry, without updating existing rows."""
    feed_df = TableFolder(spark, args.feeds).read(ALLOCATION_FEED)
    return ledger.insert_allocations_strict(Store(spark, args.store), feed_df)


@command("store", "backup", "start", "end")
def restore(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    """Restore the allocations in a date range from a backup."""
    backup_df = read_table(spark, LEDGER_BACKUP, args.backup)
    return ledger.restore_allocations(
        Store(spark, args.store), backup_df, _get_date_range(args)
    )._asdict()


@command("store", "--since", "--until", *TABLE_OUTPUT_OPTIONS)
def changes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the ledger rows that were added, removed or changed between two versions of the store."""
    store = Store(spark, args.store)
    new = store.snapshot(args.until)
    return ledger_changes(
        store.snapshot(args.since or max(new.version - 1, 1)).ledger, new.ledger
    )


@command("store", "feeds", "--keep-ledger")
def edit_rules(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    """Merge the rule edit log and reallocate the affected entries."""
    store = Store(spark, args.store)
    edits_df = TableFolder(spark, args.feeds).read(RULE_EDITS)
    if args.keep_ledger:
        return {"edited_count": edits.merge_rule_edits(store, edits_df).count()}
    return edits.reallocate_after_rule_edits(store, edits_df)._asdict()


@command("store", "feeds")
def edit_entries(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    """Merge the expense edit log and update the affected allocations."""
    edits_df = TableFolder(spark, args.feeds).read(ENTRY_EDITS)
    return edits.reallocate_after_entry_edits(
        Store(spark, args.store), edits_df
    )._asdict()


@command("store")
def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the materialized monthly cohort summary."""
    summaries.refresh_cohort_monthly(Store(spark, args.store))


@command("store", "output", "--format", *TABLE_OUTPUT_OPTIONS)
def export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export the nine standard reports, each to a folder named after it, and print their control totals."""
    export_fn = (
        exports.export_reports_csv if args.format == "csv" else exports.export_reports
    )
    return export_fn(Store(spark, args.store).snapshot(), args.output)


@command("store", "output")
def journal(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write balanced journal lines for the general ledger as CSV."""
    exports.export_journal(Store(spark, args.store).snapshot(), args.output)


@command("store", "feeds", "start", "end", "output", "run", *TABLE_OUTPUT_OPTIONS)
def close(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the feeds, allocate a date range and write the reports in a single resumable run."""
    store = Store(spark, args.store)
    feeds = TableFolder(spark, args.feeds)
    return runs.load_allocate_report(
        store, feeds, _get_date_range(args), args.output, args.run
    )


@command("store", "start", "end", *TABLE_OUTPUT_OPTIONS)
def rehearse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Dry-run apply and recalculate for a date range on a scratch branch, and count table and report rows."""
    return runs.row_count_audit(Store(spark, args.store), _get_date_range(args))


@command("store")
def audit(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    """Validate all constraints on the five tables, and fail on any violation."""
    checks = store_integrity_audit(Store(spark, args.store).snapshot()).collect()
    errors = [
        f"{row.violations} rows of {row.table_name} fail {row.check_name}"
        for row in checks
        if row.violations
    ]
    if errors:
        raise StoreError("; ".join(errors))
    return {"violations": 0}


@command("store")
def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the store's tables into fewer files, partitioning entries and the ledger by month."""
    runs.compact(Store(spark, args.store), APPEND_ONLY_LOGS)


@command("store")
def unused(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    """List the folders that the latest snapshot no longer references, without deleting them."""
    return {"folders": Store(spark, args.store).snapshot().unused_folders()}


@command("job", "store", "landing", "--every")
def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job until all available data is processed, or indefinitely with --every."""
    build_job, tables = STREAMING_JOBS[args.job]
    streams = [
        read_parquet_stream(spark, table, f"{args.landing}/{table.name}")
        for table in tables
    ]
    build_job(*streams, Store(spark, args.store)).start(args.every).awaitTermination()


@command("store", "--schema")
def import_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the five tables from the database at $APPORTION_JDBC_URL into the store."""
    _get_database(spark, args).import_into(Store.create(spark, args.store))


@command("store", "--schema")
def publish(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    """Insert missing allocations into the database at $APPORTION_JDBC_URL."""
    return {
        "published_count": _get_database(spark, args).publish_allocations(
            Store(spark, args.store).snapshot().ledger
        )
    }


@command("name", "folder", "--start", "--end", *TABLE_OUTPUT_OPTIONS)
def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a read-only report, check or analysis by name."""
    query_fn = queries.catalog()[args.name]
    if not (args.start or args.end):
        return query_fn(spark, args.folder)
    if "period" not in inspect.signature(query_fn).parameters:
        raise ApportionError(f"{args.name} covers all dates and takes no period")
    return query_fn(
        spark,
        args.folder,
        period=DateRange(args.start or date.min, args.end or date.max),
    )


@command("folder", "statement", *TABLE_OUTPUT_OPTIONS)
def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL against the tables and reports, plus a store's quarantine, summary and alert tables."""
    workspace = Workspace(spark, args.folder)
    reports.register_views(workspace)
    for name, df in workspace.derived_tables().items():
        df.createOrReplaceTempView(name)
    return spark.sql(args.statement)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="apportion", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 2 for invalid arguments and 1 for a failed job."""
    args = build_parser().parse_args(argv)
    try:
        _output_result(args.handler(build_session(), args), args)
    except (ApportionError, AnalysisException) as exc:
        print(f"apportion: {exc}", file=sys.stderr)
        return 1
    return 0


def _output_result(result: Result, args: argparse.Namespace) -> None:
    if result is None:
        return
    if not isinstance(result, DataFrame):
        print(json.dumps(result))
    elif not args.save:
        result.show(args.rows, truncate=False)
    elif args.csv:
        write_csv(result, args.save)
    else:
        result.write.parquet(args.save)


def _get_date_range(args: argparse.Namespace) -> DateRange:
    return DateRange(args.start, args.end)


def _get_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    if not (url := os.environ.get(URL_VARIABLE)):
        raise ApportionError(f"set {URL_VARIABLE} to the JDBC URL of the database")
    return Database(spark, url, args.schema)
