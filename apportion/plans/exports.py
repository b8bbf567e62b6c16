"""Export reports and journals for downstream consumers."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, length, lit
from pyspark.sql.types import StructType

from apportion.concurrency import map_concurrently
from apportion.errors import ExportPathError, UnbalancedJournalError
from apportion.functions.money import total
from apportion.model import COUNT, DATE, ID, MONEY_TOTAL, TEXT, Table
from apportion.operators.chargeback import journal_lines, unbalanced_journals
from apportion.operators.joins import union_all
from apportion.operators.reports import standard_reports
from apportion.scratch import materialize
from apportion.sources.csv_files import read_trusted_csv, write_csv
from apportion.sources.files import SharedPath, write_parquet
from apportion.sources.tables import TableSource

# The empty marker file that identifies an export directory, and the archive directory for previous exports.
EXPORT_MARK = "_EXPORTED"
SUPERSEDED = "_superseded"

# The column summed for each report's control total.
CONTROL_COLUMNS = {
    "cohort_monthly": "allocated_total",
    "center_monthly": "total_spend",
    "center_allocation_balance": "allocation_gap",
    "cohort_category_monthly": "allocated_total",
    "center_allocation_variance": "variance_amount",
    "unallocated_entries": "amount_usd",
    "entry_allocation_status": "allocated_total",
    "allocation_gaps": "allocation_gap",
    "rule_coverage": "total_percent",
}

JOURNAL = Table(
    "journal", {"center_id": ID, "account": TEXT, "amount": MONEY_TOTAL, "month": DATE}
)


def export_reports(tables: TableSource, output: str) -> DataFrame:
    """Write the nine standard reports as Parquet, and return row counts and control totals from the written files.

    Files go directly under ``<output>/<report>``; reading them in filename order preserves the report's sort order.
    All nine reports are staged first, so a failed write leaves the previous export intact. That export is then archived
    in ``<output>/_superseded`` and never deleted. Raises ``ExportPathError`` if a target holds data not from an export.
    """
    schemas = _write_reports(tables, output, write_parquet)
    return union_all(
        tables.spark.read.schema(schema)
        .parquet(f"{output}/{name}")
        .agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            total(CONTROL_COLUMNS[name]).alias("control_total"),
        )
        for name, schema in schemas.items()
    )


def export_reports_csv(tables: TableSource, output: str) -> DataFrame:
    """Write the reports as :func:`export_reports` does, but as CSV files with headers.

    Return each report's header, along with row, null and character counts from the written files.
    """

    def compute_metrics(name: str, columns: list[str]) -> DataFrame:
        report = read_trusted_csv(
            tables.spark,
            Table(name, dict.fromkeys(columns, TEXT)).schema,
            f"{output}/{name}",
        )
        row_length = sum(
            coalesce(length(column), lit(0)).cast(COUNT) for column in columns
        )
        return report.agg(
            lit(name).alias("report"),
            lit(",".join(columns)).alias("header"),
            count("*").alias("row_count"),
            sum(count_if(col(column).isNull()) for column in columns).alias(
                "null_count"
            ),
            coalesce(F.sum(row_length), lit(0)).alias("character_count"),
        )

    return union_all(
        compute_metrics(name, schema.names)
        for name, schema in _write_reports(tables, output, write_csv).items()
    )


def read_report(spark: SparkSession, output: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{output}/{name}")


def export_journal(tables: TableSource, output: str) -> DataFrame:
    """Write the journal lines as CSV to the new directory ``output``, partitioned by month, and read them back.

    Nothing is exported unless every journal balances.
    """
    lines = materialize(journal_lines(tables.ledger, tables.entries, tables.cohorts))
    if unbalanced := unbalanced_journals(lines).count():
        raise UnbalancedJournalError(f"{unbalanced} journals do not add up to 0")
    write_csv(
        lines.hint("rebalance", "month").select(*JOURNAL.columns),
        output,
        folder_per=["month"],
    )
    return read_trusted_csv(tables.spark, JOURNAL.schema, output).select(*lines.columns)


def _write_reports(
    tables: TableSource, output: str, write_fn: Callable[[DataFrame, str], None]
) -> dict[str, StructType]:
    if not output:
        raise ExportPathError("an output folder is required")
    root = SharedPath(tables.spark, output)
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    for name in CONTROL_COLUMNS:
        if (contents := (root / name).names()) and EXPORT_MARK not in contents:
            raise ExportPathError(f"{root / name} exists and was not made by an export")

    reports = standard_reports(tables)
    staging_dir = root / f"_staged-{run_id}"

    def stage_report(name: str) -> None:
        write_fn(reports[name], str(staging_dir / name))
        (staging_dir / name / EXPORT_MARK).publish_text("")

    staging_dir.make_temporary_folder()
    try:
        map_concurrently(tables.spark, stage_report, reports)
        for name in reports:
            if (root / name).exists():
                (root / name).move_to(root / SUPERSEDED / run_id / name)
            (staging_dir / name).move_to(root / name)
    finally:
        staging_dir.remove_temporary_folder()
    return {name: report.schema for name, report in reports.items()}
