"""Queries that replay a folder's historical data through each streaming job, restarting between micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from apportion.model import ENTRIES, ENTRY_FEED, LEDGER, ENTRIES_WITH_LINEAGE, Table
from apportion.queries.checks import POSSIBLE_DOUBLE_PAYMENTS_SQL
from apportion.queries.common import (
    BALANCES,
    CENTER_NAMES,
    COHORT_DETAILS,
    ENTRY_LINES,
    ENTRY_STATUS,
    LEDGER_VALUE_COLUMNS,
    LEDGER_VALUES,
    MISSING_SHARES,
    MONTH,
    SHARES,
    sql_total,
)
from apportion.sources.store import Snapshot
from apportion.sources.workspace import Workspace
from apportion.streaming import alerts, ingest, totals
from apportion.streaming.replay import replay
from apportion.streaming.runtime import StreamJob


def stream_load_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the expense feed, ingesting each line exactly once, and return the new entries."""
    snapshot = _replay(
        spark, folder, ingest.load_entries, ENTRY_FEED, timed_by="sent_at"
    )
    streamed_entries = snapshot.read(ENTRIES_WITH_LINEAGE).filter(
        col("line_id").isNotNull()
    )
    return streamed_entries.select(
        "line_id",
        "center_id",
        "incurred_on",
        "vendor",
        "category",
        "amount_usd",
        "description",
    )


STREAM_LOAD_ENTRIES_SQL = f"""
    SELECT DISTINCT line_id, center_id, spent_on AS incurred_on, vendor, category, amount AS amount_usd, description
    FROM {ENTRY_LINES} WHERE valid AND center_id IS NOT NULL"""


def stream_apply_allocations(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each expense as it arrives and return the full ledger."""
    return _replay(spark, folder, ingest.apply_allocations, ENTRIES).ledger.select(
        *LEDGER_VALUE_COLUMNS
    )


STREAM_APPLY_ALLOCATIONS_SQL = f"""
    SELECT {LEDGER_VALUES} FROM allocations UNION ALL SELECT {LEDGER_VALUES} FROM {MISSING_SHARES}"""


def stream_center_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the streaming aggregate of spend by center and month."""
    return _replay(spark, folder, totals.center_monthly, ENTRIES).read(
        totals.CENTER_SPEND
    )


STREAM_CENTER_MONTHLY_SQL = f"""
    SELECT cost_center, {MONTH} AS month, {sql_total("amount_usd")} AS total_spend, count(*) AS entry_count
    FROM cost_entries JOIN {CENTER_NAMES} USING (center_id) GROUP BY ALL"""


def stream_cohort_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the streaming aggregate of rule-based accruals by cohort and month."""
    return _replay(spark, folder, totals.cohort_monthly, ENTRIES).read(
        totals.COHORT_ACCRUALS
    )


STREAM_COHORT_MONTHLY_SQL = f"""
    SELECT cohort_code, month, {sql_total("allocated_amount")} AS accrued_total, count(*) AS entry_count
    FROM {SHARES} JOIN {COHORT_DETAILS} USING (cohort_id) GROUP BY ALL"""


def stream_entry_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest published allocation status of each expense."""
    return totals.current_statuses(
        _replay(spark, folder, totals.entry_status, ENTRIES, LEDGER)
    )


STREAM_ENTRY_STATUS_SQL = f"""
    SELECT cost_entry_id, amount_usd, allocation_count, allocated_total, {ENTRY_STATUS} AS status FROM {BALANCES}"""


def stream_overdue_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for expenses with no allocation within ten days of being loaded."""
    return (
        _replay(spark, folder, alerts.overdue_entries, ENTRIES, LEDGER)
        .read(alerts.OVERDUE_ALERTS)
        .drop("due_on")
    )


STREAM_OVERDUE_ENTRIES_SQL = """
    FROM (SELECT id AS cost_entry_id, center_id, amount_usd, created_at + INTERVAL 240 HOUR AS due_at
          FROM cost_entries) e
    WHERE NOT EXISTS (FROM allocations a WHERE a.cost_entry_id = e.cost_entry_id AND a.created_at <= due_at)
      AND due_at < greatest((SELECT max(created_at) FROM cost_entries), (SELECT max(created_at) FROM allocations))"""


def stream_duplicate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for possible duplicate payments."""
    return (
        _replay(spark, folder, alerts.duplicate_alerts, ENTRIES)
        .read(alerts.DUPLICATE_ALERTS)
        .drop("incurred_on")
    )


STREAM_DUPLICATE_ALERTS_SQL = f"SELECT cost_entry_id, match_count, first_match_id FROM ({POSSIBLE_DOUBLE_PAYMENTS_SQL})"


def _replay(
    spark: SparkSession,
    folder: str,
    job: Callable[..., StreamJob],
    *streams: Table,
    timed_by: str = "created_at",
) -> Snapshot:
    tables = Workspace(spark, folder)
    return replay(job, tables, streams, tables.trial_store(), timed_by)
