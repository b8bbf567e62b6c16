"""Incrementally maintained summary tables derived from the ledger or a stream."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import BinaryType

from apportion.model import COUNT, DATE, ID, LEDGER, MONEY_TOTAL, TEXT, Table
from apportion.operators.vendors import vendor_sketches
from apportion.scratch import materialize
from apportion.sources.store import (
    ScanBounds,
    Store,
    Transaction,
    collect_distinct_months,
)

COHORT_MONTHLY = Table(
    "cohort_monthly_summary",
    {
        "cohort_id": ID,
        "month": DATE,
        "allocated_total": MONEY_TOTAL,
        "allocation_count": COUNT,
    },
    key=("cohort_id", "month"),
    month_from="month",
)
VENDOR_SKETCHES = Table(
    "vendor_sketches", {"program_name": TEXT, "month": DATE, "sketch": BinaryType()}
)


def upsert(txn: Transaction, table: Table, rows: DataFrame) -> DataFrame:
    """Upsert ``rows`` by the table's key and return them materialized. A key must stay in its month partition.

    New keys are appended, and only the files that contain a replaced row are rewritten.
    """
    rows = materialize(rows.select(*table.columns))
    bounds = ScanBounds.of(rows, table.key[0], table.month_from)
    if bounds.lowest is not None:
        txn.delete(
            table, rows.select(*table.key), bounds.months, bounds.covers(table.key[0])
        )
        txn.append(table, rows)
    return rows


def add_to_totals(txn: Transaction, table: Table, increments: DataFrame) -> None:
    """Add ``increments`` to the per-key totals in ``table``.

    Only the affected month partitions are rewritten. ``increments`` is evaluated twice.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in table.columns if name not in table.key
    ]
    if months := collect_distinct_months(increments, table.month_from):
        merged = txn.read(table, months).union(increments.select(*table.columns))
        txn.replace(table, merged.groupBy(*table.key).agg(*sum_exprs), months)


def refresh_cohort_monthly(store: Store, before: datetime | None = None) -> None:
    """Incrementally refresh the monthly cohort summary, optionally only up to the load time ``before``.

    The summary tracks a high-water mark: the last ledger id and the cutoff, if any. Only rows past it are added,
    so the refresh is idempotent and clock skew cannot cause a new row to be missed. The high-water mark cannot
    detect deletes or updates, so any ledger change other than an insert triggers a full rebuild.
    """
    watermark_key = f"{COHORT_MONTHLY.name}.covers"
    with store.transaction() as txn:
        watermark, rows = txn.marks.get(watermark_key), txn.monthly_ledger()
        if not watermark or watermark["revision"] != txn.last_revised(LEDGER):
            txn.truncate(COHORT_MONTHLY)
        elif watermark["before"] is None:
            rows, before = rows.filter(col("id") > watermark["last_id"]), None
        else:
            previous_cutoff = datetime.fromisoformat(watermark["before"])
            rows = rows.filter(
                (col("id") > watermark["last_id"])
                | (col("created_at") >= previous_cutoff)
            )
            before = before and max(before, previous_cutoff)

        if before is not None:
            rows = rows.filter(col("created_at") < before)
        increments = rows.groupBy(*COHORT_MONTHLY.key).agg(
            F.sum("allocated_amount").alias("allocated_total"),
            count("*").alias("allocation_count"),
        )
        add_to_totals(txn, COHORT_MONTHLY, materialize(increments))
        txn.marks[watermark_key] = {
            "revision": txn.last_revised(LEDGER),
            "last_id": txn.last_id(LEDGER),
            "before": before and before.isoformat(),
        }


def sketch_vendors(store: Store) -> None:
    """Write a vendor sketch per program and month, for approximate distinct counts over any range of months."""
    with store.transaction() as txn:
        txn.replace(
            VENDOR_SKETCHES, vendor_sketches(txn.ledger, txn.entries, txn.cohorts)
        )
