"""Streaming jobs that maintain running totals and allocation statuses.

An expense can arrive months after its event date and must still be counted, so there is no watermark and the
results do not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, count, lit

from apportion.concurrency import run_concurrently
from apportion.functions.money import allocation_status, total
from apportion.model import COUNT, DATE, ID, MONEY, MONEY_TOTAL, TEXT, Table
from apportion.operators.allocation import compute_shares_for_rules
from apportion.operators.joins import with_center_name, with_cohort
from apportion.operators.rules import flatten_rule_overlaps
from apportion.operators.totals import center_month_spend
from apportion.plans.summaries import add_to_totals, upsert
from apportion.scratch import materialize
from apportion.sources.store import ScanBounds, Snapshot, Store, Transaction
from apportion.streaming.runtime import StreamJob

CENTER_SPEND = Table(
    "live_center_spend",
    {
        "cost_center": TEXT,
        "month": DATE,
        "total_spend": MONEY_TOTAL,
        "entry_count": COUNT,
    },
    key=("cost_center", "month"),
    month_from="month",
)
COHORT_ACCRUALS = Table(
    "live_cohort_accruals",
    {
        "cohort_code": TEXT,
        "month": DATE,
        "accrued_total": MONEY_TOTAL,
        "entry_count": COUNT,
    },
    key=("cohort_code", "month"),
    month_from="month",
)
_BALANCE_COLUMNS = {
    "cost_entry_id": ID,
    "amount_usd": MONEY,
    "allocation_count": COUNT,
    "allocated_total": MONEY_TOTAL,
}
# If ledger rows arrive before their entry, the amount is null until the entry arrives.
ENTRY_BALANCES = Table(
    "live_entry_balances",
    _BALANCE_COLUMNS,
    key=("cost_entry_id",),
    sorted_by="cost_entry_id",
)
STATUS_CHANGES = Table("entry_status_changes", {**_BALANCE_COLUMNS, "status": TEXT})


def center_monthly(entries: DataFrame, store: Store) -> StreamJob:
    """Build a job that upserts each cost center's monthly spend into :data:`CENTER_SPEND`."""

    def merge_batch(txn: Transaction, updates_df: DataFrame) -> None:
        upsert(txn, CENTER_SPEND, with_center_name(updates_df, txn.centers))

    return StreamJob(
        "center_monthly",
        center_month_spend(entries),
        store,
        merge_batch,
        keeps_state=True,
    )


def cohort_monthly(entries: DataFrame, store: Store) -> StreamJob:
    """Build a job that maintains each cohort's monthly accruals, posted or not, in :data:`COHORT_ACCRUALS`.

    Accruals use a snapshot of the rules taken at startup. Each micro-batch is allocated as a batch job and added
    to the table. In a stateful stream, the join with the rules would run without adaptive query execution,
    and a skewed cost center would be processed by a single task.
    """
    rules_df = materialize(flatten_rule_overlaps(store.snapshot().rules))

    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        accruals_df = (
            compute_shares_for_rules(batch_df, rules_df)
            .groupBy("cohort_id", "month")
            .agg(
                total("allocated_amount").alias("accrued_total"),
                count("*").alias("entry_count"),
            )
        )
        add_to_totals(
            txn,
            COHORT_ACCRUALS,
            materialize(with_cohort(accruals_df, txn.cohorts, "cohort_code")),
        )

    return StreamJob(
        "cohort_monthly",
        entries.select("id", "center_id", "incurred_on", "amount_usd"),
        store,
        merge_batch,
    )


def entry_status(entries: DataFrame, ledger: DataFrame, store: Store) -> StreamJob:
    """Build a job that appends the status of each new or newly allocated expense to :data:`STATUS_CHANGES`.

    A ledger row can arrive before its entry or arbitrarily late, so streaming state could never be evicted.
    Running totals are stored in :data:`ENTRY_BALANCES` instead, and each micro-batch scans only its own ID range.
    A single aggregation updates the totals and flags existing entries, so only those are looked up and replaced.
    """
    expenses_df = entries.select(col("id").alias("cost_entry_id"), "amount_usd")
    postings_df = ledger.select(
        "cost_entry_id",
        lit(1).alias("allocation_count"),
        col("allocated_amount").alias("allocated_total"),
    )

    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        stored_df = ScanBounds.of(batch_df, "cost_entry_id").read(
            txn, ENTRY_BALANCES, "cost_entry_id"
        )
        balances_df = materialize(
            stored_df.withColumn("is_stored", lit(True))
            .unionByName(batch_df.withColumn("is_stored", lit(False)))
            .groupBy("cost_entry_id")
            .agg(
                F.max("amount_usd").alias("amount_usd"),
                coalesce(F.sum("allocation_count"), lit(0)).alias("allocation_count"),
                total("allocated_total").alias("allocated_total"),
                bool_or("is_stored").alias("was_known"),
                bool_and("is_stored").alias("is_untouched"),
            )
            .filter(~col("is_untouched"))
        )
        updated_ids_df = materialize(
            balances_df.filter("was_known").select("cost_entry_id")
        )

        def upsert_balances() -> None:
            if (
                bounds := ScanBounds.of(updated_ids_df, "cost_entry_id")
            ).lowest is not None:
                txn.delete(
                    ENTRY_BALANCES, updated_ids_df, where=bounds.covers("cost_entry_id")
                )
            txn.append(ENTRY_BALANCES, balances_df)

        run_concurrently(
            txn.spark,
            upsert_balances,
            lambda: txn.append(STATUS_CHANGES, _with_status(balances_df)),
        )

    return StreamJob(
        "entry_status",
        expenses_df.unionByName(postings_df, allowMissingColumns=True),
        store,
        merge_batch,
    )


def current_statuses(state: Snapshot) -> DataFrame:
    """Return the latest allocation status of each expense."""
    return _with_status(state.read(ENTRY_BALANCES))


def _with_status(balances_df: DataFrame) -> DataFrame:
    return balances_df.filter(col("amount_usd").isNotNull()).withColumn(
        "status", allocation_status()
    )
