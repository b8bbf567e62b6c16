"""Jobs that modify the ledger.

Entries and ledger rows are both partitioned by the month in which the cost was incurred, so a job reads only the
affected partitions. Within those, it rewrites only the files that contain deleted or updated rows.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, struct, when

from apportion.concurrency import run_concurrently
from apportion.errors import RuleConflictError
from apportion.functions.dates import DateRange, in_months, month_start
from apportion.functions.money import coalesce_to_zero, total
from apportion.model import (
    ALLOCATION_FEED,
    COUNT,
    DATE,
    ENTRIES,
    LEDGER,
    LEDGER_BACKUP,
    MONTHLY_LEDGER,
)
from apportion.operators.allocation import (
    allocation_conflicts,
    due_shares,
    filter_entries_by_period,
    find_missing_shares,
)
from apportion.operators.constraints import require_constraints, with_violations
from apportion.operators.joins import skew_safe_join, with_entry
from apportion.operators.loading import get_latest_rows, validate_feed
from apportion.plans.loading import quarantine
from apportion.scratch import materialize
from apportion.sources.store import (
    Folder,
    ScanBounds,
    Snapshot,
    Store,
    Transaction,
    collect_distinct_months,
    stage,
)
from apportion.sources.tables import create_local_df

# Maps each constraint to its violation count column in the strict insert report.
VIOLATION_COUNTS = {
    "not_null": "null_rows",
    "range": "negative_rows",
    "foreign_key": "orphan_rows",
    "unique": "repeated_rows",
}


class RunCounts(NamedTuple):
    deleted_count: int
    inserted_count: int


def insert_missing_shares(
    changes: Transaction, shares: DataFrame, entries: ScanBounds
) -> int:
    """Insert the ``shares`` missing from the ledger and return the count. ``entries`` bounds the ledger scan."""
    return changes.insert(
        MONTHLY_LEDGER,
        find_missing_shares(shares, entries.read(changes, LEDGER, "cost_entry_id")),
    )


def remove_shares(
    changes: Transaction, entries: DataFrame, reach: ScanBounds | None = None
) -> int:
    """Delete all ledger rows for ``entries`` and return the count. Pass ``reach`` to reuse known scan bounds."""
    reach = reach or ScanBounds.of(entries, "id", "incurred_on")
    entry_ids = entries.select(col("id").alias("cost_entry_id"))
    return changes.delete(
        MONTHLY_LEDGER, entry_ids, reach.months, reach.covers("cost_entry_id")
    )


def replace_shares(
    changes: Transaction,
    entries: DataFrame,
    shares: DataFrame,
    reach: ScanBounds | None = None,
) -> RunCounts:
    """Replace all ledger rows for ``entries`` with ``shares``, which are staged concurrently with the delete."""
    tasks = partial(remove_shares, changes, entries, reach), partial(
        stage, MONTHLY_LEDGER, shares
    )
    deleted_count, staged = run_concurrently(changes.spark, *tasks)
    return RunCounts(deleted_count, changes.insert(MONTHLY_LEDGER, staged))


def write_ledger(
    store: Store, rows: DataFrame, mode: Literal["append", "replace"]
) -> None:
    """Append to or replace the ledger with ``rows``, preserving their ids and partitioning by month.

    Raises :class:`ConstraintViolationError` and commits nothing on a null, a negative amount, an unknown entry or
    cohort, or a duplicate id or (entry, cohort) key.
    """
    rows = rows.select(*LEDGER.columns)
    with store.transaction() as txn:
        write = {"append": txn.append, "replace": txn.replace}[mode]
        conflict_candidates = (
            _read_conflict_candidates(txn, rows) if mode == "append" else None
        )
        run_concurrently(
            store.spark,
            partial(require_constraints, rows, LEDGER, txn, conflict_candidates),
            partial(write, MONTHLY_LEDGER, with_entry(rows, txn.entries)),
        )


def insert_allocations_strict(store: Store, lines: DataFrame) -> DataFrame:
    """Insert ``lines`` as one atomic batch per entry, rejecting a batch if any of its lines violates a constraint.

    Nothing is deduplicated or updated. Lines with a null entry id form their own batch. Return the ``received`` count,
    the violation count per constraint and the ``outcome`` for each batch. Invalid lines are quarantined.
    """
    with store.transaction() as txn:
        existing = ScanBounds.of(lines, "cost_entry_id").read(
            txn, LEDGER, "cost_entry_id"
        )
        validated = materialize(with_violations(lines, LEDGER, txn, existing))
        outcomes = materialize(
            validated.groupBy("cost_entry_id").agg(
                count("*").alias("received"),
                *(
                    count_if(f"breaks_{name}").alias(column)
                    for name, column in VIOLATION_COUNTS.items()
                ),
                when(count("reason") > 0, "refused")
                .otherwise("inserted")
                .alias("outcome"),
            )
        )
        accepted_ids = outcomes.filter(col("outcome") == "inserted").select(
            "cost_entry_id"
        )
        accepted_rows = skew_safe_join(
            validated, accepted_ids, ["cost_entry_id"], "left_semi"
        )
        quarantine(txn, ALLOCATION_FEED, validated)
        txn.insert(MONTHLY_LEDGER, with_entry(accepted_rows, txn.entries))
    return outcomes


def restore_allocations(
    store: Store, backup: DataFrame, period: DateRange
) -> RunCounts:
    """Replace the ledger rows for the period's entries with those in ``backup``, preserving ids and load times.

    Rows that would violate a constraint are quarantined individually, e.g. if the cohort was deleted or a row outside
    the period now uses the id. Rows whose entry no longer exists belong to no period and are ignored.
    """
    with store.transaction() as txn:
        entries = filter_entries_by_period(txn.read(ENTRIES, period.months()), period)
        deleted_count = remove_shares(txn, entries)
        rows = materialize(with_entry(backup.select(*LEDGER.columns), entries))
        validated = materialize(
            with_violations(rows, LEDGER, txn, _read_conflict_candidates(txn, rows))
        )
        quarantine(txn, LEDGER_BACKUP, validated)
        return RunCounts(
            deleted_count,
            txn.append(
                MONTHLY_LEDGER, validated.filter(col("reason").isNull())
            ).count(),
        )


def apply_allocations(store: Store, period: DateRange) -> int:
    """Insert the missing shares for the period's entries and return the number of rows inserted.

    The job is idempotent. Existing rows are never updated, regardless of their amount or method.
    """
    with store.transaction() as txn:
        entries = filter_entries_by_period(txn.read(ENTRIES, period.months()), period)
        tasks = partial(due_shares, entries, txn.rules, period), partial(
            ScanBounds.of, entries, "id", "incurred_on"
        )
        return insert_missing_shares(txn, *run_concurrently(store.spark, *tasks))


def clear_allocations(store: Store, period: DateRange) -> int:
    """Delete all ledger rows for the period's entries and return the number of rows deleted."""
    with store.transaction() as txn:
        return remove_shares(
            txn, filter_entries_by_period(txn.read(ENTRIES, period.months()), period)
        )


def recalculate_allocations(store: Store, period: DateRange) -> RunCounts:
    """Replace all ledger rows for the period's entries, including manual allocations, with recomputed shares.

    Raises :class:`RuleConflictError` before any write if multiple rules match an entry for the same cohort.
    """
    with store.transaction() as txn:
        entries = filter_entries_by_period(txn.read(ENTRIES, period.months()), period)
        conflict_count, shares, bounds = run_concurrently(
            store.spark,
            lambda: allocation_conflicts(entries, txn.rules, period).count(),
            partial(due_shares, entries, txn.rules, period),
            partial(ScanBounds.of, entries, "id", "incurred_on"),
        )
        if conflict_count:
            raise RuleConflictError(
                f"cannot recalculate {period}: {conflict_count} shares are claimed by several rules"
            )
        return replace_shares(txn, entries, shares, bounds)


def backfill_allocations(
    store: Store, run: str, months_per_step: int = 1, max_steps: int | None = None
) -> list[date]:
    """Apply the rules to all history, oldest months first, and return the months processed by this call.

    Shares for all steps are computed and written in one job. Each step then commits its partitions together with a
    checkpoint of the completed months. Rerunning with the same ``run``, after a failure or after reaching
    ``max_steps``, resumes from that checkpoint. ``max_steps`` therefore also limits the work lost on failure.
    """
    checkpoint_key = f"backfill.{run}"
    snapshot = store.snapshot()
    completed = set(map(date.fromisoformat, snapshot.marks.get(checkpoint_key, [])))
    pending = sorted(
        collect_distinct_months(snapshot.entries, "incurred_on") - completed
    )
    steps = [
        pending[i : i + months_per_step]
        for i in range(0, len(pending), months_per_step)
    ][:max_steps]
    months_to_process = [month for months in steps for month in months]
    for months in steps:
        with store.transaction() as txn:
            if months is steps[0]:
                new_folders = _write_missing_shares(txn, months_to_process)
            txn.folders[LEDGER.name] += [
                folder for folder in new_folders if folder.may_hold(months)
            ]
            txn.marks.setdefault(checkpoint_key, []).extend(
                month.isoformat() for month in months
            )
    return months_to_process


def recalculate_month_by_month(store: Store) -> DataFrame:
    """Recalculate all history with the current rules and return a summary per month.

    Months with rule conflicts are marked ``refused`` and left unchanged; all other months are
    ``replaced``. All months are processed together and committed in a single transaction.
    """
    before = store.snapshot()
    with store.transaction() as txn:
        conflicts = with_entry(
            allocation_conflicts(txn.entries, txn.rules), txn.entries
        )
        conflict_counts = dict(conflicts.groupBy("month").count().collect())
        months = collect_distinct_months(txn.entries, "incurred_on") - set(
            conflict_counts
        )
        entries = _read_entries_for_months(txn, months)
        replace_shares(txn, entries, due_shares(entries, txn.rules))

    conflict_months = create_local_df(
        store.spark, {"month": DATE, "conflict_count": COUNT}, conflict_counts.items()
    )
    has_conflicts = col("conflict_count") > 0
    return (
        compare_months(before, txn)
        .join(conflict_months, "month", "left")
        .fillna(0, "conflict_count")
        .select(
            "month",
            "conflict_count",
            when(has_conflicts, "refused").otherwise("replaced").alias("outcome"),
            when(has_conflicts, 0).otherwise(col("rows_before")).alias("deleted_count"),
            when(has_conflicts, 0).otherwise(col("rows_after")).alias("inserted_count"),
            "allocated_total",
        )
    )


def compare_months(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the entry count, before/after ledger row counts and final total for each month with entries."""
    before_stats = (
        before.monthly_ledger().groupBy("month").agg(count("*").alias("rows_before"))
    )
    after_stats = (
        after.monthly_ledger()
        .groupBy("month")
        .agg(
            count("*").alias("rows_after"),
            total("allocated_amount").alias("allocated_total"),
        )
    )
    return (
        after.entries.groupBy(month_start("incurred_on").alias("month"))
        .agg(count("*").alias("entry_count"))
        .join(before_stats, "month", "left")
        .join(after_stats, "month", "left")
        .fillna(0, ["rows_before", "rows_after"])
        .withColumn("allocated_total", coalesce_to_zero("allocated_total"))
    )


def post_manual_allocations(store: Store, lines: DataFrame) -> DataFrame:
    """Upsert manual allocations and return the lines that were posted.

    The latest valid line per entry and cohort sets the amount and method. Existing rows keep their id
    and load time. Totals may exceed the entry's amount. Invalid lines are quarantined.
    """
    key_cols = list(LEDGER.key)
    value_cols = ("allocated_amount", "method")
    with store.transaction() as txn:
        validated = materialize(validate_feed(lines, ALLOCATION_FEED, txn))
        quarantine(txn, ALLOCATION_FEED, validated)
        posted = materialize(
            with_entry(get_latest_rows(validated, ALLOCATION_FEED), txn.entries)
        )
        bounds = ScanBounds.of(posted, "cost_entry_id", "month")
        existing = txn.locate(LEDGER, bounds.months).filter(
            bounds.covers("cost_entry_id")
        )
        joined = materialize(
            posted.join(
                existing.select(*key_cols, "file", struct(*value_cols).alias("old")),
                key_cols,
                "left",
            )
        )

        updates = joined.withColumn("new", struct(*value_cols)).filter(
            col("new") != col("old")
        )

        def apply_updates(df: DataFrame) -> DataFrame:
            df = df.join(updates.select(*key_cols, "new"), key_cols, "left")
            return df.withColumns(
                {name: coalesce(col("new")[name], name) for name in value_cols}
            )

        txn.rewrite(
            MONTHLY_LEDGER,
            [file for (file,) in updates.select("file").distinct().collect()],
            apply_updates,
        )
        txn.insert(MONTHLY_LEDGER, joined.filter(col("file").isNull()))
    return posted


def _read_entries_for_months(snapshot: Snapshot, months: Collection[date]) -> DataFrame:
    return snapshot.read(ENTRIES, months).filter(in_months("incurred_on", months))


def _write_missing_shares(
    changes: Transaction, months: Collection[date]
) -> list[Folder]:
    """Write missing shares for ``months`` and reserve their ids. The caller must register the returned folders."""
    entries = _read_entries_for_months(changes, months)
    folders = changes.folders.setdefault(LEDGER.name, [])
    existing_count = len(folders)
    insert_missing_shares(
        changes,
        due_shares(entries, changes.rules),
        ScanBounds.of(entries, "id", "incurred_on"),
    )
    changes.folders[LEDGER.name] = folders[:existing_count]
    return folders[existing_count:]


def _read_conflict_candidates(snapshot: Snapshot, rows: DataFrame) -> DataFrame:
    """Return existing ledger rows whose id or (entry, cohort) key could collide with ``rows``."""
    id_bounds = ScanBounds.of(rows, "id")
    entry_bounds = ScanBounds.of(rows, "cost_entry_id")
    return snapshot.ledger.filter(
        id_bounds.covers("id") | entry_bounds.covers("cost_entry_id")
    )
