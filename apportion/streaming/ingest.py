"""Streaming ingestion and allocation of expenses.

These jobs keep no streaming state in Spark. They deduplicate against the store, so a duplicate is detected
no matter how late it arrives. Each batch scans only its own months and id range. Ids mostly increase over time,
so Parquet statistics allow nearly all older files to be skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from apportion.functions.dates import utc_date
from apportion.model import DATE, ENTRIES, ENTRY_FEED, ID, ENTRIES_WITH_LINEAGE, Table
from apportion.operators.allocation import PRICING_COLUMNS, compute_shares_for_rules
from apportion.operators.constraints import with_violations
from apportion.operators.loading import validate_feed, get_valid_rows
from apportion.operators.rules import flatten_rule_overlaps
from apportion.plans.ledger import insert_missing_shares
from apportion.plans.loading import quarantine
from apportion.scratch import materialize
from apportion.sources.store import ScanBounds, Store, Transaction
from apportion.streaming.runtime import StreamJob

SEEN_LINES = Table(
    "seen_entry_lines",
    {"line_id": ID, "sent_on": DATE},
    month_from="sent_on",
    sorted_by="line_id",
)


def load_entries(lines: DataFrame, store: Store) -> StreamJob:
    """Insert each valid expense feed line into the entries table exactly once, even if it is redelivered.

    Names resolve against the centers stored when the line first arrives. Invalid lines are quarantined exactly once.
    """

    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        # Redelivered lines are identical, so any earlier copy is in the same month partition.
        seen_df = ScanBounds.of(batch_df, "line_id", "sent_on").read(
            txn, SEEN_LINES, "line_id"
        )
        new_df = batch_df.distinct().join(seen_df, "line_id", "left_anti")
        validated_df = materialize(validate_feed(new_df, ENTRY_FEED, txn))
        txn.insert(ENTRIES_WITH_LINEAGE, get_valid_rows(validated_df, ENTRY_FEED))
        quarantine(txn, ENTRY_FEED, validated_df)
        txn.append(SEEN_LINES, validated_df)

    return StreamJob(
        "load_entries",
        lines.withColumn("sent_on", utc_date("sent_at")),
        store,
        merge_batch,
    )


def apply_allocations(entries: DataFrame, store: Store) -> StreamJob:
    """Insert the missing ledger shares for each incoming entry, using the rules stored when the job is built.

    Incoming entries already have ids. Any not yet stored are inserted in the same commit, so no ledger row
    references a missing entry. Exact duplicates are dropped. Entries that violate a constraint or conflict with
    the stored entry of the same id are quarantined; corrections must go through the edit log.
    """
    rules_df = materialize(flatten_rule_overlaps(store.snapshot().rules))

    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        bounds = ScanBounds.of(batch_df, "id", "incurred_on")
        stored_df = bounds.read(txn, ENTRIES, "id").select(
            *PRICING_COLUMNS, lit(True).alias("is_stored")
        )
        incoming_df = materialize(
            batch_df.distinct().join(stored_df, list(PRICING_COLUMNS), "left")
        )
        to_allocate_df = (
            incoming_df.filter("is_stored").select(*PRICING_COLUMNS).distinct()
        )
        unmatched_df = incoming_df.filter(col("is_stored").isNull())
        if not unmatched_df.isEmpty():
            to_allocate_df = to_allocate_df.union(
                _insert_valid_entries(txn, unmatched_df).select(*PRICING_COLUMNS)
            )
        insert_missing_shares(
            txn, compute_shares_for_rules(to_allocate_df, rules_df), bounds
        )

    return StreamJob("apply_allocations", entries, store, merge_batch)


def _insert_valid_entries(txn: Transaction, entries: DataFrame) -> DataFrame:
    """Append and return the ``entries`` that satisfy all constraints, and quarantine the rest."""
    # Only ids at or below the high-water mark can collide, but the existing row may be in any month.
    conflict_bounds = ScanBounds.of(
        entries.filter(col("id") <= txn.last_id(ENTRIES)), "id"
    )
    existing_df = (
        None
        if conflict_bounds.lowest is None
        else conflict_bounds.read(txn, ENTRIES, "id")
    )
    validated_df = materialize(with_violations(entries, ENTRIES, txn, existing_df))
    quarantine(txn, ENTRIES, validated_df)
    return txn.append(ENTRIES, validated_df.filter(col("reason").isNull()))
