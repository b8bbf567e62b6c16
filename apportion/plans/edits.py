"""Apply edit logs to a store. Invalid edits are deduplicated and quarantined with a reason.

Each applied edit is logged in the same commit, together with the row's before image. Only a newer edit can change
that row again, and an update can restore a deleted row. The resulting rules and entries are therefore the same
regardless of how a log is batched, ordered or replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import BooleanType

from apportion.model import (
    ENTRY_EDITS,
    ID,
    INSTANT,
    RULE_EDITS,
    RULES,
    ENTRIES_WITH_LINEAGE,
    Table,
    quarantine_of,
)
from apportion.operators import edits as edit_logs
from apportion.operators.allocation import PRICING_COLUMNS, due_shares
from apportion.operators.joins import skew_safe_join
from apportion.operators.loading import get_invalid_rows
from apportion.plans.ledger import RunCounts, replace_shares
from apportion.plans.loading import quarantine
from apportion.scratch import materialize
from apportion.sources.store import ScanBounds, Snapshot, Store, Transaction


def get_edit_log_table(table: Table) -> Table:
    """Return the table definition for the log of edits applied to ``table``, including each row's before image."""
    columns = {
        **table.columns,
        "edited_at": INSTANT,
        "edit_id": ID,
        "is_deleted": BooleanType(),
    }
    return Table(f"edited_{table.name}", columns, sorted_by="id")


def get_latest_edits(snapshot: Snapshot, table: Table) -> DataFrame:
    """Return the latest record for each ``id`` in the log defined by :func:`get_edit_log_table`."""
    latest = max_by(struct("*").dropFields("id"), struct("edited_at", "edit_id")).alias(
        "latest"
    )
    return (
        snapshot.read(get_edit_log_table(table))
        .groupBy("id")
        .agg(latest)
        .select("id", "latest.*")
    )


def merge_rule_edits(store: Store, edits: DataFrame) -> DataFrame:
    """Merge a log of rule edits without changing the ledger. Return the applied edits, one per rule."""
    with store.transaction() as txn:
        return _apply_rule_edits(txn, edits)[1]


def reallocate_after_rule_edits(store: Store, edits: DataFrame) -> RunCounts:
    """Merge a log of rule edits and reallocate the affected entries in the same commit.

    All ledger rows of these entries are replaced, including manual allocations. Other entries are not processed.
    """
    with store.transaction() as txn:
        original_rules = txn.rules
        updated_rules, resolved_edits = _apply_rule_edits(txn, edits)
        rule_versions = original_rules.join(
            resolved_edits, "id", "left_semi"
        ).unionByName(updated_rules.select(*RULES.columns))
        affected_entries = materialize(
            edit_logs.filter_entries_by_rules(
                txn.entries.select(*PRICING_COLUMNS), rule_versions
            )
        )
        return replace_shares(
            txn, affected_entries, due_shares(affected_entries, txn.rules)
        )


def reallocate_after_entry_edits(store: Store, edits: DataFrame) -> RunCounts:
    """Merge a log of entry edits and update the ledger in the same commit.

    All ledger rows of an edited entry are deleted. Updated entries are then reallocated using their
    new center and month.
    """
    with store.transaction() as txn:
        in_id_range = ScanBounds.of(edits, "cost_entry_id").covers("id")
        previous_edits = get_latest_edits(txn, ENTRIES_WITH_LINEAGE).filter(in_id_range)
        target_entries = _with_restorable_rows(
            txn.read(ENTRIES_WITH_LINEAGE).filter(in_id_range), previous_edits, ("id",)
        )
        validated_edits = materialize(
            edit_logs.validate_entry_edits(edits, target_entries, txn.centers)
        )
        _quarantine_new_edits(txn, ENTRY_EDITS, validated_edits)

        resolved_edits = _filter_newer_edits(
            previous_edits, edit_logs.resolve_entry_edits(validated_edits)
        )
        original_entries, updated_entries = _apply_edits(
            txn, ENTRIES_WITH_LINEAGE, target_entries, resolved_edits
        )
        return replace_shares(
            txn, original_entries, due_shares(updated_entries, txn.rules)
        )


def _apply_rule_edits(
    txn: Transaction, edits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Validate and apply rule edits. Return the updated rules and the applied edits."""
    previous_edits = get_latest_edits(txn, RULES)
    target_rules = _with_restorable_rows(txn.rules, previous_edits, RULES.key)
    validated_edits = materialize(edit_logs.validate_rule_edits(edits, target_rules))
    _quarantine_new_edits(txn, RULE_EDITS, validated_edits)
    resolved_edits = _filter_newer_edits(
        previous_edits, edit_logs.resolve_rule_edits(validated_edits)
    )
    return _apply_edits(txn, RULES, target_rules, resolved_edits)[1], resolved_edits


def _with_restorable_rows(
    current_rows: DataFrame, previous_edits: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    """Add the deleted rows that an update can restore: those whose ``key`` has not been reused by a newer row."""
    latest_deleted = (
        previous_edits.filter("is_deleted")
        .groupBy(*key)
        .agg(max_by(struct(*current_rows.columns), "id").alias("row"))
    )
    return current_rows.union(
        latest_deleted.join(current_rows, list(key), "left_anti").select("row.*")
    )


def _filter_newer_edits(
    previous_edits: DataFrame, resolved_edits: DataFrame
) -> DataFrame:
    applied_versions = previous_edits.select(
        "id", struct("edited_at", "edit_id").alias("decided")
    )
    newer_edits = resolved_edits.join(applied_versions, "id", "left").filter(
        col("decided").isNull() | (col("rank") > col("decided"))
    )
    return materialize(newer_edits.drop("decided"))


def _apply_edits(
    txn: Transaction, table: Table, target_rows: DataFrame, resolved_edits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply and log the edits. Return the before images of all edited rows and the after images of updated rows."""
    log_records = target_rows.join(
        resolved_edits.select("id", "rank.*", "is_deleted"), "id"
    )
    original_rows = txn.append(get_edit_log_table(table), log_records).select(
        *table.columns
    )
    scan_bounds = ScanBounds.of(original_rows, "id", table.month_from)
    txn.delete(
        table, original_rows.select("id"), scan_bounds.months, scan_bounds.covers("id")
    )
    return original_rows, txn.append(
        table, edit_logs.merge_resolved_edits(original_rows, resolved_edits)
    )


def _quarantine_new_edits(
    txn: Transaction, edits_table: Table, validated_edits: DataFrame
) -> None:
    quarantined_ids = txn.read(quarantine_of(edits_table)).select("edit_id")
    quarantine(
        txn,
        edits_table,
        skew_safe_join(
            get_invalid_rows(validated_edits).distinct(),
            quarantined_ids,
            ["edit_id"],
            "left_anti",
        ),
    )
