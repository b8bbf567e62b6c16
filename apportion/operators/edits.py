"""Merge change logs into the rules and cost entries.

An edit is valid if its target exists and it is either a ``delete`` or an ``update`` whose values
pass validation. For each target, the valid edit with the latest ``edited_at`` is applied, with ties broken
by the highest ``edit_id``, so arrival order and duplicate deliveries do not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from apportion.functions.money import is_within_limits
from apportion.model import ENTRY_EDITS, INSTANT, MONEY, PERCENT, RULE_EDITS
from apportion.operators.allocation import join_effective_periods
from apportion.operators.joins import skew_safe_join
from apportion.operators.ordering import with_running_totals
from apportion.operators.rules import rule_coverage_timeline

RULE_VALUE_COLUMNS = ("percent", "effective_end")
ENTRY_VALUE_COLUMNS = ("center_id", "incurred_on", "amount_usd")


def validate_rule_edits(edits: DataFrame, rules: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each rule edit, or null if the edit is valid."""
    update_error = _reject_unless(
        is_within_limits(col("percent"), PERCENT), "percent: missing or out_of_range"
    )
    return _validate_edits(edits, "rule_id", rules, update_error).select(
        *RULE_EDITS.columns, "reason"
    )


def validate_entry_edits(
    edits: DataFrame, entries: DataFrame, centers: DataFrame
) -> DataFrame:
    """Add a rejection ``reason`` to each entry edit, or null if the edit is valid."""
    update_error = coalesce(
        _reject_unless(col("center_id_is_stored"), "center_id: unknown"),
        _reject_unless(col("incurred_on").isNotNull(), "incurred_on: missing"),
        _reject_unless(
            is_within_limits(col("amount_usd"), MONEY),
            "amount_usd: missing or out_of_range",
        ),
    )
    validated = _validate_edits(
        _join_parent_ids(edits, "center_id", centers),
        "cost_entry_id",
        entries,
        update_error,
    )
    return validated.select(*ENTRY_EDITS.columns, "reason")


def resolve_rule_edits(validated: DataFrame) -> DataFrame:
    """Return each rule's latest valid edit: ``id``, ``rank``, ``is_deleted`` and ``new`` (percent, end date)."""
    return _resolve_edits(validated, "rule_id", RULE_VALUE_COLUMNS)


def resolve_entry_edits(validated: DataFrame) -> DataFrame:
    """Return each entry's latest valid edit: ``id``, ``rank``, ``is_deleted`` and ``new`` (center, date, amount)."""
    return _resolve_edits(validated, "cost_entry_id", ENTRY_VALUE_COLUMNS)


def merge_resolved_edits(df: DataFrame, resolved_edits: DataFrame) -> DataFrame:
    """Apply the resolved updates and deletes, flagging updated rows with ``is_edited``."""
    is_edited = col("is_deleted").isNotNull()
    merged_columns = {
        name: when(is_edited, col("new")[name]).otherwise(col(name))
        for name in resolved_edits.schema["new"].dataType.names
    }
    return (
        df.join(resolved_edits, "id", "left")
        .filter(~col("is_deleted").eqNullSafe(True))
        .withColumns({**merged_columns, "is_edited": is_edited})
        .drop("is_deleted", "new", "rank")
    )


def filter_entries_by_rules(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the entries that match at least one of ``rules``."""
    # Merging rules into date ranges keeps the number of periods per center small, even with many rules.
    covered_periods = rule_coverage_timeline(rules).filter(col("rule_count") > 0)
    return join_effective_periods(
        entries, covered_periods, "left_semi", bounds=("valid_from", "valid_to")
    )


def rule_history(rules: DataFrame, edits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each rule, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    Version 0 is the stored rule and each valid edit creates a new version. A delete creates a version with
    null values, and edits with the same timestamp produce zero-length validity intervals.
    """
    is_deleted = col("edit_kind") == "delete"
    valid_edits = _filter_valid_edits(validate_rule_edits(edits, rules)).distinct()
    edited = with_running_totals(
        valid_edits, ["rule_id"], ["edited_at", "edit_id"], {"version_no": lit(1)}
    ).select(
        "rule_id",
        "version_no",
        *(when(~is_deleted, col(name)).alias(name) for name in RULE_VALUE_COLUMNS),
        is_deleted.alias("is_deleted"),
        col("edited_at").alias("valid_from"),
    )
    initial_versions = rules.select(
        col("id").alias("rule_id"),
        lit(0).alias("version_no"),
        *RULE_VALUE_COLUMNS,
        lit(False).alias("is_deleted"),
        lit(None).cast(INSTANT).alias("valid_from"),
    )
    end_times = edited.select("rule_id", col("version_no") - 1, "valid_from").toDF(
        "rule_id", "version_no", "valid_to"
    )
    return edited.unionByName(initial_versions).join(
        end_times, ["rule_id", "version_no"], "left"
    )


def _reject_unless(condition: Column, reason: str) -> Column:
    return when(~condition.eqNullSafe(True), reason)


def _join_parent_ids(
    edits: DataFrame, foreign_key: str, parents: DataFrame
) -> DataFrame:
    parent_ids = parents.select(
        col("id").alias(foreign_key), lit(True).alias(f"{foreign_key}_is_stored")
    )
    return skew_safe_join(edits, parent_ids, [foreign_key], "left")


def _validate_edits(
    edits: DataFrame, target_key: str, target_df: DataFrame, update_error: Column
) -> DataFrame:
    edit_kind = col("edit_kind")
    reason = coalesce(
        _reject_unless(col(f"{target_key}_is_stored"), f"{target_key}: unknown"),
        _reject_unless(edit_kind.isin("update", "delete"), "edit_kind: unknown"),
        when(edit_kind == "update", update_error),
    )
    return _join_parent_ids(edits, target_key, target_df).withColumn("reason", reason)


def _filter_valid_edits(validated: DataFrame) -> DataFrame:
    return validated.filter(col("reason").isNull()).drop("reason")


def _resolve_edits(
    validated: DataFrame, target_key: str, value_columns: Sequence[str]
) -> DataFrame:
    rank = struct("edited_at", "edit_id")
    is_deleted = col("edit_kind") == "delete"
    edit = struct(
        rank.alias("rank"),
        is_deleted.alias("is_deleted"),
        struct(*value_columns).alias("new"),
    )
    return (
        _filter_valid_edits(validated)
        .groupBy(col(target_key).alias("id"))
        .agg(F.max(edit).alias("latest"))
        .select("id", "latest.*")
    )
