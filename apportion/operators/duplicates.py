"""Detect expenses that were loaded or paid more than once. Loads never deduplicate them, so they are reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    struct,
    unix_date,
    xxhash64,
)

from apportion.functions.money import coalesce_to_zero
from apportion.operators.joins import skew_safe_join
from apportion.operators.ordering import with_running_totals
from apportion.operators.totals import entry_totals
from apportion.scratch import materialize

EXPENSE_KEY = (
    "center_id",
    "incurred_on",
    "vendor",
    "category",
    "amount_usd",
    "description",
)
PAYMENT_KEY = ("center_id", "vendor", "amount_usd")


def duplicate_entries(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each duplicate entry with its allocated total and the id of its original (the lowest id)."""
    duplicate_groups = _group_identical_entries(entries).filter(col("group_size") > 1)
    expenses = entries.select(col("id").alias("cost_entry_id"), _expense_key())
    return (
        skew_safe_join(expenses, duplicate_groups, ["expense"])
        .filter(col("cost_entry_id") != col("original_id"))
        .join(entry_totals(ledger), "cost_entry_id", "left")
        .select(
            "cost_entry_id",
            "original_id",
            "group_size",
            "expense.amount_usd",
            coalesce_to_zero("allocated_total").alias("allocated_total"),
        )
    )


def feed_reload_check(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the feed lines that would duplicate stored entries if loaded. ``lines`` must be validated and typed."""
    lines = materialize(lines.select("line_id", "batch_id", _expense_key()).distinct())
    stored_matches = _group_identical_entries(entries).join(
        lines.select("expense").distinct(), "expense", "left_semi"
    )
    return (
        skew_safe_join(lines, stored_matches, ["expense"])
        .select("line_id", "batch_id", "group_size", "original_id")
        .withColumnsRenamed(
            {"group_size": "stored_count", "original_id": "first_entry_id"}
        )
    )


def find_duplicate_payment_candidates(payments: DataFrame) -> DataFrame:
    """Return ``payments`` with a repeated hash of center, vendor and amount. Collisions may add false positives."""
    hashed = payments.withColumn("_payment", xxhash64(*PAYMENT_KEY))
    duplicate_hashes = materialize(
        hashed.groupBy("_payment").count().filter(col("count") > 1).drop("count")
    )
    return skew_safe_join(hashed, duplicate_hashes, ["_payment"], "left_semi").drop(
        "_payment"
    )


def possible_double_payments(entries: DataFrame, days: int = 7) -> DataFrame:
    """Return each expense that matches a previously loaded one, with the match count and the first match's id.

    Two expenses match if they have the same center, vendor and positive amount, and their dates are at
    most ``days`` apart. Load order is by ``created_at``, then id.

    To avoid a pairwise self-join, each expense is exploded to the few nearby dates with the same payment
    key, and its match count comes from the running count for its own date.
    """
    payments = entries.filter(col("amount_usd") > 0).select(
        *PAYMENT_KEY, "incurred_on", "created_at", "id"
    )
    date_window = (
        Window.partitionBy(*PAYMENT_KEY)
        .orderBy(unix_date("incurred_on"))
        .rangeBetween(-days, days)
    )
    candidate_days = (
        payments.groupBy(*PAYMENT_KEY, "incurred_on")
        .agg(
            count("*").alias("count"), F.min(struct("created_at", "id")).alias("first")
        )
        .select(
            *PAYMENT_KEY,
            "incurred_on",
            F.sum("count").over(date_window).alias("nearby_count"),
            F.min("first").over(date_window)["id"].alias("first_match_id"),
            collect_list("incurred_on").over(date_window).alias("nearby_days"),
        )
        .filter(col("nearby_count") > 1)
    )
    candidates = materialize(
        skew_safe_join(payments, candidate_days, [*PAYMENT_KEY, "incurred_on"])
    )
    exploded = candidates.withColumn("day", explode("nearby_days")).drop(
        "nearby_count", "nearby_days"
    )
    return (
        with_running_totals(
            exploded, [*PAYMENT_KEY, "day"], ["created_at", "id"], {"place": lit(1)}
        )
        .filter((col("day") == col("incurred_on")) & (col("place") > 1))
        .select(
            col("id").alias("cost_entry_id"),
            *PAYMENT_KEY,
            "incurred_on",
            (col("place") - 1).alias("match_count"),
            "first_match_id",
        )
    )


def _expense_key() -> Column:
    """Build a null-safe struct key from the expense columns, so two null descriptions compare equal."""
    return struct(*EXPENSE_KEY).alias("expense")


def _group_identical_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy(_expense_key()).agg(
        F.min("id").alias("original_id"), count("*").alias("group_size")
    )
