"""Match cost entries to allocation rules and compute the shares.

Functions that take a ``period`` consider only the entries incurred in it, or all entries if it is None.
Cohort start and end dates are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    when,
)

from apportion.functions.dates import DateRange, month_start, within
from apportion.functions.money import from_cents, share_of, to_cents, integer_divide
from apportion.model import LEDGER, MONEY, RULE_METHOD
from apportion.operators.joins import skew_safe_join
from apportion.operators.rules import find_conflict_periods, flatten_rule_overlaps

# Entry columns needed to compute shares.
PRICING_COLUMNS = ("id", "center_id", "incurred_on", "amount_usd")
MATCH_COLUMNS = (
    "cost_entry_id",
    "rule_id",
    "cohort_id",
    "incurred_on",
    "amount_usd",
    "percent",
)

# Multiplying cents by basis points gives an exact share in units of 1/10,000 of a cent.
PARTS_PER_CENT = 10_000


def filter_entries_by_period(entries: DataFrame, period: DateRange | None) -> DataFrame:
    return entries if period is None else entries.filter(period.contains("incurred_on"))


def filter_rules_by_period(rules: DataFrame, period: DateRange | None) -> DataFrame:
    return (
        rules
        if period is None
        else rules.filter(period.overlaps("effective_start", "effective_end"))
    )


def join_effective_periods(
    df: DataFrame,
    periods: DataFrame,
    how: str = "inner",
    bounds: tuple[str, str] = ("effective_start", "effective_end"),
) -> DataFrame:
    """Range join each row to the ``periods`` of its center that contain its ``incurred_on`` date."""
    return skew_safe_join(
        df, periods, ["center_id"], how, where=within("incurred_on", *bounds)
    )


def match_rules(
    entries: DataFrame, rules: DataFrame, period: DateRange | None = None
) -> DataFrame:
    """Join each entry to its center's rules in effect on that date, including overlapping rules for a cohort."""
    return _join_rules(
        filter_entries_by_period(entries, period),
        filter_rules_by_period(rules, period).withColumnRenamed("id", "rule_id"),
    )


def compute_shares(matches: DataFrame) -> DataFrame:
    """Compute each match's share. Shares are rounded independently, so they may not sum to the entry amount."""
    amount = share_of(col("amount_usd"), col("percent")).cast(MONEY)
    return matches.withColumns({"allocated_amount": amount, "method": lit(RULE_METHOD)})


def due_shares(
    entries: DataFrame, rules: DataFrame, period: DateRange | None = None
) -> DataFrame:
    """Compute one share per entry and cohort, using the matching rule with the lowest id.

    Rule overlaps are resolved before the join to avoid aggregating the much larger set of matches.
    """
    return compute_shares_for_rules(
        filter_entries_by_period(entries, period),
        flatten_rule_overlaps(filter_rules_by_period(rules, period)),
    )


def compute_shares_for_rules(entries: DataFrame, flat_rules: DataFrame) -> DataFrame:
    """Compute shares and add their ``month``. ``flat_rules`` must already be non-overlapping."""
    return compute_shares(_join_rules(entries, flat_rules)).withColumn(
        "month", month_start("incurred_on")
    )


def find_missing_shares(shares: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return shares with no ledger row for their entry and cohort, regardless of amount or method."""
    return shares.join(ledger.select(*LEDGER.key), list(LEDGER.key), "left_anti")


def apply_allocations(
    entries: DataFrame, rules: DataFrame, ledger: DataFrame, period: DateRange
) -> DataFrame:
    """Append the period's missing shares to the ledger. Their ``id`` and ``created_at`` are null until written."""
    new_shares = find_missing_shares(due_shares(entries, rules, period), ledger)
    return ledger.unionByName(new_shares, allowMissingColumns=True).select(
        *ledger.columns
    )


def remove_entry_allocations(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the ledger without any rows for the given entries."""
    entry_ids = entries.select(col("id").alias("cost_entry_id"))
    return skew_safe_join(ledger, entry_ids, ["cost_entry_id"], "left_anti")


def clear_allocations(
    entries: DataFrame, ledger: DataFrame, period: DateRange
) -> DataFrame:
    """Remove all ledger rows for entries in the period, including manual allocations."""
    return remove_entry_allocations(ledger, filter_entries_by_period(entries, period))


def allocation_conflicts(
    entries: DataFrame, rules: DataFrame, period: DateRange | None = None
) -> DataFrame:
    """Each entry and cohort that several rules match. One of these blocks a recalculation."""
    conflicts = find_conflict_periods(filter_rules_by_period(rules, period))
    return join_effective_periods(
        filter_entries_by_period(entries, period),
        conflicts,
        bounds=("valid_from", "valid_to"),
    ).select(col("id").alias("cost_entry_id"), "cohort_id", "rule_count")


def allocation_run_counts(
    entries: DataFrame, rules: DataFrame, ledger: DataFrame, period: DateRange
) -> DataFrame:
    """Count the rows that the ``apply`` and ``recalculate`` modes would each delete and insert for the period."""
    entry_ids = filter_entries_by_period(entries, period).select(
        col("id").alias("cost_entry_id")
    )
    stored_keys = ledger.join(entry_ids, "cost_entry_id", "left_semi").select(
        *LEDGER.key, lit(True).alias("stored")
    )
    due_keys = due_shares(entries, rules, period).select(
        *LEDGER.key, lit(True).alias("due")
    )
    conflicts = allocation_conflicts(entries, rules, period).select(
        lit(True).alias("conflict")
    )
    counts = (
        due_keys.join(stored_keys, list(LEDGER.key), "full")
        .unionByName(conflicts, allowMissingColumns=True)
        .agg(
            count("stored").alias("stored"),
            count("due").alias("due"),
            count_if(col("due") & col("stored").isNull()).alias("missing"),
            (count("conflict") > 0).alias("blocked"),
        )
    )
    is_apply = col("mode") == "apply"
    is_refused = ~is_apply & col("blocked")
    return counts.withColumn("mode", explode(lit(["apply", "recalculate"]))).select(
        "mode",
        when(is_apply | is_refused, 0).otherwise(col("stored")).alias("deleted_count"),
        when(is_apply, col("missing"))
        .when(is_refused, 0)
        .otherwise(col("due"))
        .alias("inserted_count"),
        is_refused.alias("refused"),
    )


def cent_conserving_shares(
    entries: DataFrame, rules: DataFrame, period: DateRange | None = None
) -> DataFrame:
    """Compute shares with the largest remainder method, so rounding preserves the total to the cent.

    Each share is rounded down, then the leftover cents go to the shares with the largest remainders,
    with ties broken by lowest cohort id. Each window partition holds the shares of a single entry.
    """
    exact_share = to_cents("amount_usd") * to_cents("percent")
    shares = due_shares(entries, rules, period).select(
        *LEDGER.key,
        "percent",
        integer_divide(exact_share, PARTS_PER_CENT).alias("cents"),
        (exact_share % PARTS_PER_CENT).alias("dropped"),
    )
    remainder_window = Window.partitionBy("cost_entry_id").orderBy(
        desc("dropped"), "cohort_id"
    )
    entry_window = remainder_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    leftover_parts = F.sum("dropped").over(entry_window) + PARTS_PER_CENT // 2
    rounds_up = (
        row_number().over(remainder_window).cast("long") * PARTS_PER_CENT
        <= leftover_parts
    )
    return shares.select(
        *LEDGER.key,
        "percent",
        from_cents(col("cents") + rounds_up.cast("long")).alias("allocated_amount"),
    )


def _join_rules(entries: DataFrame, rules: DataFrame) -> DataFrame:
    expenses = entries.select(
        col("id").alias("cost_entry_id"), "center_id", "incurred_on", "amount_usd"
    )
    return join_effective_periods(expenses, rules).select(*MATCH_COLUMNS)
