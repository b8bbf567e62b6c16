"""Reconcile the ledger against spend, allocation rules and the totals reported at close."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    lit,
    struct,
    when,
)

from apportion.functions.dates import DateRange, month_start, utc_midnight
from apportion.functions.money import coalesce_to_zero, share_of, total
from apportion.model import LEDGER, MONEY, RULE_METHOD
from apportion.operators.allocation import (
    due_shares,
    filter_entries_by_period,
    join_effective_periods,
)
from apportion.operators.joins import skew_safe_join, with_cohort, with_entry
from apportion.operators.rules import has_valid_effective_range, rule_coverage_timeline
from apportion.operators.totals import entries_without_allocations, entry_balances

# Inclusive upper bound in days and label of each aging bucket.
AGING_BUCKETS = ((30, "0-30"), (60, "31-60"), (90, "61-90"))
OLDEST_AGING_BUCKET = "91+"


def ledger_changes(old_ledger: DataFrame, new_ledger: DataFrame) -> DataFrame:
    """Diff two ledger snapshots by entry and cohort, returning the ``added``, ``removed`` and ``changed`` rows.

    Amounts and methods are compared exactly. Ids and load timestamps are ignored, as recalculation regenerates them.
    """
    before, after = (
        df.select(*LEDGER.key, struct("allocated_amount", "method").alias(name))
        for name, df in (("old", old_ledger), ("new", new_ledger))
    )
    change_kind = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        before.join(after, list(LEDGER.key), "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(
            *LEDGER.key,
            change_kind.alias("change_kind"),
            col("old.allocated_amount").alias("old_amount"),
            col("old.method").alias("old_method"),
            col("new.allocated_amount").alias("new_amount"),
            col("new.method").alias("new_method"),
            (
                coalesce_to_zero("new.allocated_amount")
                - coalesce_to_zero("old.allocated_amount")
            )
            .cast(MONEY)
            .alias("difference"),
        )
    )


def ledger_drift(entries: DataFrame, rules: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each entry and cohort whose ledger amount differs from the amount expected under the current rules.

    The ``finding`` is ``missing`` if there is no ledger row, ``by_hand`` for a manual allocation, ``unsupported``
    if no rule matches any more, and ``stale`` otherwise. A missing row is not equivalent to an amount of 0.00.
    """
    stored = col("stored_amount")
    expected = col("expected_amount")
    finding = (
        when(stored.isNull(), "missing")
        .when(col("method") != RULE_METHOD, "by_hand")
        .when(expected.isNull(), "unsupported")
        .otherwise("stale")
    )
    expected_shares = due_shares(entries, rules).select(
        *LEDGER.key, col("allocated_amount").alias("expected_amount")
    )
    return (
        ledger.withColumnRenamed("allocated_amount", "stored_amount")
        .join(expected_shares, list(LEDGER.key), "full")
        .filter(~stored.eqNullSafe(expected))
        .select(
            *LEDGER.key,
            stored,
            expected,
            (coalesce_to_zero(expected) - coalesce_to_zero(stored))
            .cast(MONEY)
            .alias("difference"),
            finding.alias("finding"),
        )
    )


def recalculation_impact(
    entries: DataFrame,
    rules: DataFrame,
    ledger: DataFrame,
    cohorts: DataFrame,
    period: DateRange,
) -> DataFrame:
    """Preview how recalculating ``period`` would change each cohort's monthly cost, for sign-off before the run.

    Recalculation also removes manual allocations, which are summed in ``by_hand_total``. A cohort and month
    is included if its total would change or its ``by_hand_total`` is nonzero.
    """
    group_keys = ["cohort_id", "month"]
    stored_shares = with_entry(
        ledger, filter_entries_by_period(entries, period)
    ).withColumnRenamed("allocated_amount", "stored")
    expected_shares = due_shares(entries, rules, period).select(
        *group_keys, col("allocated_amount").alias("due")
    )
    changes = (
        stored_shares.unionByName(expected_shares, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            total("stored").alias("stored_total"),
            total(when(col("method") != RULE_METHOD, col("stored"))).alias(
                "by_hand_total"
            ),
            total("due").alias("recalculated_total"),
        )
        .withColumn(
            "difference",
            coalesce_to_zero(col("recalculated_total") - col("stored_total")),
        )
        .filter((col("difference") != 0) | (col("by_hand_total") != 0))
    )
    return with_cohort(changes, cohorts, "cohort_code").select(
        "cohort_code", *changes.drop("cohort_id").columns
    )


def gap_breakdown(entries: DataFrame, rules: DataFrame, ledger: DataFrame) -> DataFrame:
    """Break down each center's monthly allocation gap by cause into three parts that sum to the total gap.

    ``coverage_gap`` is spend not covered by the effective percentages, ``rounding_gap`` comes from rounding
    each share independently, and ``posting_gap`` is the expected allocation minus the amount posted to the ledger.
    """
    expected_totals = (
        due_shares(entries, rules)
        .groupBy("cost_entry_id")
        .agg(F.sum("percent").alias("percent"), F.sum("allocated_amount").alias("due"))
    )
    amount = col("amount_usd")
    expected_amount = coalesce_to_zero("due")
    covered_amount = coalesce_to_zero(share_of(amount, col("percent")))
    return (
        entry_balances(entries, ledger)
        .join(expected_totals, "cost_entry_id", "left")
        .groupBy("center_id", month_start("incurred_on").alias("month"))
        .agg(
            total(amount).alias("total_spend"),
            total(amount - covered_amount).alias("coverage_gap"),
            total(covered_amount - expected_amount).alias("rounding_gap"),
            total(expected_amount - col("allocated_total")).alias("posting_gap"),
        )
    )


def unallocated_aging(
    entries: DataFrame, rules: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Summarize expenses without ledger rows by center, reason and aging bucket.

    The ``reason`` is ``no_rules`` if the center has no rules, ``no_rule_in_force`` if none covers the expense
    date, and ``not_applied`` if a run would allocate it. Age is measured from the latest date across all entries.
    """
    daily_totals = (
        entries_without_allocations(entries, ledger)
        .groupBy("center_id", "incurred_on")
        .agg(count("*").alias("entry_count"), F.sum("amount_usd").alias("amount_usd"))
    )
    daily_totals = join_effective_periods(
        daily_totals,
        rule_coverage_timeline(rules),
        "left",
        bounds=("valid_from", "valid_to"),
    )
    daily_totals = skew_safe_join(
        daily_totals,
        rules.groupBy("center_id").agg(lit(True).alias("has_rules")),
        ["center_id"],
        "left",
    )

    reason = (
        when(col("has_rules").isNull(), "no_rules")
        .when(col("rule_count") > 0, "not_applied")
        .otherwise("no_rule_in_force")
    )
    bucket = coalesce(
        *(when(col("age") <= max_age, label) for max_age, label in AGING_BUCKETS),
        lit(OLDEST_AGING_BUCKET),
    )
    return (
        daily_totals.withColumn(
            "age", datediff(entries.agg(F.max("incurred_on")).scalar(), "incurred_on")
        )
        .groupBy("center_id", reason.alias("reason"), bucket.alias("age_band"))
        .agg(
            F.sum("entry_count").alias("entry_count"),
            total("amount_usd").alias("unallocated_total"),
            F.min("incurred_on").alias("oldest_on"),
        )
    )


def late_entry_restatements(
    ledger: DataFrame, entries: DataFrame, close_day: int = 11
) -> DataFrame:
    """Return each cohort and month with postings after month-end close, broken down by cause.

    A month closes at 00:00 UTC on ``close_day`` of the following month. Ledger rows posted from then on count
    toward ``late_entry_total`` if the expense was also loaded late, and toward ``late_posting_total`` otherwise.
    """
    closed_at = utc_midnight(date_add(add_months("month", 1), close_day - 1))
    expenses = entries.withColumn("loaded_at", col("created_at"))
    posted_late = col("created_at") >= closed_at
    loaded_late = col("loaded_at") >= closed_at
    amount = col("allocated_amount")
    return (
        with_entry(ledger, expenses, "loaded_at")
        .groupBy("cohort_id", "month")
        .agg(
            total(when(~posted_late, amount)).alias("total_at_close"),
            total(when(posted_late & loaded_late, amount)).alias("late_entry_total"),
            total(when(posted_late & ~loaded_late, amount)).alias("late_posting_total"),
            total(amount).alias("current_total"),
            bool_or(posted_late).alias("restated"),
        )
        .filter("restated")
        .drop("restated")
    )


def charges_outside_cohort_dates(
    ledger: DataFrame, entries: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """Return ledger rows for expenses incurred outside the cohort's date range. Rules allow such charges."""
    charges = with_cohort(
        with_entry(ledger, entries, "incurred_on"),
        cohorts,
        "cohort_code",
        "start_date",
        "end_date",
    )
    days_early = datediff("start_date", "incurred_on")
    days_late = datediff("incurred_on", "end_date")
    return charges.filter((days_early > 0) | (days_late > 0)).select(
        "cost_entry_id",
        "cohort_code",
        "incurred_on",
        "allocated_amount",
        when(days_early > 0, "before_start").otherwise("after_end").alias("side"),
        when(days_early > 0, days_early).otherwise(days_late).alias("days_outside"),
    )


def rule_usage(rules: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each rule's matched and applied entry counts and the total amount it allocates.

    The ``status`` is ``reversed`` (ends before it starts), ``unused`` (no matches), ``overruled`` (another
    rule always takes precedence) or ``active``.
    """
    daily_counts = entries.groupBy("center_id", "incurred_on").count()
    matched = (
        join_effective_periods(daily_counts, rules)
        .groupBy(col("id").alias("rule_id"))
        .agg(
            F.sum("count").alias("matched_count"),
            F.max("incurred_on").alias("last_matched_on"),
        )
    )
    applied = (
        due_shares(entries, rules)
        .groupBy("rule_id")
        .agg(
            count("*").alias("applied_count"),
            F.sum("allocated_amount").alias("share_total"),
        )
    )
    status = (
        when(~has_valid_effective_range(), "reversed")
        .when(col("matched_count") == 0, "unused")
        .when(col("applied_count") == 0, "overruled")
        .otherwise("active")
    )
    return (
        rules.withColumnRenamed("id", "rule_id")
        .join(matched, "rule_id", "left")
        .join(applied, "rule_id", "left")
        .fillna(0, ["matched_count", "applied_count"])
        .select(
            "rule_id",
            "matched_count",
            "last_matched_on",
            "applied_count",
            coalesce_to_zero("share_total").alias("share_total"),
            status.alias("status"),
        )
    )


def proposed_rules_impact(
    entries: DataFrame, rules: DataFrame, proposed_rules: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """Return each cohort and month whose rule-based cost would change if ``proposed_rules`` were loaded.

    ``proposed_rules`` holds new rules with their ``line_id``. They would get higher ids than all existing rules,
    so existing rules keep their precedence. A single pass over both sets therefore yields both totals.
    """
    rule_columns = [
        "center_id",
        "cohort_id",
        "percent",
        "effective_start",
        "effective_end",
    ]

    def with_precedence(
        df: DataFrame, is_proposed: bool, order_column: str
    ) -> DataFrame:
        precedence = struct(
            lit(is_proposed).alias("is_proposed"), col(order_column).alias("order")
        )
        return df.select(precedence.alias("id"), *rule_columns)

    is_proposed = col("rule_id.is_proposed")
    amount = col("allocated_amount")
    changes = (
        due_shares(
            entries,
            with_precedence(rules, False, "id").union(
                with_precedence(proposed_rules, True, "line_id")
            ),
        )
        .groupBy("cohort_id", "month")
        .agg(
            total(when(~is_proposed, amount)).alias("current_total"),
            total(amount).alias("proposed_total"),
            total(when(is_proposed, amount)).alias("difference"),
        )
        .filter(col("difference") != 0)
    )
    return with_cohort(changes, cohorts, "cohort_code").select(
        "cohort_code", "month", "current_total", "proposed_total", "difference"
    )
