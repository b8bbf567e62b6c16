"""Suggest an expense's primary cohort from its center's allocation history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, last, try_divide, when

from apportion.functions.choosing import argmax
from apportion.functions.dates import month_start
from apportion.operators.joins import skew_safe_join

# Drift threshold: a center's cohort is considered to drift over time if the within-month pairwise
# disagreement rate of its entries is below this fraction of their overall rate.
MONTHLY_DISAGREEMENT = 0.7

_CENTER_MONTH = ["center_id", "month"]


def get_primary_cohorts(ledger_df: DataFrame) -> DataFrame:
    """Return the ``cohort_id`` with the largest allocation per allocated entry ``id``, breaking ties by lowest ID."""
    primary_cohort = argmax("cohort_id", by="allocated_amount")
    return ledger_df.groupBy(col("cost_entry_id").alias("id")).agg(
        primary_cohort.alias("cohort_id")
    )


def suggest_cohorts(train_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Add each entry's predicted primary cohort as ``suggested_cohort_id``.

    ``train_df`` contains entries labeled with their primary ``cohort_id``. If a center's cohort drifts over time,
    as it does after a rule change, use the most frequent cohort in the entry's month. Months without training data
    are forward-filled, falling back to the first month with data. For other centers, monthly variation is mostly
    noise, so use their most frequent cohort overall. Centers without training data get null.
    """
    entries_df = entries_df.withColumn("month", month_start("incurred_on"))
    votes_df = train_df.groupBy(
        "center_id", month_start("incurred_on").alias("month"), "cohort_id"
    ).count()
    monthly_df = _aggregate_votes(votes_df, _CENTER_MONTH)
    overall_df = _aggregate_votes(
        votes_df.groupBy("center_id", "cohort_id").agg(F.sum("count").alias("count")),
        ["center_id"],
    )

    within_month_df = monthly_df.groupBy("center_id").agg(
        try_divide(F.sum("differing"), F.sum("pairs")).alias("within")
    )
    has_drift = col("within") < try_divide("differing", "pairs") * MONTHLY_DISAGREEMENT
    center_stats_df = overall_df.join(within_month_df, "center_id").select(
        "center_id", col("winner").alias("habit"), has_drift.alias("changes")
    )

    window = Window.partitionBy("center_id").orderBy("month")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filled_cohort = coalesce(
        last("winner", True).over(window), first("winner", True).over(unbounded_window)
    )
    suggestion = when(col("changes"), filled_cohort).otherwise(col("habit"))
    suggestions_df = (
        entries_df.select(*_CENTER_MONTH)
        .distinct()
        .join(monthly_df, _CENTER_MONTH, "full")
        .join(center_stats_df, "center_id")
        .select(*_CENTER_MONTH, suggestion.alias("suggested_cohort_id"))
    )
    return skew_safe_join(entries_df, suggestions_df, _CENTER_MONTH, "left").drop(
        "month"
    )


def _aggregate_votes(votes_df: DataFrame, group_by: list[str]) -> DataFrame:
    """Return each group's most frequent cohort (``winner``) and its counts of all ``pairs`` and ``differing`` pairs."""

    def count_pairs(count: Column) -> Column:
        return count.cast("double") * (count - 1) / 2

    total_pairs = count_pairs(F.sum("count"))
    return votes_df.groupBy(*group_by).agg(
        argmax("cohort_id", by="count").alias("winner"),
        total_pairs.alias("pairs"),
        (total_pairs - F.sum(count_pairs(col("count")))).alias("differing"),
    )
