"""Aggregations shared by most reports. Results are keyed by id; names are joined after aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, greatest, lit

from apportion.functions.dates import month_start
from apportion.functions.money import coalesce_to_zero, total
from apportion.operators.joins import with_entry


def entry_totals(ledger: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``allocated_total``, ``allocation_count`` and ``extra_aggs`` for each entry that has ledger rows."""
    return ledger.groupBy("cost_entry_id").agg(
        total("allocated_amount").alias("allocated_total"),
        count("*").alias("allocation_count"),
        *extra_aggs,
    )


def entry_balances(
    entries: DataFrame, ledger: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Left join entries to their :func:`entry_totals`; the total and count default to 0 without ledger rows."""
    return (
        entries.withColumnRenamed("id", "cost_entry_id")
        .join(entry_totals(ledger, *extra_aggs), "cost_entry_id", "left")
        .withColumn("allocated_total", coalesce_to_zero("allocated_total"))
        .fillna(0, "allocation_count")
    )


def entries_without_allocations(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the entries that have no ledger rows. A 0.00 row still counts as an allocation."""
    allocated_ids = ledger.select("cost_entry_id").distinct()
    return entries.withColumnRenamed("id", "cost_entry_id").join(
        allocated_ids, "cost_entry_id", "left_anti"
    )


def center_month_spend(entries: DataFrame) -> DataFrame:
    """Compute ``total_spend`` and ``entry_count`` per ``center_id`` and ``month``."""
    return entries.groupBy("center_id", month_start("incurred_on").alias("month")).agg(
        total("amount_usd").alias("total_spend"), count("*").alias("entry_count")
    )


def center_month_balances(balances: DataFrame) -> DataFrame:
    """Sum :func:`entry_balances` per ``center_id`` and ``month``."""
    spend_multiplier = greatest("allocation_count", lit(1))
    return balances.groupBy("center_id", month_start("incurred_on").alias("month")).agg(
        total("amount_usd").alias("total_spend"),
        total(col("amount_usd") * spend_multiplier).alias("spend_per_allocation"),
        total("allocated_total").alias("allocated_total"),
    )


def cohort_month_totals(
    monthly_ledger: DataFrame, *extra_group_columns: str
) -> DataFrame:
    """Compute ``allocated_total`` grouped by the ledger's ``cohort_id``, ``month`` and ``extra_group_columns``."""
    return (
        monthly_ledger.filter(col("month").isNotNull())
        .groupBy("cohort_id", "month", *extra_group_columns)
        .agg(total("allocated_amount").alias("allocated_total"))
    )


def cohort_month_totals_by(
    ledger: DataFrame, entries: DataFrame, entry_column: str
) -> DataFrame:
    """Compute ``allocated_total`` per ``cohort_id``, ``month`` and ``entry_column``, joined from the entries."""
    return cohort_month_totals(with_entry(ledger, entries, entry_column), entry_column)
