"""The ten finance reports.

Each report aggregates by id before joining names, so that large shuffles carry only numeric columns and
skewed centers or cohorts are pre-aggregated. Strings are grouped and sorted without normalization.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    struct,
    when,
)

from apportion.concurrency import run_concurrently
from apportion.functions.dates import month_start
from apportion.functions.money import (
    allocation_status,
    coverage_status,
    coalesce_to_zero,
    percent_of,
    total,
)
from apportion.model import STORED_TABLES, TEXT
from apportion.operators.joins import skew_safe_join, with_center_name, with_cohort
from apportion.operators.totals import (
    center_month_balances,
    center_month_spend,
    cohort_month_totals,
    cohort_month_totals_by,
    entries_without_allocations,
    entry_balances,
)
from apportion.scratch import materialize
from apportion.session import estimate_partition_count
from apportion.sources.tables import TableSource

ENTRY_DETAILS = (
    "cost_entry_id",
    "incurred_on",
    "vendor",
    "category",
    "amount_usd",
    "cost_center",
)


def entry_allocations(
    entries: DataFrame, centers: DataFrame, ledger: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """Return one row per expense and allocation. Expenses without allocations appear once, with nulls."""
    expenses = with_center_name(entries, centers).withColumnRenamed(
        "id", "cost_entry_id"
    )
    allocations = with_cohort(
        ledger.drop("id", "created_at"),
        cohorts,
        "cohort_code",
        "program_name",
        how="left",
    )
    # Look up names on each side before the join to avoid shuffling the wider joined rows.
    return expenses.join(allocations, "cost_entry_id", "left").select(
        *ENTRY_DETAILS, "cohort_code", "program_name", "allocated_amount", "method"
    )


def unallocated_entries(
    entries: DataFrame, centers: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the expenses that have no ledger rows.

    This is narrower than the status ``unallocated``, which also covers entries with only 0.00 rows.
    """
    return _unallocated_report(
        with_center_name(entries_without_allocations(entries, ledger), centers)
    )


def allocation_gaps(
    entries: DataFrame, centers: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the gap (amount minus allocated total) and status of every expense, including balanced ones."""
    return _gaps_report(with_center_name(entry_balances(entries, ledger), centers))


def entry_allocation_status(
    entries: DataFrame, centers: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return each expense's allocated percentage (which can exceed 100), unallocated amount and status."""
    return _status_report(with_center_name(entry_balances(entries, ledger), centers))


def rule_coverage(rules: DataFrame, centers: DataFrame) -> DataFrame:
    """Sum rule percentages by center and effective period, newest first.

    Periods that overlap but are not identical are reported separately. For daily coverage,
    see :func:`apportion.operators.rules.rule_coverage_timeline`.
    """
    period_totals = rules.groupBy("center_id", "effective_start", "effective_end").agg(
        F.sum("percent").alias("total_percent"), count("*").alias("rule_count")
    )
    return (
        with_center_name(period_totals, centers)
        .select(
            "cost_center",
            "effective_start",
            "effective_end",
            "total_percent",
            "rule_count",
        )
        .withColumn("status", coverage_status())
        .orderBy(
            desc("effective_start"), "cost_center", asc_nulls_last("effective_end")
        )
    )


def cohort_monthly(monthly_ledger: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Sum allocations by cohort and month, newest first. Ledger rows must include their entry's ``month``."""
    return _cohort_report(cohort_month_totals(monthly_ledger), cohorts)


def cohort_category_monthly(
    ledger: DataFrame, entries: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """Sum allocations by cohort, expense category and month, newest first."""
    return _cohort_report(
        cohort_month_totals_by(ledger, entries, "category"), cohorts, "category"
    )


def center_monthly(entries: DataFrame, centers: DataFrame) -> DataFrame:
    """Sum spend, allocated or not, by center and month, newest first."""
    return _center_report(center_month_spend(entries), centers)


def center_allocation_balance(
    entries: DataFrame, centers: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compare each center's monthly spend with its allocated total, newest first."""
    return _balance_report(
        center_month_balances(entry_balances(entries, ledger)), centers
    )


def center_allocation_variance(
    entries: DataFrame, centers: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the legacy variance report, which counts an expense once per allocation.

    This overstates spend: 100.00 allocated as 70.00 and 30.00 shows as 200.00 spent. It is kept for
    consistency with earlier reports; use :func:`center_allocation_balance` for accurate totals.
    """
    return _variance_report(
        center_month_balances(entry_balances(entries, ledger)), centers
    )


def standard_reports(
    tables: TableSource, free_text: bool = True
) -> dict[str, DataFrame]:
    """Build all reports except the itemized ``entry_allocations``, keyed by name.

    Built separately, they would join the entries to the ledger seven times. Instead, all nine share one materialized
    join of each entry with its allocations. Materialized data is sorted to improve compression, both on disk and in
    the next shuffle. If ``free_text`` is false, vendors and descriptions are not read and are set to null.
    """
    entries = tables.entries
    ledger = tables.ledger
    centers = tables.centers
    cohorts = tables.cohorts
    if not free_text:
        entries = entries.withColumns(
            dict.fromkeys(("vendor", "description"), lit(None).cast(TEXT))
        )
    is_unallocated = col("allocation_count") == 0
    num_partitions = estimate_partition_count(
        tables.spark, max(ledger.count(), entries.count())
    )

    shares = collect_list(struct("cohort_id", "allocated_amount")).alias("shares")
    expenses = entries.drop("created_at").repartition(num_partitions, "id")
    expenses = entry_balances(
        expenses, ledger.repartition(num_partitions, "cost_entry_id"), shares
    )
    expenses = expenses.withColumn(
        "description", when(is_unallocated, col("description"))
    )
    # Keep one row per entry so that duplicate or missing center ids do not affect cohort totals.
    center_names = centers.groupBy(col("id").alias("center_id"))
    center_names = center_names.agg(
        collect_list(struct(col("name").alias("cost_center"))).alias("names")
    )
    expenses = skew_safe_join(expenses, center_names, ["center_id"], "left")
    expenses = materialize(expenses.sortWithinPartitions("center_id", "incurred_on"))
    balances = expenses.select("*", inline("names"))
    allocations = expenses.select(
        month_start("incurred_on").alias("month"), "category", inline("shares")
    )
    by_category = cohort_month_totals(
        allocations.repartition(num_partitions, "cohort_id", "month"), "category"
    )

    by_center, by_category = run_concurrently(
        tables.spark,
        partial(
            materialize,
            center_month_balances(balances).sortWithinPartitions("month", "center_id"),
        ),
        partial(
            materialize,
            by_category.sortWithinPartitions("month", "cohort_id", "category"),
        ),
    )
    by_cohort = by_category.groupBy("cohort_id", "month").agg(
        total("allocated_total").alias("allocated_total")
    )
    return {
        "cohort_monthly": _cohort_report(by_cohort, cohorts),
        "center_monthly": _center_report(by_center, centers),
        "center_allocation_balance": _balance_report(by_center, centers),
        "cohort_category_monthly": _cohort_report(by_category, cohorts, "category"),
        "center_allocation_variance": _variance_report(by_center, centers),
        "unallocated_entries": _unallocated_report(balances.filter(is_unallocated)),
        "entry_allocation_status": _status_report(balances),
        "allocation_gaps": _gaps_report(balances),
        "rule_coverage": rule_coverage(tables.rules, centers),
    }


REPORTS: dict[str, Callable[[TableSource], DataFrame]] = {
    "entry_allocations": lambda t: entry_allocations(
        t.entries, t.centers, t.ledger, t.cohorts
    ),
    "unallocated_entries": lambda t: unallocated_entries(
        t.entries, t.centers, t.ledger
    ),
    "allocation_gaps": lambda t: allocation_gaps(t.entries, t.centers, t.ledger),
    "entry_allocation_status": lambda t: entry_allocation_status(
        t.entries, t.centers, t.ledger
    ),
    "rule_coverage": lambda t: rule_coverage(t.rules, t.centers),
    "cohort_monthly": lambda t: cohort_monthly(t.monthly_ledger(), t.cohorts),
    "cohort_category_monthly": lambda t: cohort_category_monthly(
        t.ledger, t.entries, t.cohorts
    ),
    "center_monthly": lambda t: center_monthly(t.entries, t.centers),
    "center_allocation_balance": lambda t: center_allocation_balance(
        t.entries, t.centers, t.ledger
    ),
    "center_allocation_variance": lambda t: center_allocation_variance(
        t.entries, t.centers, t.ledger
    ),
}


def register_tables(tables: TableSource) -> None:
    """Register the five tables as temporary views under their table names."""
    for table in STORED_TABLES:
        tables.read(table).createOrReplaceTempView(table.name)


def register_views(tables: TableSource) -> None:
    """Register temporary views for the five tables and for each report (as ``v_<name>``)."""
    register_tables(tables)
    for name, build_report in REPORTS.items():
        build_report(tables).createOrReplaceTempView(f"v_{name}")


def _subtract_allocated(spend_col: str) -> Column:
    return coalesce_to_zero(col(spend_col) - col("allocated_total"))


def _unallocated_report(expenses: DataFrame) -> DataFrame:
    return expenses.select(*ENTRY_DETAILS, "description")


def _gaps_report(balances: DataFrame) -> DataFrame:
    gap = _subtract_allocated("amount_usd").alias("allocation_gap")
    return balances.select(
        *ENTRY_DETAILS, "allocated_total", gap, allocation_status().alias("status")
    )


def _status_report(balances: DataFrame) -> DataFrame:
    return balances.select(
        "cost_entry_id",
        "incurred_on",
        "cost_center",
        "vendor",
        "category",
        "amount_usd",
        "allocated_total",
        percent_of(col("allocated_total"), col("amount_usd")).alias(
            "allocation_percent"
        ),
        _subtract_allocated("amount_usd").alias("unallocated_amount"),
        allocation_status().alias("status"),
    )


def _cohort_report(
    totals: DataFrame, cohorts: DataFrame, *group_cols: str
) -> DataFrame:
    return (
        with_cohort(totals, cohorts, "cohort_code", "program_name")
        .select("cohort_code", "program_name", *group_cols, "month", "allocated_total")
        .orderBy(desc("month"), "cohort_code", *group_cols)
    )


def _center_report(
    months: DataFrame, centers: DataFrame, *metric_cols: Column | str
) -> DataFrame:
    return (
        with_center_name(months, centers)
        .select("cost_center", "month", "total_spend", *metric_cols)
        .orderBy(desc("month"), "cost_center")
    )


def _balance_report(months: DataFrame, centers: DataFrame) -> DataFrame:
    return _center_report(
        months,
        centers,
        "allocated_total",
        _subtract_allocated("total_spend").alias("allocation_gap"),
    )


def _variance_report(months: DataFrame, centers: DataFrame) -> DataFrame:
    overstated_totals = months.withColumn("total_spend", col("spend_per_allocation"))
    return _center_report(
        overstated_totals,
        centers,
        "allocated_total",
        _subtract_allocated("total_spend").alias("variance_amount"),
    )
