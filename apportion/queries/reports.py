"""Queries for the standard finance reports, run individually or exported as a set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apportion.operators import reports
from apportion.plans import exports
from apportion.queries.common import (
    BALANCES,
    CENTER_NAMES,
    ALLOCATIONS_WITH_ENTRIES,
    COHORT_DETAILS,
    ENTRY_STATUS,
    MONTH,
    sql_total,
)
from apportion.scratch import scratch_folder
from apportion.sources.workspace import Workspace


def entry_allocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per expense and allocation, or a single row for an expense with no allocations."""
    tables = Workspace(spark, folder)
    return reports.entry_allocations(
        tables.entries, tables.centers, tables.ledger, tables.cohorts
    )


ENTRY_ALLOCATIONS_SQL = f"""
    SELECT e.id AS cost_entry_id, incurred_on, vendor, category, amount_usd, cost_center,
           cohort_code, program_name, allocated_amount, method
    FROM cost_entries e JOIN {CENTER_NAMES} USING (center_id)
    LEFT JOIN (FROM allocations LEFT JOIN {COHORT_DETAILS} USING (cohort_id)) a ON a.cost_entry_id = e.id"""


def unallocated_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return expenses that have no ledger rows."""
    tables = Workspace(spark, folder)
    return reports.unallocated_entries(tables.entries, tables.centers, tables.ledger)


UNALLOCATED_ENTRIES_SQL = f"""
    SELECT cost_entry_id, incurred_on, vendor, category, amount_usd, cost_center, description
    FROM {BALANCES} JOIN {CENTER_NAMES} USING (center_id) WHERE allocation_count = 0"""


def allocation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the difference between each expense's amount and its allocated total."""
    tables = Workspace(spark, folder)
    return reports.allocation_gaps(tables.entries, tables.centers, tables.ledger)


ALLOCATION_GAPS_SQL = f"""
    SELECT cost_entry_id, incurred_on, vendor, category, amount_usd, cost_center, allocated_total,
           (amount_usd - allocated_total)::DECIMAL(22, 2) AS allocation_gap, {ENTRY_STATUS} AS status
    FROM {BALANCES} JOIN {CENTER_NAMES} USING (center_id)"""


def entry_allocation_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each expense's allocated percentage, unallocated amount and status."""
    tables = Workspace(spark, folder)
    return reports.entry_allocation_status(
        tables.entries, tables.centers, tables.ledger
    )


ENTRY_ALLOCATION_STATUS_SQL = f"""
    SELECT cost_entry_id, incurred_on, cost_center, vendor, category, amount_usd, allocated_total,
           (coalesce((part * 20000 + whole) // nullif(whole * 2, 0), 0)::DECIMAL(22, 0) * 0.01)::DECIMAL(22, 2)
               AS allocation_percent,
           allocation_gap AS unallocated_amount, status
    FROM (SELECT *, (allocated_total * 100)::HUGEINT AS part, (amount_usd * 100)::HUGEINT AS whole
          FROM ({ALLOCATION_GAPS_SQL}))"""


def rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Sum rule percentages by center and exact effective period, flagging totals other than 100."""
    tables = Workspace(spark, folder)
    return reports.rule_coverage(tables.rules, tables.centers)


RULE_COVERAGE_SQL = f"""
    SELECT cost_center, effective_start, effective_end, sum(r.percent)::DECIMAL(15, 2) AS total_percent,
           count(*) AS rule_count, ['under', 'balanced', 'over'][sign(total_percent - 100) + 2] AS status
    FROM allocation_rules r JOIN {CENTER_NAMES} USING (center_id)
    GROUP BY 1, 2, 3 ORDER BY effective_start DESC, cost_center, effective_end NULLS LAST"""


def cohort_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return allocated totals by cohort and month."""
    tables = Workspace(spark, folder)
    return reports.cohort_monthly(tables.monthly_ledger(), tables.cohorts)


COHORT_MONTHLY_SQL = f"""
    SELECT cohort_code, program_name, month, {sql_total("allocated_amount")} AS allocated_total
    FROM {ALLOCATIONS_WITH_ENTRIES} JOIN {COHORT_DETAILS} USING (cohort_id) GROUP BY ALL ORDER BY month DESC, cohort_code"""


def cohort_category_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return allocated totals by cohort, category and month."""
    tables = Workspace(spark, folder)
    return reports.cohort_category_monthly(
        tables.ledger, tables.entries, tables.cohorts
    )


COHORT_CATEGORY_MONTHLY_SQL = f"""
    SELECT cohort_code, program_name, category, month, {sql_total("allocated_amount")} AS allocated_total
    FROM {ALLOCATIONS_WITH_ENTRIES} JOIN {COHORT_DETAILS} USING (cohort_id) GROUP BY ALL ORDER BY month DESC, cohort_code, category"""


def center_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return total spend by center and month."""
    tables = Workspace(spark, folder)
    return reports.center_monthly(tables.entries, tables.centers)


CENTER_MONTHLY_SQL = f"""
    SELECT cost_center, {MONTH} AS month, {sql_total("amount_usd")} AS total_spend
    FROM cost_entries JOIN {CENTER_NAMES} USING (center_id) GROUP BY ALL ORDER BY month DESC, cost_center"""


def center_allocation_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each center's monthly spend with its allocated total."""
    tables = Workspace(spark, folder)
    return reports.center_allocation_balance(
        tables.entries, tables.centers, tables.ledger
    )


CENTER_ALLOCATION_BALANCE_SQL = f"""
    SELECT cost_center, month, {sql_total("amount_usd")} AS total_spend,
           {sql_total("b.allocated_total")} AS allocated_total,
           {sql_total("amount_usd - b.allocated_total")} AS allocation_gap
    FROM {BALANCES} b JOIN {CENTER_NAMES} USING (center_id) GROUP BY ALL ORDER BY month DESC, cost_center"""


def center_allocation_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the established variance report, which counts an expense once per allocation (join fan-out)."""
    tables = Workspace(spark, folder)
    return reports.center_allocation_variance(
        tables.entries, tables.centers, tables.ledger
    )


CENTER_ALLOCATION_VARIANCE_SQL = f"""
    SELECT cost_center, month, {sql_total("amount_usd")} AS total_spend,
           {sql_total("allocated_amount")} AS allocated_total,
           {sql_total("amount_usd - allocated_amount")} AS variance_amount
    FROM (SELECT center_id, month, amount_usd, allocated_amount FROM {ALLOCATIONS_WITH_ENTRIES}
          UNION ALL SELECT center_id, month, amount_usd, 0 FROM {BALANCES} WHERE allocation_count = 0)
    JOIN {CENTER_NAMES} USING (center_id) GROUP BY ALL ORDER BY month DESC, cost_center"""


_EXPORTED = (
    ("cohort_monthly", "allocated_total", COHORT_MONTHLY_SQL),
    ("center_monthly", "total_spend", CENTER_MONTHLY_SQL),
    ("center_allocation_balance", "allocation_gap", CENTER_ALLOCATION_BALANCE_SQL),
    ("cohort_category_monthly", "allocated_total", COHORT_CATEGORY_MONTHLY_SQL),
    ("center_allocation_variance", "variance_amount", CENTER_ALLOCATION_VARIANCE_SQL),
    ("unallocated_entries", "amount_usd", UNALLOCATED_ENTRIES_SQL),
    ("entry_allocation_status", "allocated_total", ENTRY_ALLOCATION_STATUS_SQL),
    ("allocation_gaps", "allocation_gap", ALLOCATION_GAPS_SQL),
    ("rule_coverage", "total_percent", RULE_COVERAGE_SQL),
)


def export_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Export the nine standard reports, read them back, and return each one's row count and control total."""
    return exports.export_reports(
        Workspace(spark, folder), scratch_folder(spark, "reports")
    )


EXPORT_REPORTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS report, count(*) AS row_count, {sql_total(control_column)} AS control_total FROM ({report_sql})"""
    for name, control_column, report_sql in _EXPORTED
)


def export_reports_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the nine standard reports as CSV, read them back, and return each one's header and size."""
    return exports.export_reports_csv(
        Workspace(spark, folder), scratch_folder(spark, "reports")
    )


EXPORT_REPORTS_CSV_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS report, (SELECT string_agg(column_name, ',') FROM (DESCRIBE {report_sql})) AS header,
               count(*) AS row_count, coalesce(sum(len(fields) - list_count(fields)), 0)::BIGINT AS null_count,
               coalesce(sum(length(array_to_string(fields, ''))), 0)::BIGINT AS character_count
        FROM (SELECT [*COLUMNS(*)] AS fields FROM (SELECT COLUMNS(*)::VARCHAR FROM ({report_sql})))"""
    for name, _, report_sql in _EXPORTED
)
