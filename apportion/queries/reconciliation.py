"""Queries that reconcile the ledger against rules, spend, cohort dates and the monthly close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apportion.functions.dates import DateRange
from apportion.model import ENTRIES, LEDGER, LEDGER_BACKUP
from apportion.operators import reconciliation
from apportion.queries.common import (
    BALANCES,
    ALLOCATIONS_WITH_ENTRIES,
    COHORT_DETAILS,
    DEFAULT_PERIOD,
    IN_PERIOD,
    MATCHES,
    SHARES,
    sql_total,
)
from apportion.sources.workspace import Workspace


def ledger_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return all differences between the stored ledger and the allocations expected under the current rules."""
    tables = Workspace(spark, folder)
    return reconciliation.ledger_drift(tables.entries, tables.rules, tables.ledger)


LEDGER_DRIFT_SQL = f"""
    SELECT cost_entry_id, cohort_id, a.allocated_amount AS stored_amount, s.allocated_amount AS expected_amount,
           (coalesce(expected_amount, 0) - coalesce(stored_amount, 0))::DECIMAL(12, 2) AS difference,
           CASE WHEN a.id IS NULL THEN 'missing' WHEN a.method <> 'rule' THEN 'by_hand'
                WHEN s.rule_id IS NULL THEN 'unsupported' ELSE 'stale' END AS finding
    FROM allocations a FULL JOIN {SHARES} s USING (cost_entry_id, cohort_id)
    WHERE stored_amount IS DISTINCT FROM expected_amount"""


def recalculation_impact(
    spark: SparkSession, folder: str, period: DateRange = DEFAULT_PERIOD
) -> DataFrame:
    """Preview how recalculating the period would change monthly cohort costs, and the manual amounts it would drop."""
    tables = Workspace(spark, folder)
    entries_df, ledger_df = (
        tables.read(table, period.months()) for table in (ENTRIES, LEDGER)
    )
    return reconciliation.recalculation_impact(
        entries_df, tables.rules, ledger_df, tables.cohorts, period
    )


RECALCULATION_IMPACT_SQL = f"""
    SELECT cohort_code, month, {sql_total("allocated_amount", "is_stored")} AS stored_total,
           {sql_total("allocated_amount", "method <> 'rule'")} AS by_hand_total,
           {sql_total("allocated_amount", "NOT is_stored")} AS recalculated_total,
           (recalculated_total - stored_total)::DECIMAL(22, 2) AS difference
    FROM (SELECT *, true AS is_stored FROM {ALLOCATIONS_WITH_ENTRIES} UNION ALL BY NAME SELECT *, false AS is_stored FROM {SHARES})
    JOIN {COHORT_DETAILS} USING (cohort_id) WHERE {IN_PERIOD}
    GROUP BY cohort_code, month HAVING difference <> 0 OR by_hand_total <> 0"""


def gap_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each center's monthly allocation gap into coverage, rounding and posting components."""
    tables = Workspace(spark, folder)
    return reconciliation.gap_breakdown(tables.entries, tables.rules, tables.ledger)


GAP_BREAKDOWN_SQL = f"""
    SELECT center_id, month, {sql_total("amount_usd")} AS total_spend,
           {sql_total("amount_usd - coalesce(covered, 0)")} AS coverage_gap,
           {sql_total("covered - due")} AS rounding_gap,
           {sql_total("coalesce(due, 0) - allocated_total")} AS posting_gap
    FROM {BALANCES} LEFT JOIN (
        SELECT cost_entry_id, round(sum(amount_usd * s.percent * 0.01), 2) AS covered, sum(allocated_amount) AS due
        FROM {SHARES} s GROUP BY ALL
    ) USING (cost_entry_id) GROUP BY ALL"""


def unallocated_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate unallocated expenses by center, age band and reason."""
    tables = Workspace(spark, folder)
    return reconciliation.unallocated_aging(tables.entries, tables.rules, tables.ledger)


UNALLOCATED_AGING_SQL = f"""
    SELECT center_id, reason,
           CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE '91+' END
               AS age_band,
           count(*) AS entry_count, {sql_total("amount_usd")} AS unallocated_total, min(incurred_on) AS oldest_on
    FROM (SELECT *, (SELECT max(incurred_on) FROM cost_entries) - incurred_on AS age,
                 CASE WHEN id IN (SELECT cost_entry_id FROM {MATCHES}) THEN 'not_applied'
                      WHEN center_id IN (SELECT center_id FROM allocation_rules) THEN 'no_rule_in_force'
                      ELSE 'no_rules' END AS reason
          FROM {BALANCES} WHERE allocation_count = 0)
    GROUP BY ALL"""


def late_entry_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Return changes to each cohort's monthly cost posted after the monthly close."""
    tables = Workspace(spark, folder)
    return reconciliation.late_entry_restatements(tables.ledger, tables.entries)


LATE_ENTRY_RESTATEMENTS_SQL = f"""
    SELECT cohort_id, month, {sql_total("allocated_amount", "NOT posted_late")} AS total_at_close,
           {sql_total("allocated_amount", "posted_late AND loaded_late")} AS late_entry_total,
           {sql_total("allocated_amount", "posted_late AND NOT loaded_late")} AS late_posting_total,
           {sql_total("allocated_amount")} AS current_total
    FROM (SELECT *, epoch_us(month + INTERVAL 1 MONTH + INTERVAL 10 DAY) AS closed,
                 epoch_us(created_at) >= closed AS posted_late, epoch_us(loaded_at) >= closed AS loaded_late
          FROM {ALLOCATIONS_WITH_ENTRIES})
    GROUP BY ALL HAVING bool_or(posted_late)"""


def charges_outside_cohort_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Find allocations for expenses incurred before the cohort's start date or after its end date."""
    tables = Workspace(spark, folder)
    return reconciliation.charges_outside_cohort_dates(
        tables.ledger, tables.entries, tables.cohorts
    )


CHARGES_OUTSIDE_COHORT_DATES_SQL = f"""
    SELECT cost_entry_id, cohort_code, incurred_on, allocated_amount,
           if(incurred_on < start_date, 'before_start', 'after_end') AS side,
           if(incurred_on < start_date, start_date - incurred_on, incurred_on - end_date)::INT AS days_outside
    FROM {ALLOCATIONS_WITH_ENTRIES} JOIN {COHORT_DETAILS} USING (cohort_id) WHERE incurred_on < start_date OR incurred_on > end_date"""


def ledger_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return ledger rows added, removed or changed since the backup was taken."""
    tables = Workspace(spark, folder)
    return reconciliation.ledger_changes(tables.read(LEDGER_BACKUP), tables.ledger)


LEDGER_CHANGES_SQL = """
    SELECT cost_entry_id, cohort_id,
           CASE WHEN b.id IS NULL THEN 'added' WHEN a.id IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
           b.allocated_amount AS old_amount, b.method AS old_method,
           a.allocated_amount AS new_amount, a.method AS new_method,
           (coalesce(a.allocated_amount, 0) - coalesce(b.allocated_amount, 0))::DECIMAL(12, 2) AS difference
    FROM allocations_backup b FULL JOIN allocations a USING (cost_entry_id, cohort_id)
    WHERE a.allocated_amount IS DISTINCT FROM b.allocated_amount OR a.method IS DISTINCT FROM b.method"""
