"""Chargeback queries: cohort statements, journal exports and cost summaries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from apportion.operators import chargeback
from apportion.plans import exports, summaries
from apportion.queries.common import (
    BALANCES,
    CENTER_NAMES,
    ALLOCATIONS_WITH_ENTRIES,
    COHORT_DETAILS,
    sql_total,
)
from apportion.scratch import scratch_folder
from apportion.sources.workspace import Workspace

DEFAULT_CUTOFF = datetime(2025, 7, 1, tzinfo=UTC)


def cohort_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort's itemized charges with a running total."""
    tables = Workspace(spark, folder)
    return chargeback.cohort_statements(
        tables.ledger, tables.entries, tables.centers, tables.cohorts
    )


COHORT_STATEMENTS_SQL = f"""
    SELECT cohort_code, row_number() OVER lines AS line_no, cost_entry_id, incurred_on, cost_center, vendor,
           allocated_amount, (sum(allocated_amount) OVER lines)::DECIMAL(22, 2) AS running_total
    FROM {ALLOCATIONS_WITH_ENTRIES} JOIN {CENTER_NAMES} USING (center_id) JOIN {COHORT_DETAILS} USING (cohort_id)
    WINDOW lines AS (PARTITION BY cohort_id ORDER BY incurred_on, cost_entry_id)"""


def cohort_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled monthly costs per cohort, with running totals and prior-period comparisons."""
    return chargeback.cohort_running_totals(Workspace(spark, folder).monthly_ledger())


COHORT_RUNNING_TOTALS_SQL = f"""
    WITH calendar AS (
        SELECT cohort_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
        FROM {ALLOCATIONS_WITH_ENTRIES} GROUP BY cohort_id),
    totals AS (
        SELECT cohort_id, month, {sql_total("allocated_amount")} AS allocated_total
        FROM calendar LEFT JOIN {ALLOCATIONS_WITH_ENTRIES} USING (cohort_id, month) GROUP BY ALL)
    SELECT *, (allocated_total - lag(allocated_total) OVER life)::DECIMAL(22, 2) AS month_change,
           lag(allocated_total, 12) OVER life AS prior_year_total,
           (sum(allocated_total) OVER (PARTITION BY cohort_id, year(month) ORDER BY month))::DECIMAL(22, 2)
               AS year_to_date,
           (sum(allocated_total) OVER life)::DECIMAL(22, 2) AS life_to_date
    FROM totals WINDOW life AS (PARTITION BY cohort_id ORDER BY month)"""


def center_cohort_chargeback(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly allocations by center and cohort, with their share of center spend and of cohort cost."""
    tables = Workspace(spark, folder)
    return chargeback.center_cohort_chargeback(
        tables.ledger, tables.entries, tables.centers, tables.cohorts
    )


CENTER_COHORT_CHARGEBACK_SQL = f"""
    SELECT year, cost_center, cohort_code, allocated_total,
           allocated_total::DOUBLE / nullif(spend, 0) AS share_of_center,
           allocated_total::DOUBLE / nullif(sum(allocated_total) OVER (PARTITION BY year, cohort_id), 0)
               AS share_of_cohort
    FROM (SELECT year(incurred_on)::INT AS year, center_id, cohort_id,
                 {sql_total("allocated_amount")} AS allocated_total
          FROM {ALLOCATIONS_WITH_ENTRIES} GROUP BY ALL)
    JOIN (SELECT year(incurred_on)::INT AS year, center_id, sum(amount_usd) AS spend FROM cost_entries GROUP BY ALL)
        USING (year, center_id)
    JOIN {CENTER_NAMES} USING (center_id) JOIN {COHORT_DETAILS} USING (cohort_id)"""


def program_region_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate allocated costs by program, region and year, including all cube subtotals."""
    tables = Workspace(spark, folder)
    return chargeback.program_region_rollup(
        tables.ledger, tables.entries, tables.cohorts
    )


PROGRAM_REGION_ROLLUP_SQL = f"""
    SELECT program_name, region, year(incurred_on)::INT AS year, {sql_total("allocated_amount")} AS allocated_total,
           count(DISTINCT cost_entry_id) AS entry_count, count(DISTINCT cohort_id) AS cohort_count
    FROM {ALLOCATIONS_WITH_ENTRIES} JOIN {COHORT_DETAILS} USING (cohort_id) GROUP BY CUBE (1, 2, 3) HAVING count(*) > 0"""


def spread_unallocated_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return fully loaded monthly cohort costs, distributing each center's unallocated spend pro rata."""
    tables = Workspace(spark, folder)
    return chargeback.spread_unallocated_spend(tables.ledger, tables.entries)


SPREAD_UNALLOCATED_SPEND_SQL = f"""
    WITH centers AS (
        SELECT center_id, month, (sum(amount_usd) * 100)::HUGEINT AS spent,
               (sum(allocated_total) * 100)::HUGEINT AS whole
        FROM {BALANCES} GROUP BY ALL),
    portions AS (
        SELECT *, (portion * 100)::HUGEINT AS part,
               if(spent > whole AND whole > 0, ((spent - whole) * part * 2 + whole) // (whole * 2), 0)::DECIMAL(22, 0)
                   * 0.01 AS extra
        FROM (SELECT center_id, month, cohort_id, sum(allocated_amount) AS portion FROM {ALLOCATIONS_WITH_ENTRIES} GROUP BY ALL)
        JOIN centers USING (center_id, month))
    SELECT cohort_id, month, {sql_total("portion")} AS allocated_total, {sql_total("extra")} AS spread_total,
           {sql_total("portion + extra")} AS loaded_total
    FROM portions GROUP BY ALL"""


def journal_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export balanced monthly journal lines for the general ledger to CSV and read them back."""
    return exports.export_journal(
        Workspace(spark, folder), f"{scratch_folder(spark, 'journal')}/lines"
    )


JOURNAL_EXPORT_SQL = f"""
    SELECT center_id, month, account, {sql_total("value")} AS amount
    FROM (SELECT center_id, month, 'center' AS account, -amount_usd AS value FROM {BALANCES}
          UNION ALL SELECT center_id, month, 'suspense', amount_usd - allocated_total FROM {BALANCES}
          UNION ALL SELECT center_id, month, 'cohort:' || cohort_code, allocated_amount
                    FROM {ALLOCATIONS_WITH_ENTRIES} JOIN {COHORT_DETAILS} USING (cohort_id))
    GROUP BY ALL HAVING amount <> 0"""


def refresh_cohort_monthly(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Build the monthly summary as of ``cutoff``, refresh it, and return the outcome for each row."""
    store = Workspace(spark, folder).trial_store()
    key_columns = list(summaries.COHORT_MONTHLY.key)
    summaries.refresh_cohort_monthly(store, before=cutoff)
    previous_df = (
        store.snapshot()
        .read(summaries.COHORT_MONTHLY)
        .toDF(*key_columns, "previous_total", "previous_count")
    )
    summaries.refresh_cohort_monthly(store)
    outcome = (
        when(col("previous_count").isNull(), "inserted")
        .when(col("allocation_count") > col("previous_count"), "updated")
        .otherwise("kept")
    )
    refreshed_df = (
        store.snapshot()
        .read(summaries.COHORT_MONTHLY)
        .join(previous_df, key_columns, "left")
    )
    return refreshed_df.select(
        *key_columns, "previous_total", "allocated_total", outcome.alias("outcome")
    )


REFRESH_COHORT_MONTHLY_SQL = f"""
    SELECT cohort_id, month, (sum(allocated_amount) FILTER (early))::DECIMAL(22, 2) AS previous_total,
           {sql_total("allocated_amount")} AS allocated_total,
           CASE WHEN bool_and(early) THEN 'kept' WHEN bool_or(early) THEN 'updated' ELSE 'inserted' END AS outcome
    FROM (SELECT *, created_at < TIMESTAMPTZ '{DEFAULT_CUTOFF}' AS early FROM {ALLOCATIONS_WITH_ENTRIES}) GROUP BY ALL"""


def cohort_cost_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each cohort's month-over-month cost change into center spend and allocation share effects."""
    tables = Workspace(spark, folder)
    return chargeback.cohort_cost_drivers(tables.ledger, tables.entries)


COHORT_COST_DRIVERS_SQL = f"""
    WITH spend AS (SELECT center_id, month, (sum(amount_usd) * 100)::HUGEINT AS cents FROM {BALANCES} GROUP BY ALL),
    cost AS (
        SELECT center_id, cohort_id, month, (sum(allocated_amount) * 100)::HUGEINT AS cents
        FROM {ALLOCATIONS_WITH_ENTRIES} GROUP BY ALL),
    paired AS (
        SELECT cohort_id, month, coalesce(c, 0) AS c, coalesce(c0, 0) AS c0, coalesce(s, 0) AS s, nullif(s0, 0) AS s0
        FROM (SELECT center_id, cohort_id, month, cents AS c FROM cost)
        FULL JOIN (SELECT center_id, cohort_id, (month + INTERVAL 1 MONTH)::DATE AS month, cents AS c0 FROM cost)
            USING (center_id, cohort_id, month)
        LEFT JOIN (SELECT center_id, month, cents AS s FROM spend) USING (center_id, month)
        LEFT JOIN (SELECT center_id, (month + INTERVAL 1 MONTH)::DATE AS month, cents AS s0 FROM spend)
            USING (center_id, month)),
    effects AS (
        SELECT *, coalesce(sign(s - s0) * ((2 * c0 * abs(s - s0) + s0) // (2 * s0)), 0) AS effect FROM paired)
    SELECT cohort_id, month, {sql_total("c0::DECIMAL(30, 0) * 0.01")} AS previous_total,
           {sql_total("c::DECIMAL(30, 0) * 0.01")} AS allocated_total,
           {sql_total("effect::DECIMAL(30, 0) * 0.01")} AS spend_effect,
           {sql_total("(c - c0 - effect)::DECIMAL(30, 0) * 0.01")} AS share_effect
    FROM effects WHERE month <= (SELECT max(month) FROM spend) GROUP BY ALL"""
