"""Queries for rule matching, share calculation and the jobs that modify the ledger."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from apportion.errors import RuleConflictError
from apportion.functions.dates import DateRange
from apportion.functions.money import coalesce_to_zero
from apportion.model import (
    ALLOCATION_FEED,
    ENTRIES,
    LEDGER,
    LEDGER_BACKUP,
    MONTHLY_LEDGER,
)
from apportion.operators import allocation, reports
from apportion.operators.joins import with_entry
from apportion.operators.totals import entry_totals
from apportion.plans import ledger, runs
from apportion.queries.common import (
    ALLOCATIONS_WITH_ENTRIES,
    COHORT_DETAILS,
    CONFLICTS,
    DEFAULT_PERIOD,
    IN_PERIOD,
    LEDGER_VALUE_COLUMNS,
    LEDGER_VALUES,
    MATCHES,
    MISSING_SHARES,
    MONTH,
    SHARES,
    sql_total,
)
from apportion.sources.workspace import Workspace

log = logging.getLogger(__name__)

RESTORED_PERIOD = DateRange(date(2025, 7, 1), date(2025, 9, 30))

_HAS_CONFLICTS = f"EXISTS (FROM {CONFLICTS} WHERE {IN_PERIOD})"


def match_rules(
    spark: SparkSession, folder: str, period: DateRange = DEFAULT_PERIOD
) -> DataFrame:
    """Join each entry in the period to its cost center's rules in effect on the date incurred."""
    workspace = Workspace(spark, folder)
    return allocation.match_rules(
        workspace.read(ENTRIES, period.months()), workspace.rules, period
    )


MATCH_RULES_SQL = f"SELECT * EXCLUDE (center_id, month, allocated_amount, method) FROM {MATCHES} WHERE {IN_PERIOD}"


def compute_shares(
    spark: SparkSession, folder: str, period: DateRange = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the allocated amount, to the cent, for each rule match in the period."""
    return allocation.compute_shares(match_rules(spark, folder, period))


COMPUTE_SHARES_SQL = (
    f"SELECT * EXCLUDE (center_id, month) FROM {MATCHES} WHERE {IN_PERIOD}"
)


def cent_conserving_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Split each expense using the largest remainder method, so rounding preserves the total."""
    workspace = Workspace(spark, folder)
    return allocation.cent_conserving_shares(workspace.entries, workspace.rules)


CENT_CONSERVING_SHARES_SQL = f"""
    SELECT cost_entry_id, cohort_id, s.percent,
           ((floor(cents) + (place <= round(sum(cents) OVER entry) - sum(floor(cents)) OVER entry)::INT) * 0.01
           )::DECIMAL(12, 2) AS allocated_amount
    FROM (SELECT *, amount_usd * s.percent AS cents,
                 row_number() OVER (PARTITION BY cost_entry_id ORDER BY cents - floor(cents) DESC, cohort_id) AS place
          FROM {SHARES} s) s
    WINDOW entry AS (PARTITION BY cost_entry_id)"""


def allocation_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """The entries that several rules would charge to the same cohort, which blocks their recalculation."""
    workspace = Workspace(spark, folder)
    return allocation.allocation_conflicts(workspace.entries, workspace.rules)


ALLOCATION_CONFLICTS_SQL = (
    f"SELECT cost_entry_id, cohort_id, rule_count FROM {CONFLICTS}"
)


def allocation_run_counts(
    spark: SparkSession, folder: str, period: DateRange = DEFAULT_PERIOD
) -> DataFrame:
    """Preview how many rows would be deleted and inserted by applying or recalculating the period."""
    workspace = Workspace(spark, folder)
    entries, existing = (
        workspace.read(table, period.months()) for table in (ENTRIES, LEDGER)
    )
    return allocation.allocation_run_counts(entries, workspace.rules, existing, period)


ALLOCATION_RUN_COUNTS_SQL = f"""
    SELECT 'apply' AS mode, 0::BIGINT AS deleted_count, count(*) AS inserted_count, false AS refused
    FROM {MISSING_SHARES} WHERE {IN_PERIOD}
    UNION ALL
    SELECT 'recalculate',
           (SELECT count(*) FROM {ALLOCATIONS_WITH_ENTRIES} WHERE {IN_PERIOD} AND NOT {_HAS_CONFLICTS}),
           (SELECT count(*) FROM {MATCHES} WHERE {IN_PERIOD} AND NOT {_HAS_CONFLICTS}),
           {_HAS_CONFLICTS}"""


def apply_allocations(
    spark: SparkSession, folder: str, period: DateRange = DEFAULT_PERIOD
) -> DataFrame:
    """Return the full ledger after inserting the period's missing shares."""
    store = Workspace(spark, folder).trial_store()
    inserted_count = ledger.apply_allocations(store, period)
    log.info("applied %s: %d rows inserted", period, inserted_count)
    return store.snapshot().ledger.select(*LEDGER_VALUE_COLUMNS)


APPLY_ALLOCATIONS_SQL = f"""
    SELECT {LEDGER_VALUES} FROM allocations
    UNION ALL SELECT {LEDGER_VALUES} FROM {MISSING_SHARES} WHERE {IN_PERIOD}"""


def projected_cohort_monthly(
    spark: SparkSession, folder: str, period: DateRange = DEFAULT_PERIOD
) -> DataFrame:
    """Return monthly totals per cohort as if the period's allocations had been applied. Nothing is written."""
    workspace = Workspace(spark, folder)
    entries, existing = (
        workspace.read(table, period.months()) for table in (ENTRIES, LEDGER)
    )
    new_shares = allocation.find_missing_shares(
        allocation.due_shares(entries, workspace.rules, period), existing
    )
    return reports.cohort_monthly(
        workspace.monthly_ledger().unionByName(new_shares, allowMissingColumns=True),
        workspace.cohorts,
    )


PROJECTED_COHORT_MONTHLY_SQL = f"""
    SELECT cohort_code, program_name, {MONTH} AS month, {sql_total("allocated_amount")} AS allocated_total
    FROM ({APPLY_ALLOCATIONS_SQL}) JOIN cost_entries ON id = cost_entry_id JOIN {COHORT_DETAILS} USING (cohort_id)
    GROUP BY ALL ORDER BY month DESC, cohort_code"""


def clear_allocations(
    spark: SparkSession, folder: str, period: DateRange = DEFAULT_PERIOD
) -> DataFrame:
    """Return the ledger excluding all rows for the period's entries."""
    workspace = Workspace(spark, folder)
    return allocation.clear_allocations(workspace.entries, workspace.ledger, period)


CLEAR_ALLOCATIONS_SQL = f"SELECT id, {LEDGER_VALUES}, created_at FROM {ALLOCATIONS_WITH_ENTRIES} WHERE NOT {IN_PERIOD}"


def recalculate_allocations(
    spark: SparkSession, folder: str, period: DateRange = DEFAULT_PERIOD
) -> DataFrame:
    """Return the full ledger after recalculating the period. A rule conflict is logged and leaves it unchanged."""
    store = Workspace(spark, folder).trial_store()
    try:
        counts = ledger.recalculate_allocations(store, period)
        log.info("recalculated %s: %d rows deleted, %d inserted", period, *counts)
    except RuleConflictError as exc:
        log.error("%s", exc)
    return store.snapshot().ledger.select(*LEDGER_VALUE_COLUMNS)


RECALCULATE_ALLOCATIONS_SQL = f"""
    SELECT {LEDGER_VALUES} FROM {ALLOCATIONS_WITH_ENTRIES} WHERE NOT {IN_PERIOD} OR {_HAS_CONFLICTS}
    UNION ALL SELECT {LEDGER_VALUES} FROM {MATCHES} WHERE {IN_PERIOD} AND NOT {_HAS_CONFLICTS}"""


def backfill_allocations(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all history, pausing after the first month and then resuming. Return a summary per month."""
    store = Workspace(spark, folder).trial_store()
    before = store.snapshot()
    ledger.backfill_allocations(store, run="trial", max_steps=1)
    ledger.backfill_allocations(store, run="trial")
    inserted_count = (col("rows_after") - col("rows_before")).alias("inserted_count")
    return ledger.compare_months(before, store.snapshot()).select(
        "month", "entry_count", "rows_before", inserted_count, "allocated_total"
    )


BACKFILL_ALLOCATIONS_SQL = f"""
    SELECT month, count(*) FILTER (kind = 'entry') AS entry_count, count(*) FILTER (kind = 'stored') AS rows_before,
           count(*) FILTER (kind = 'added') AS inserted_count, {sql_total("amount")} AS allocated_total
    FROM (SELECT {MONTH} AS month, 'entry' AS kind, 0 AS amount FROM cost_entries
          UNION ALL SELECT month, 'stored', allocated_amount FROM {ALLOCATIONS_WITH_ENTRIES}
          UNION ALL SELECT month, 'added', allocated_amount FROM {MISSING_SHARES})
    GROUP BY month"""


def recalculate_month_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Recalculate all history with the current rules and report each month as ``replaced`` or ``refused``."""
    return ledger.recalculate_month_by_month(Workspace(spark, folder).trial_store())


RECALCULATE_MONTH_BY_MONTH_SQL = f"""
    SELECT month, count(*) FILTER (kind = 'conflict') AS conflict_count,
           if(conflict_count > 0, 'refused', 'replaced') AS outcome,
           if(conflict_count > 0, 0, count(*) FILTER (kind = 'stored')) AS deleted_count,
           if(conflict_count > 0, 0, count(*) FILTER (kind = 'match')) AS inserted_count,
           if(conflict_count > 0, {sql_total("amount", "kind = 'stored'")}, {sql_total("amount", "kind = 'match'")})
               AS allocated_total
    FROM (SELECT {MONTH} AS month, 'entry' AS kind, 0 AS amount FROM cost_entries
          UNION ALL SELECT month, 'conflict', 0 FROM {CONFLICTS}
          UNION ALL SELECT month, 'stored', allocated_amount FROM {ALLOCATIONS_WITH_ENTRIES}
          UNION ALL SELECT month, 'match', allocated_amount FROM {MATCHES})
    GROUP BY month"""


def post_manual_allocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full ledger after upserting manual allocations, with an ``outcome`` for each row."""
    workspace = Workspace(spark, folder)
    store = workspace.trial_store()
    last_id = store.snapshot().last_id(LEDGER)
    posted = ledger.post_manual_allocations(
        store, workspace.read(ALLOCATION_FEED)
    ).select(*LEDGER.key, "line_id")
    outcome = (
        when(col("id") > last_id, "inserted")
        .when(col("line_id").isNotNull(), "updated")
        .otherwise("kept")
    )
    rows = store.snapshot().ledger.join(posted, list(LEDGER.key), "left")
    return rows.select(*LEDGER_VALUE_COLUMNS, outcome.alias("outcome"))


POST_MANUAL_ALLOCATIONS_SQL = """
    WITH posted AS (
        SELECT * FROM incoming_allocations
        WHERE allocated_amount >= 0 AND method IS NOT NULL
          AND cost_entry_id IN (SELECT id FROM cost_entries) AND cohort_id IN (SELECT id FROM program_cohorts)
        QUALIFY row_number() OVER (PARTITION BY cost_entry_id, cohort_id ORDER BY line_id DESC) = 1)
    SELECT cost_entry_id, cohort_id, coalesce(p.allocated_amount, a.allocated_amount) AS allocated_amount,
           coalesce(p.method, a.method) AS method,
           CASE WHEN a.id IS NULL THEN 'inserted' WHEN p.line_id IS NULL THEN 'kept' ELSE 'updated' END AS outcome
    FROM allocations a FULL JOIN posted p USING (cost_entry_id, cohort_id)"""


def write_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ledger partitioned by month incurred and read it back."""
    workspace = Workspace(spark, folder)
    store = workspace.trial_store()
    ledger.write_ledger(store, workspace.ledger, "replace")
    return store.snapshot().read(MONTHLY_LEDGER)


WRITE_LEDGER_SQL = (
    f"SELECT id, {LEDGER_VALUES}, created_at, month FROM {ALLOCATIONS_WITH_ENTRIES}"
)


def row_count_audit(
    spark: SparkSession, folder: str, period: DateRange = DEFAULT_PERIOD
) -> DataFrame:
    """Apply and then recalculate the period in a scratch store, and return table and report row counts."""
    return runs.row_count_audit(Workspace(spark, folder).trial_store(), period)


ROW_COUNT_AUDIT_SQL = f"""
    WITH applied AS (FROM ({APPLY_ALLOCATIONS_SQL}) JOIN cost_entries ON id = cost_entry_id),
    deleted AS (FROM applied WHERE {IN_PERIOD} AND NOT {_HAS_CONFLICTS}),
    inserted AS (FROM {MATCHES} WHERE {IN_PERIOD} AND NOT {_HAS_CONFLICTS}),
    final AS (
        SELECT cost_entry_id, cohort_id FROM applied ANTI JOIN deleted USING (cost_entry_id)
        UNION ALL SELECT cost_entry_id, cohort_id FROM inserted)
    SELECT 'cost_centers' AS measure, count(*) AS row_count FROM cost_centers
    UNION ALL SELECT 'cohorts', count(*) FROM program_cohorts
    UNION ALL SELECT 'inserted_allocations', count(*) - (SELECT count(*) FROM allocations) FROM applied
    UNION ALL SELECT 'allocations', count(*) FROM applied
    UNION ALL SELECT 'deleted_count', count(*) FROM deleted
    UNION ALL SELECT 'inserted_count', count(*) FROM inserted
    UNION ALL SELECT unnest(['allocation_gap_rows', 'entry_status_rows']), count(*) FROM cost_entries
    UNION ALL SELECT unnest(['center_balance_rows', 'variance_rows']), count(DISTINCT (center_id, {MONTH}))
              FROM cost_entries
    UNION ALL SELECT 'rule_coverage_rows', count(DISTINCT (center_id, effective_start, effective_end))
              FROM allocation_rules
    UNION ALL SELECT 'cohort_category_rows', count(DISTINCT (cohort_id, category, {MONTH}))
              FROM final JOIN cost_entries ON id = cost_entry_id"""


def insert_allocations_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Insert each entry's manual allocations atomically and return its violation counts and resulting totals."""
    workspace = Workspace(spark, folder)
    store = workspace.trial_store()
    outcomes = ledger.insert_allocations_strict(store, workspace.read(ALLOCATION_FEED))
    return outcomes.join(
        entry_totals(store.snapshot().ledger), "cost_entry_id", "left"
    ).select(
        *outcomes.columns,
        coalesce("allocation_count", lit(0)).alias("rows_after"),
        coalesce_to_zero("allocated_total").alias("total_after"),
    )


INSERT_ALLOCATIONS_STRICT_SQL = f"""
    WITH pairs AS (SELECT {LEDGER_VALUES} FROM allocations UNION ALL SELECT {LEDGER_VALUES} FROM incoming_allocations),
    counted AS (
        SELECT cost_entry_id, count(*) AS received,
               count(*) FILTER (cost_entry_id IS NULL OR cohort_id IS NULL OR allocated_amount IS NULL
                                OR method IS NULL)
                   AS null_rows,
               count(*) FILTER (allocated_amount < 0) AS negative_rows,
               count(*) FILTER (cost_entry_id IS NOT NULL AND cost_entry_id NOT IN (SELECT id FROM cost_entries)
                                OR cohort_id IS NOT NULL AND cohort_id NOT IN (SELECT id FROM program_cohorts))
                   AS orphan_rows,
               count(*) FILTER (uses > 1) AS repeated_rows
        FROM incoming_allocations
        LEFT JOIN (SELECT cost_entry_id, cohort_id, count(*) AS uses FROM pairs GROUP BY ALL)
            USING (cost_entry_id, cohort_id)
        GROUP BY cost_entry_id),
    writes AS (
        SELECT *, if(null_rows + negative_rows + orphan_rows + repeated_rows > 0, 'refused', 'inserted') AS outcome
        FROM counted),
    ledger AS (
        SELECT cost_entry_id, allocated_amount FROM allocations
        UNION ALL SELECT cost_entry_id, allocated_amount FROM incoming_allocations JOIN writes USING (cost_entry_id)
        WHERE outcome = 'inserted')
    SELECT writes.*, count(allocated_amount) AS rows_after, {sql_total("allocated_amount")} AS total_after
    FROM writes LEFT JOIN ledger USING (cost_entry_id) GROUP BY ALL"""


def restore_allocations(
    spark: SparkSession, folder: str, period: DateRange = RESTORED_PERIOD
) -> DataFrame:
    """Return the full ledger after restoring the period's rows from the backup."""
    workspace = Workspace(spark, folder)
    store = workspace.trial_store()
    ledger.restore_allocations(store, workspace.read(LEDGER_BACKUP), period)
    period_entries = allocation.filter_entries_by_period(
        workspace.read(ENTRIES, period.months()), period
    )
    rows = with_entry(store.snapshot().ledger, period_entries, how="left")
    return rows.select(*LEDGER.columns, col("month").isNotNull().alias("is_restored"))


RESTORE_ALLOCATIONS_SQL = f"""
    WITH restored AS (
        SELECT id FROM cost_entries
        WHERE incurred_on BETWEEN DATE '{RESTORED_PERIOD.start}' AND DATE '{RESTORED_PERIOD.end}'),
    kept AS (SELECT * FROM allocations WHERE cost_entry_id NOT IN (FROM restored))
    SELECT *, false AS is_restored FROM kept
    UNION ALL SELECT *, true FROM allocations_backup
    WHERE cost_entry_id IN (FROM restored) AND cohort_id IN (SELECT id FROM program_cohorts)
      AND id NOT IN (SELECT id FROM kept)"""
