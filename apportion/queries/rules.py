"""Queries for analyzing allocation rules and applying edits to rules and expenses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from apportion.model import ENTRY_EDITS, RULE_EDITS, RULE_FEED, RULES
from apportion.operators import edits, pools, reconciliation, rules
from apportion.operators.loading import get_new_rows, validate_feed
from apportion.plans import edits as edit_jobs
from apportion.queries.common import (
    ALLOCATIONS_WITH_ENTRIES,
    COHORT_DETAILS,
    LEDGER_VALUE_COLUMNS,
    LEDGER_VALUES,
    MATCHES,
    NEW_RULES,
    SHARES,
    sql_matches,
    sql_shares,
    sql_total,
)
from apportion.scratch import materialize
from apportion.sources.workspace import Workspace

_IS_EFFECTIVE = "day BETWEEN effective_start AND coalesce(effective_end, 'infinity')"

# Rules with a valid effective period, and their boundary dates: each start date and the day after each end date.
_RULE_BOUNDARY_CTES = """
    live AS (FROM allocation_rules WHERE effective_start <= coalesce(effective_end, 'infinity')),
    points AS (
        SELECT center_id, cohort_id, effective_start AS day FROM live
        UNION SELECT center_id, cohort_id, effective_end + 1 FROM live WHERE effective_end IS NOT NULL)"""

_VALID_RULE_EDITS = """(
    SELECT DISTINCT * FROM rule_edits e
    WHERE rule_id IN (SELECT id FROM allocation_rules)
      AND (edit_kind = 'delete' OR edit_kind = 'update' AND e.percent > 0 AND e.percent <= 100))"""


def rule_coverage_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of each center's costs covered by its rules over time, as date ranges."""
    return rules.rule_coverage_timeline(Workspace(spark, folder).rules)


RULE_COVERAGE_TIMELINE_SQL = f"""
    WITH {_RULE_BOUNDARY_CTES},
    levels AS (
        SELECT p.center_id, day, coalesce(sum(r.percent), 0)::DECIMAL(15, 2) AS total_percent, count(r.id) AS rule_count
        FROM (SELECT DISTINCT center_id, day FROM points) p
        LEFT JOIN live r ON r.center_id = p.center_id AND {_IS_EFFECTIVE} GROUP BY ALL),
    changes AS (
        FROM levels QUALIFY [total_percent, rule_count]
            IS DISTINCT FROM lag([total_percent, rule_count]) OVER (PARTITION BY center_id ORDER BY day))
    SELECT center_id, day AS valid_from, lead(day) OVER (PARTITION BY center_id ORDER BY day) - 1 AS valid_to,
           total_percent, rule_count,
           if(rule_count = 0, 'uncovered', ['under', 'balanced', 'over'][sign(total_percent - 100) + 2]) AS status
    FROM changes"""


def rule_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of rules for the same center and cohort whose effective periods overlap."""
    return rules.rule_overlaps(Workspace(spark, folder).rules)


RULE_OVERLAPS_SQL = """
    SELECT a.id AS rule_id, b.id AS other_rule_id, center_id, cohort_id,
           greatest(a.effective_start, b.effective_start) AS overlap_start,
           least(a.effective_end, b.effective_end) AS overlap_end
    FROM allocation_rules a JOIN allocation_rules b USING (center_id, cohort_id)
    WHERE a.id < b.id AND overlap_start <= coalesce(overlap_end, 'infinity')"""


def rules_outside_cohort_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return rules that extend beyond their cohort's date range, with a suggested trimmed period."""
    tables = Workspace(spark, folder)
    return rules.rules_outside_cohort_dates(tables.rules, tables.cohorts)


RULES_OUTSIDE_COHORT_DATES_SQL = f"""
    SELECT id AS rule_id, cohort_code, effective_start < start_date AS starts_early, rule_end > cohort_end AS ends_late,
           if(first_day <= least(rule_end, cohort_end), first_day, NULL) AS trimmed_start,
           if(trimmed_start IS NULL, NULL, nullif(least(rule_end, cohort_end), 'infinity')) AS trimmed_end
    FROM (SELECT *, coalesce(effective_end, 'infinity') AS rule_end, coalesce(end_date, 'infinity') AS cohort_end,
                 greatest(effective_start, start_date) AS first_day
          FROM allocation_rules JOIN {COHORT_DETAILS} USING (cohort_id))
    WHERE effective_start <= rule_end AND (starts_early OR ends_late)"""


def flatten_rule_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the rules into non-overlapping periods that allocate the same amounts."""
    return rules.flatten_rule_overlaps(Workspace(spark, folder).rules)


FLATTEN_RULE_OVERLAPS_SQL = f"""
    WITH {_RULE_BOUNDARY_CTES},
    winners AS (
        SELECT p.*, min(r.id) AS rule_id FROM points p
        LEFT JOIN live r ON r.center_id = p.center_id AND r.cohort_id = p.cohort_id AND {_IS_EFFECTIVE} GROUP BY ALL),
    changes AS (
        FROM winners
        QUALIFY rule_id IS DISTINCT FROM lag(rule_id) OVER (PARTITION BY center_id, cohort_id ORDER BY day)),
    runs AS (SELECT *, lead(day) OVER (PARTITION BY center_id, cohort_id ORDER BY day) - 1 AS last_day FROM changes)
    SELECT rule_id, day AS effective_start, last_day AS effective_end, r.center_id, r.cohort_id, r.percent
    FROM runs JOIN live r ON r.id = rule_id"""


def rule_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spend each rule allocates, flagging rules that never match or are always overridden."""
    tables = Workspace(spark, folder)
    return reconciliation.rule_usage(tables.rules, tables.entries)


RULE_USAGE_SQL = f"""
    SELECT r.id AS rule_id, count(cost_entry_id) AS matched_count, max(incurred_on) AS last_matched_on,
           count(*) FILTER (wins) AS applied_count, {sql_total("allocated_amount", "wins")} AS share_total,
           CASE WHEN bool_or(effective_end < effective_start) THEN 'reversed' WHEN matched_count = 0 THEN 'unused'
                WHEN applied_count = 0 THEN 'overruled' ELSE 'active' END AS status
    FROM allocation_rules r LEFT JOIN (
        SELECT *, rule_id = min(rule_id) OVER (PARTITION BY cost_entry_id, cohort_id) AS wins FROM {MATCHES}
    ) m ON m.rule_id = r.id
    GROUP BY r.id"""


def proposed_rules_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Preview how loading the pending rules would change each cohort's monthly cost."""
    tables = Workspace(spark, folder)
    proposed_rules = materialize(
        get_new_rows(
            validate_feed(tables.read(RULE_FEED), RULE_FEED, tables),
            RULE_FEED,
            tables.rules,
        )
    )
    return reconciliation.proposed_rules_impact(
        tables.entries, tables.rules, proposed_rules, tables.cohorts
    )


PROPOSED_RULES_IMPACT_SQL = f"""
    WITH proposed AS (
        SELECT * REPLACE ([0, id] AS id) FROM allocation_rules
        UNION ALL BY NAME SELECT *, [1, line_id] AS id FROM {NEW_RULES})
    SELECT cohort_code, month, {sql_total("allocated_amount", "NOT is_proposed")} AS current_total,
           {sql_total("allocated_amount", "is_proposed")} AS proposed_total,
           (proposed_total - current_total)::DECIMAL(22, 2) AS difference
    FROM (SELECT cohort_id, month, allocated_amount, false AS is_proposed FROM {SHARES}
          UNION ALL SELECT cohort_id, month, allocated_amount, true FROM {sql_shares(rules="proposed")})
    JOIN {COHORT_DETAILS} USING (cohort_id) GROUP BY cohort_code, month HAVING difference <> 0"""


def allocation_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Group centers into pools: the connected components of centers linked by shared cohorts."""
    tables = Workspace(spark, folder)
    return pools.allocation_pools(tables.centers, tables.rules)


ALLOCATION_POOLS_SQL = """
    WITH RECURSIVE ties AS (SELECT DISTINCT center_id, cohort_id FROM allocation_rules),
    pools (center_id, pool_id) USING KEY (center_id) AS (
        SELECT id, id FROM cost_centers
        UNION ALL
        SELECT t.center_id, min(offered)
        FROM (SELECT cohort_id, min(pool_id) AS offered FROM pools JOIN ties USING (center_id) GROUP BY ALL)
        JOIN ties t USING (cohort_id) JOIN recurring.pools known ON known.center_id = t.center_id
        WHERE offered < known.pool_id GROUP BY t.center_id)
    SELECT center_id, pool_id, center_count, cohort_count
    FROM pools JOIN (
        SELECT pool_id, count(DISTINCT center_id) AS center_count, count(DISTINCT cohort_id) AS cohort_count
        FROM pools LEFT JOIN ties USING (center_id) GROUP BY pool_id
    ) USING (pool_id)"""


def merge_rule_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest edit for each rule from the edit log and read back the resulting rules."""
    tables = Workspace(spark, folder)
    store = tables.trial_store()
    edit_jobs.merge_rule_edits(store, tables.read(RULE_EDITS))
    latest_edits = edit_jobs.get_latest_edits(store.snapshot(), RULES).select(
        "id", "is_deleted"
    )
    is_edited = col("is_deleted").isNotNull().alias("is_edited")
    merged = store.snapshot().rules.join(latest_edits, "id", "left")
    return merged.select(
        "id",
        "center_id",
        "cohort_id",
        "percent",
        "effective_start",
        "effective_end",
        is_edited,
    )


MERGE_RULE_EDITS_SQL = f"""
    SELECT id, center_id, cohort_id, if(edit_id IS NULL, r.percent, e.percent) AS percent, effective_start,
           if(edit_id IS NULL, r.effective_end, e.effective_end) AS effective_end, edit_id IS NOT NULL AS is_edited
    FROM allocation_rules r LEFT JOIN (
        FROM {_VALID_RULE_EDITS}
        QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY edited_at DESC, edit_id DESC) = 1
    ) e ON rule_id = id
    WHERE edit_kind IS DISTINCT FROM 'delete'"""


def rule_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return an audit trail of each rule's versions and their validity periods (SCD Type 2)."""
    tables = Workspace(spark, folder)
    return edits.rule_history(tables.rules, tables.read(RULE_EDITS))


RULE_HISTORY_SQL = f"""
    SELECT *, lead(valid_from) OVER (PARTITION BY rule_id ORDER BY version_no) AS valid_to FROM (
        SELECT id AS rule_id, 0 AS version_no, r.percent, effective_end, false AS is_deleted, NULL AS valid_from
        FROM allocation_rules r
        UNION ALL
        SELECT rule_id, row_number() OVER (PARTITION BY rule_id ORDER BY edited_at, edit_id),
               if(edit_kind = 'update', e.percent, NULL), if(edit_kind = 'update', effective_end, NULL),
               edit_kind = 'delete', edited_at
        FROM {_VALID_RULE_EDITS} e)"""


def reallocate_after_rule_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Apply rule edits, reallocate only the affected entries, and return the full ledger."""
    tables = Workspace(spark, folder)
    store = tables.trial_store()
    edit_jobs.reallocate_after_rule_edits(store, tables.read(RULE_EDITS))
    return store.snapshot().ledger.select(*LEDGER_VALUE_COLUMNS)


REALLOCATE_AFTER_RULE_EDITS_SQL = f"""
    WITH merged AS ({MERGE_RULE_EDITS_SQL}),
    touched AS (
        FROM (FROM allocation_rules UNION ALL BY NAME FROM merged)
        WHERE id IN (SELECT rule_id FROM {_VALID_RULE_EDITS})),
    affected AS {sql_matches(rules="touched")}
    SELECT {LEDGER_VALUES} FROM allocations ANTI JOIN affected USING (cost_entry_id)
    UNION ALL SELECT {LEDGER_VALUES} FROM {sql_shares(rules="merged")} SEMI JOIN affected USING (cost_entry_id)"""


def reallocate_after_entry_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Apply expense updates and deletes, recompute their allocations, and return the full ledger."""
    tables = Workspace(spark, folder)
    store = tables.trial_store()
    edit_jobs.reallocate_after_entry_edits(store, tables.read(ENTRY_EDITS))
    return store.snapshot().monthly_ledger().select(*LEDGER_VALUE_COLUMNS, "month")


REALLOCATE_AFTER_ENTRY_EDITS_SQL = f"""
    WITH decided AS (
        FROM entry_edits
        WHERE cost_entry_id IN (SELECT id FROM cost_entries)
          AND (edit_kind = 'delete' OR edit_kind = 'update' AND incurred_on IS NOT NULL AND amount_usd >= 0
                                       AND center_id IN (SELECT id FROM cost_centers))
        QUALIFY row_number() OVER (PARTITION BY cost_entry_id ORDER BY edited_at DESC, edit_id DESC) = 1),
    updated AS (SELECT cost_entry_id AS id, center_id, incurred_on, amount_usd FROM decided WHERE edit_kind = 'update')
    SELECT {LEDGER_VALUES}, month FROM {ALLOCATIONS_WITH_ENTRIES} ANTI JOIN decided USING (cost_entry_id)
    UNION ALL SELECT {LEDGER_VALUES}, month FROM {sql_shares(entries="updated")}"""
