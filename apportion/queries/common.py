"""Shared SQL fragments and the default period for date-range jobs."""

from __future__ import annotations

from datetime import date

from apportion.functions.dates import DateRange

DEFAULT_PERIOD = DateRange(date(2025, 8, 1), date(2025, 10, 31))

IN_PERIOD = (
    f"incurred_on BETWEEN DATE '{DEFAULT_PERIOD.start}' AND DATE '{DEFAULT_PERIOD.end}'"
)
MONTH = "date_trunc('month', incurred_on)::DATE"
LEDGER_VALUES = "cost_entry_id, cohort_id, allocated_amount, method"
LEDGER_VALUE_COLUMNS = LEDGER_VALUES.split(", ")
ENTRY_STATUS = """
    CASE WHEN allocated_total = 0 THEN 'unallocated' WHEN allocated_total < amount_usd THEN 'under'
         WHEN allocated_total > amount_usd THEN 'over' ELSE 'balanced' END"""


def sql_total(amount: str, where: str = "true") -> str:
    return f"coalesce(sum({amount}) FILTER ({where}), 0)::DECIMAL(22, 2)"


def sql_date(expr: str) -> str:
    is_iso_date = f"regexp_full_match({expr}, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} *') AND trim({expr}, ' ') >= '0001'"
    return f"CASE WHEN {is_iso_date} THEN try_cast(trim({expr}, ' ') AS DATE) END"


def sql_is_number(expr: str) -> str:
    return f"regexp_full_match({expr}, ' *[+-]?[0-9]+([.][0-9]+)? *')"


def sql_number(expr: str, precision: int) -> str:
    """Build SQL that parses a string as ``DECIMAL(precision, 2)``.

    The third decimal place determines rounding, so later digits and leading zeros are stripped before the cast.
    """
    truncated = rf"regexp_replace(trim({expr}, ' '), '^([+-]?)0*([0-9]+([.][0-9]{{1,3}})?)[0-9]*$', '\1\2')"
    rounded = f"round(try_cast({truncated} AS DECIMAL(30, 3)), 2)"
    return f"CASE WHEN {sql_is_number(expr)} THEN try_cast({rounded} AS DECIMAL({precision}, 2)) END"


def sql_normalize_name(name: str) -> str:
    return f"regexp_replace(trim(lower(nfc_normalize({name})), ' '), ' +', ' ', 'g')"


def sql_matches(entries: str = "cost_entries", rules: str = "allocation_rules") -> str:
    """Build a subquery that joins each entry to all rules effective on its date and computes allocated amounts."""
    return f"""(
        SELECT e.id AS cost_entry_id, r.id AS rule_id, r.cohort_id, e.center_id, incurred_on, {MONTH} AS month,
               amount_usd, r.percent, round(amount_usd * r.percent * 0.01, 2)::DECIMAL(12, 2) AS allocated_amount,
               'rule' AS method
        FROM {entries} e JOIN {rules} r USING (center_id)
        WHERE incurred_on BETWEEN effective_start AND coalesce(effective_end, 'infinity'))"""


def sql_shares(entries: str = "cost_entries", rules: str = "allocation_rules") -> str:
    """Build a subquery that deduplicates rule matches by entry and cohort, keeping the lowest rule id."""
    return f"""(
        SELECT * FROM {sql_matches(entries, rules)}
        QUALIFY rule_id = min(rule_id) OVER (PARTITION BY cost_entry_id, cohort_id))"""


MATCHES = sql_matches()
SHARES = sql_shares()

CONFLICTS = f"""(
    SELECT cost_entry_id, cohort_id, incurred_on, month, count(*) AS rule_count
    FROM {MATCHES} GROUP BY ALL HAVING count(*) > 1)"""

MISSING_SHARES = (
    f"(SELECT * FROM {SHARES} ANTI JOIN allocations USING (cost_entry_id, cohort_id))"
)

# Ledger rows joined to their cost entries.
ALLOCATIONS_WITH_ENTRIES = f"""(
    SELECT a.*, center_id, incurred_on, {MONTH} AS month, vendor, category, amount_usd, e.created_at AS loaded_at
    FROM allocations a JOIN cost_entries e ON e.id = a.cost_entry_id)"""

# Entries with their allocation count and allocated total.
BALANCES = f"""(
    SELECT e.*, e.id AS cost_entry_id, {MONTH} AS month,
           (SELECT count(*) FROM allocations a WHERE a.cost_entry_id = e.id) AS allocation_count,
           (SELECT {sql_total("allocated_amount")} FROM allocations a WHERE a.cost_entry_id = e.id) AS allocated_total
    FROM cost_entries e)"""

CENTER_NAMES = "(SELECT id AS center_id, name AS cost_center FROM cost_centers)"
COHORT_DETAILS = (
    "(SELECT id AS cohort_id, * EXCLUDE (id, created_at) FROM program_cohorts)"
)

# Feed lines with typed values and a flag for whether they satisfy the target table's constraints.
CENTER_LINES = (
    "(SELECT *, name IS NOT NULL AND owner IS NOT NULL AS valid FROM incoming_centers)"
)
COHORT_LINES = f"""(
    SELECT *, {sql_date("start_date")} AS first_day, {sql_date("end_date")} AS last_day,
           cohort_code IS NOT NULL AND program_name IS NOT NULL AND region IS NOT NULL
           AND first_day IS NOT NULL AND (end_date IS NULL OR last_day IS NOT NULL) AS valid
    FROM incoming_cohorts)"""
ENTRY_LINES = f"""(
    SELECT *, {sql_date("incurred_on")} AS spent_on, {sql_number("amount_usd", 12)} AS amount,
           (SELECT id FROM cost_centers WHERE name = center_name) AS center_id,
           vendor IS NOT NULL AND category IS NOT NULL AND spent_on IS NOT NULL AND (amount >= 0) IS TRUE AS valid
    FROM incoming_entries)"""
RULE_LINES = f"""(
    SELECT *, {sql_date("effective_start")} AS first_day, {sql_date("effective_end")} AS last_day,
           {sql_number("l.percent", 5)} AS rate,
           (SELECT id FROM cost_centers WHERE name = center_name) AS center_id,
           (SELECT id FROM program_cohorts c WHERE c.cohort_code = l.cohort_code) AS cohort_id,
           first_day IS NOT NULL AND (effective_end IS NULL OR last_day IS NOT NULL)
           AND (rate > 0 AND rate <= 100) IS TRUE AS valid
    FROM incoming_rules l)"""

# Rule feed lines that a load would insert, mapped to the rules table's columns.
NEW_RULES = f"""(
    SELECT * FROM (
        SELECT line_id, center_id, cohort_id, first_day AS effective_start, last_day AS effective_end,
               rate AS percent, rationale
        FROM {RULE_LINES} WHERE valid AND center_id IS NOT NULL AND cohort_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY center_id, cohort_id, first_day ORDER BY line_id) = 1
    ) ANTI JOIN allocation_rules USING (center_id, cohort_id, effective_start))"""
