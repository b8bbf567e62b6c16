"""Data-quality checks on the feeds and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apportion.model import ENTRY_FEED
from apportion.operators import audit, checks, duplicates
from apportion.operators.loading import validate_feed, get_valid_rows
from apportion.queries.common import (
    BALANCES,
    ENTRY_LINES,
    RULE_LINES,
    sql_date,
    sql_is_number,
    sql_number,
    sql_normalize_name,
)
from apportion.sources.workspace import Workspace


def _sql_violations(feed: str, constraint: str, source: str) -> str:
    return f"SELECT DISTINCT '{feed}' AS table_name, '{constraint}' AS constraint_name, line_id AS row_key {source}"


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find feed lines with a null in a required column."""
    return checks.check_not_null(Workspace(spark, folder))


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    _sql_violations(feed, column, f'FROM {feed} WHERE "{column}" IS NULL')
    for feed, columns in {
        "incoming_centers": "name owner",
        "incoming_cohorts": "cohort_code program_name region start_date",
        "incoming_entries": "center_name incurred_on vendor category amount_usd",
        "incoming_rules": "center_name cohort_code percent effective_start",
        "incoming_allocations": "cost_entry_id cohort_id allocated_amount method",
    }.items()
    for column in columns.split()
)


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Find feed lines with a negative amount or a percentage outside (0, 100]."""
    return checks.check_ranges(Workspace(spark, folder))


CHECK_RANGES_SQL = " UNION ALL ".join(
    _sql_violations(
        feed,
        column,
        f", {value}::DECIMAL(12, 2) AS bad_value FROM {source} WHERE {out_of_range}",
    )
    for feed, column, source, value, out_of_range in (
        ("incoming_entries", "amount_usd", ENTRY_LINES, "amount", "amount < 0"),
        ("incoming_rules", "percent", RULE_LINES, "rate", "rate <= 0 OR rate > 100"),
        (
            "incoming_allocations",
            "allocated_amount",
            "incoming_allocations",
            "allocated_amount",
            "bad_value < 0",
        ),
    )
)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find feed lines with a duplicate line id, a duplicate key, or a key already in the target table."""
    return checks.check_unique(Workspace(spark, folder))


_KEYED_FEEDS = (
    ("incoming_centers", "name", "SELECT name FROM cost_centers"),
    ("incoming_cohorts", "cohort_code", "SELECT cohort_code FROM program_cohorts"),
    (
        "incoming_rules",
        f"length(center_name) || ':' || center_name || cohort_code || {sql_date('effective_start')}",
        """SELECT length(name) || ':' || name || cohort_code || effective_start FROM allocation_rules
           JOIN cost_centers c ON c.id = center_id JOIN program_cohorts p ON p.id = cohort_id""",
    ),
    (
        "incoming_allocations",
        "cost_entry_id || ':' || cohort_id",
        "SELECT cost_entry_id || ':' || cohort_id FROM allocations",
    ),
)
CHECK_UNIQUE_SQL = " UNION ALL ".join(
    [
        _sql_violations(
            f"incoming_{feed}",
            "redelivered",
            f"FROM incoming_{feed} GROUP BY line_id HAVING count(*) > 1",
        )
        for feed in ("centers", "cohorts", "entries", "rules", "allocations")
    ]
    + [
        _sql_violations(
            feed,
            constraint,
            f"FROM (SELECT line_id, {key} AS key FROM {feed}) WHERE key IS NOT NULL {clause}",
        )
        for feed, key, stored_keys in _KEYED_FEEDS
        for constraint, clause in (
            ("key_repeated", "QUALIFY line_id > min(line_id) OVER (PARTITION BY key)"),
            ("key_stored", f"AND key IN ({stored_keys})"),
        )
    ]
)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find feed lines that reference a center, cohort or entry missing from the stored tables."""
    return checks.check_foreign_keys(Workspace(spark, folder))


CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    _sql_violations(
        feed,
        column,
        f"FROM {feed} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {parent_keys})",
    )
    for feed, column, parent_keys in (
        ("incoming_entries", "center_name", "name FROM cost_centers"),
        ("incoming_rules", "center_name", "name FROM cost_centers"),
        ("incoming_rules", "cohort_code", "cohort_code FROM program_cohorts"),
        ("incoming_allocations", "cost_entry_id", "id FROM cost_entries"),
        ("incoming_allocations", "cohort_id", "id FROM program_cohorts"),
    )
)


def unresolved_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find unmatched center names and cohort codes that block feed lines from loading, and suggest matches."""
    return checks.unresolved_names(Workspace(spark, folder))


UNRESOLVED_NAMES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS table_name, '{column}' AS column_name, l.{column} AS as_written,
           count(DISTINCT line_id) AS line_count, count(DISTINCT p.id) AS candidate_count,
           if(candidate_count = 1, min(p.{parent_key}), NULL) AS suggestion
    FROM {feed} l LEFT JOIN {parent_table} p ON {sql_normalize_name(f"l.{column}")} = {sql_normalize_name(f"p.{parent_key}")}
    WHERE l.{column} IS NOT NULL AND l.{column} NOT IN (SELECT {parent_key} FROM {parent_table}) GROUP BY l.{column}"""
    for feed, column, parent_table, parent_key in (
        ("incoming_entries", "center_name", "cost_centers", "name"),
        ("incoming_rules", "center_name", "cost_centers", "name"),
        ("incoming_rules", "cohort_code", "program_cohorts", "cohort_code"),
    )
)


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    """Cast feed dates and numbers to their declared types, with an error code for each failed cast."""
    return checks.conform_types(Workspace(spark, folder))


CONFORM_TYPES_SQL = " UNION ALL ".join(
    f"""
    SELECT DISTINCT '{feed}' AS table_name, line_id, '{column}' AS column_name,
           ({"NULL" if precision else sql_date("sent")})::DATE AS date_value,
           ({sql_number("sent", precision) if precision else "NULL"})::DECIMAL(12, 2) AS number_value,
           CASE WHEN sent IS NULL OR date_value IS NOT NULL OR number_value IS NOT NULL THEN NULL
                WHEN {precision} = 0 THEN 'bad_date' WHEN {sql_is_number("sent")} THEN 'overflow'
                ELSE 'bad_number' END AS error
    FROM (SELECT line_id, "{column}" AS sent FROM {feed})"""
    for feed, column, precision in (
        ("incoming_cohorts", "start_date", 0),
        ("incoming_cohorts", "end_date", 0),
        ("incoming_entries", "incurred_on", 0),
        ("incoming_entries", "amount_usd", 12),
        ("incoming_rules", "percent", 5),
        ("incoming_rules", "effective_start", 0),
        ("incoming_rules", "effective_end", 0),
    )
)


def store_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each stored table that violate each type of constraint."""
    return audit.store_integrity_audit(Workspace(spark, folder))


_PARENT_TABLES = {
    "center_id": "cost_centers",
    "cohort_id": "program_cohorts",
    "cost_entry_id": "cost_entries",
}


def _sql_integrity_audit(
    table: str, required_columns: str, out_of_range: str, key: str
) -> str:
    def any_null(columns: str) -> str:
        return " OR ".join(f"t.{column} IS NULL" for column in columns.split(", "))

    duplicate_checks = [
        f"(NOT ({any_null(cols)}) AND count(*) OVER (PARTITION BY {cols}) > 1)"
        for cols in ("id", key)
    ]
    orphan_checks = [
        f"({column} IS NOT NULL AND NOT EXISTS (FROM {parent_table} p WHERE p.id = t.{column}))"
        for column, parent_table in _PARENT_TABLES.items()
        if column in required_columns
    ]
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{check_name}' AS check_name, count(*) AS rows_checked,
                   count(*) FILTER (fails) AS violations FROM (SELECT {is_violation} AS fails FROM {table} t)"""
        for check_name, is_violation in {
            "not_null": any_null(f"id, {required_columns}, created_at"),
            "range": out_of_range,
            "unique": " OR ".join(duplicate_checks),
            "foreign_key": " OR ".join(orphan_checks) or "false",
        }.items()
    )


STORE_INTEGRITY_AUDIT_SQL = " UNION ALL ".join(
    (
        _sql_integrity_audit("cost_centers", "name, owner", "false", "name"),
        _sql_integrity_audit(
            "program_cohorts",
            "cohort_code, program_name, region, start_date",
            "false",
            "cohort_code",
        ),
        _sql_integrity_audit(
            "cost_entries",
            "center_id, incurred_on, vendor, category, amount_usd",
            "amount_usd < 0",
            "id",
        ),
        _sql_integrity_audit(
            "allocation_rules",
            "center_id, cohort_id, percent, effective_start",
            "t.percent <= 0 OR t.percent > 100",
            "center_id, cohort_id, effective_start",
        ),
        _sql_integrity_audit(
            "allocations",
            "cost_entry_id, cohort_id, allocated_amount, method",
            "allocated_amount < 0",
            "cost_entry_id, cohort_id",
        ),
    )
)


def feed_reload_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find feed lines that match stored expenses and would create duplicates if loaded."""
    tables = Workspace(spark, folder)
    valid_df = get_valid_rows(
        validate_feed(tables.read(ENTRY_FEED), ENTRY_FEED, tables), ENTRY_FEED
    )
    return duplicates.feed_reload_check(valid_df, tables.entries)


FEED_RELOAD_CHECK_SQL = f"""
    SELECT line_id, batch_id, count(DISTINCT e.id) AS stored_count, min(e.id) AS first_entry_id
    FROM {ENTRY_LINES} l JOIN cost_entries e USING (center_id, vendor, category)
    WHERE e.incurred_on = spent_on AND e.amount_usd = amount AND e.description IS NOT DISTINCT FROM l.description
    GROUP BY ALL"""


def duplicate_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate stored expenses and their allocated totals, excluding the originals."""
    tables = Workspace(spark, folder)
    return duplicates.duplicate_entries(tables.entries, tables.ledger)


DUPLICATE_ENTRIES_SQL = f"""
    SELECT cost_entry_id, min(id) OVER same AS original_id, count(*) OVER same AS group_size,
           amount_usd, allocated_total
    FROM {BALANCES}
    WINDOW same AS (PARTITION BY center_id, incurred_on, vendor, category, amount_usd, description)
    QUALIFY id > original_id"""


def possible_double_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Find expenses dated within a week of a previously loaded one with the same center, vendor and amount."""
    return duplicates.possible_double_payments(Workspace(spark, folder).entries)


POSSIBLE_DOUBLE_PAYMENTS_SQL = """
    SELECT e.id AS cost_entry_id, center_id, vendor, amount_usd, e.incurred_on, count(*) AS match_count,
           first(earlier.id ORDER BY earlier.created_at, earlier.id) AS first_match_id
    FROM cost_entries e JOIN cost_entries earlier USING (center_id, vendor, amount_usd)
    WHERE amount_usd > 0 AND abs(e.incurred_on - earlier.incurred_on) <= 7
      AND (earlier.created_at, earlier.id) < (e.created_at, e.id)
    GROUP BY ALL"""
