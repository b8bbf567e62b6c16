"""Queries that read tables and files and load the feeds."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from apportion.functions.dates import DateRange
from apportion.model import (
    CENTER_FEED,
    COHORT_FEED,
    COUNT,
    ENTRY_FEED,
    RULE_FEED,
    SETUP_FEEDS,
    STORED_TABLES,
    Feed,
)
from apportion.operators import audit, reports
from apportion.operators.identity import assign_ids, get_max_id, stamp_created_at
from apportion.operators.joins import union_all
from apportion.plans import exports, loading, runs
from apportion.queries.common import (
    CENTER_LINES,
    ALLOCATIONS_WITH_ENTRIES,
    COHORT_DETAILS,
    COHORT_LINES,
    DEFAULT_PERIOD,
    ENTRY_LINES,
    IN_PERIOD,
    NEW_RULES,
    RULE_LINES,
    sql_shares,
    sql_total,
)
from apportion.scratch import materialize, scratch_folder
from apportion.sources.csv_files import read_csv, write_csv
from apportion.sources.workspace import Workspace

DEFAULT_LOAD_TIME = datetime(2026, 2, 1, tzinfo=UTC)


def read_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Read the five stored tables, register them for ``spark.sql``, and profile their columns."""
    tables = Workspace(spark, folder)
    tables.verify(STORED_TABLES)
    reports.register_tables(tables)
    return audit.profile_tables(tables)


READ_TABLES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, ordinal::INT AS ordinal,
           replace(replace(lower(column_type), ' with time zone', ''), 'varchar', 'string') AS data_type,
           (SELECT count(*) FROM {table}) AS row_count, (SELECT count(*) FROM {table}) - filled AS null_count
    FROM (SELECT *, row_number() OVER () AS ordinal FROM (DESCRIBE {table}))
    JOIN (FROM (SELECT count(COLUMNS(*)) FROM {table}) UNPIVOT (filled FOR column_name IN (*))) USING (column_name)"""
    for table in (
        "cost_centers",
        "program_cohorts",
        "cost_entries",
        "allocation_rules",
        "allocations",
    )
)


def read_entry_csv_files(
    spark: SparkSession, folder: str, min_files: int = 4
) -> DataFrame:
    """Write the expense feed to CSV files and read it back. The round trip must be lossless."""
    csv_path = f"{scratch_folder(spark, 'csv')}/{ENTRY_FEED.name}"
    feed_df = Workspace(spark, folder).read(ENTRY_FEED)
    write_csv(
        feed_df.repartition(max(min_files, spark.sparkContext.defaultParallelism)),
        csv_path,
    )
    return read_csv(spark, ENTRY_FEED, csv_path)


READ_ENTRY_CSV_FILES_SQL = "SELECT * FROM incoming_entries"


def assign_ids_and_load_time(
    spark: SparkSession, folder: str, at: datetime | None = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Assign each expense feed line an id above the stored maximum and the load time ``at`` (now if ``None``)."""
    tables = Workspace(spark, folder)
    line_ids_df = tables.read(ENTRY_FEED).select("line_id").distinct()
    return materialize(
        stamp_created_at(assign_ids(line_ids_df, after=get_max_id(tables.entries)), at)
    )


def load_cost_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Insert centers with new names from the feed and return the updated table."""
    return _load(spark, folder, CENTER_FEED, "name", "owner", "notes")


LOAD_COST_CENTERS_SQL = f"""
    SELECT name, owner, notes, false AS is_new FROM cost_centers
    UNION ALL SELECT name, owner, notes, true FROM {CENTER_LINES} ANTI JOIN cost_centers USING (name)
    WHERE valid QUALIFY row_number() OVER (PARTITION BY name ORDER BY line_id) = 1"""


def load_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Insert cohorts with new codes from the feed and return the updated table."""
    return _load(
        spark,
        folder,
        COHORT_FEED,
        "cohort_code",
        "program_name",
        "region",
        "start_date",
        "end_date",
    )


LOAD_COHORTS_SQL = f"""
    SELECT cohort_code, program_name, region, start_date, end_date, false AS is_new FROM program_cohorts
    UNION ALL SELECT cohort_code, program_name, region, first_day, last_day, true
    FROM {COHORT_LINES} ANTI JOIN program_cohorts USING (cohort_code)
    WHERE valid QUALIFY row_number() OVER (PARTITION BY cohort_code ORDER BY line_id) = 1"""


def load_cost_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Append every valid feed line that references an existing center and return the updated entries table."""
    columns = (
        "center_id",
        "incurred_on",
        "vendor",
        "category",
        "amount_usd",
        "description",
    )
    return _load(spark, folder, ENTRY_FEED, *columns)


LOAD_COST_ENTRIES_SQL = f"""
    SELECT center_id, incurred_on, vendor, category, amount_usd, description, false AS is_new FROM cost_entries
    UNION ALL SELECT center_id, spent_on, vendor, category, amount, description, true
    FROM {ENTRY_LINES} WHERE valid AND center_id IS NOT NULL"""


def load_allocation_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Insert rules with a new (center, cohort, start date) key from the feed and return the updated table."""
    return _load(
        spark,
        folder,
        RULE_FEED,
        *RULE_FEED.target.key,
        "effective_end",
        "percent",
        "rationale",
    )


LOAD_ALLOCATION_RULES_SQL = f"""
    SELECT center_id, cohort_id, effective_start, effective_end, r.percent, rationale, false AS is_new
    FROM allocation_rules r
    UNION ALL SELECT * EXCLUDE (line_id), true FROM {NEW_RULES}"""


def load_entry_batches_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Load each expense batch atomically and return the outcome per batch."""
    tables = Workspace(spark, folder)
    return loading.load_entry_batches(tables.trial_store(), tables.read(ENTRY_FEED))


LOAD_ENTRY_BATCHES_STRICT_SQL = f"""
    SELECT batch_id, count(*) AS received, count(*) - count(center_id) AS unresolved,
           count(center_id) FILTER (NOT valid) AS invalid, if(invalid > 0, 'refused', 'loaded') AS outcome,
           if(invalid > 0, 0, count(center_id)) AS inserted,
           if(invalid > 0, 0, {sql_total("amount", "center_id IS NOT NULL")}) AS inserted_amount
    FROM {ENTRY_LINES} GROUP BY batch_id"""


def setup_and_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load centers, cohorts, entries and rules in one run, and return each feed's row counts by outcome."""
    tables = Workspace(spark, folder)
    store = tables.trial_store()
    snapshot_before = store.snapshot()
    counts = loading.load_feeds(store, tables)
    snapshot_after = store.snapshot()
    return union_all(
        snapshot_after.read(table).agg(
            lit(table.name).alias("table_name"),
            lit(snapshot_before.read(table).count()).cast(COUNT).alias("rows_before"),
            *(
                lit(count).cast(COUNT).alias(name)
                for name, count in counts[table.name]._asdict().items()
            ),
            F.count("*").alias("rows_after"),
        )
        for table in (feed.target for feed in SETUP_FEEDS)
    )


# The state after all four loads. Rows refer to centers by name and to cohorts by code, since new ones have no id yet.
_LOADED_CTES = f"""
    centers AS ({LOAD_COST_CENTERS_SQL}),
    cohorts AS ({LOAD_COHORTS_SQL}),
    entry_lines AS (SELECT *, (center_name IN (SELECT name FROM centers)) IS TRUE AS known FROM {ENTRY_LINES}),
    rule_lines AS (
        SELECT *, (center_name IN (SELECT name FROM centers) AND cohort_code IN (SELECT cohort_code FROM cohorts))
                  IS TRUE AS known
        FROM {RULE_LINES}),
    stored_rules AS (
        SELECT r.id, name AS center_name, cohort_code, r.percent, effective_start AS first_day, effective_end
        FROM allocation_rules r JOIN cost_centers c ON c.id = center_id JOIN {COHORT_DETAILS} USING (cohort_id)),
    new_rules AS (
        FROM rule_lines ANTI JOIN stored_rules USING (center_name, cohort_code, first_day) WHERE known AND valid
        QUALIFY row_number() OVER (PARTITION BY center_name, cohort_code, first_day ORDER BY line_id) = 1)"""

SETUP_AND_LOAD_SQL = f"WITH {_LOADED_CTES}" + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before, count(*) AS received,
           count(*) FILTER (NOT {is_resolved}) AS unresolved, count(*) FILTER ({is_resolved} AND NOT valid) AS rejected,
           count(*) FILTER ({is_resolved} AND valid) - (SELECT count(*) FROM {inserted_rows}) AS skipped,
           (SELECT count(*) FROM {inserted_rows}) AS inserted,
           (SELECT count(*) FROM {table}) + (SELECT count(*) FROM {inserted_rows}) AS rows_after
    FROM {source}"""
    for table, source, is_resolved, inserted_rows in (
        ("cost_centers", CENTER_LINES, "true", "centers WHERE is_new"),
        ("program_cohorts", COHORT_LINES, "true", "cohorts WHERE is_new"),
        ("cost_entries", "entry_lines", "known", "entry_lines WHERE known AND valid"),
        ("allocation_rules", "rule_lines", "known", "new_rules"),
    )
)


def load_allocate_report(
    spark: SparkSession, folder: str, period: DateRange = DEFAULT_PERIOD
) -> DataFrame:
    """Run the pipeline from raw feeds to reports and return the exported monthly cohort costs."""
    tables = Workspace(spark, folder)
    output_path = scratch_folder(spark, "reports")
    runs.load_allocate_report(
        tables.trial_store(), tables, period, output_path, run="trial"
    )
    return exports.read_report(spark, output_path, "cohort_monthly")


LOAD_ALLOCATE_REPORT_SQL = f"""
    WITH {_LOADED_CTES},
    all_entries AS (
        SELECT [0, e.id] AS id, name AS center_id, incurred_on, amount_usd
        FROM cost_entries e JOIN cost_centers c ON c.id = e.center_id
        UNION ALL SELECT [1, row_number() OVER ()], center_name, spent_on, amount
        FROM entry_lines WHERE known AND valid),
    all_rules (id, center_id, cohort_id, percent, effective_start, effective_end) AS (
        SELECT * REPLACE ([0, id] AS id) FROM stored_rules
        UNION ALL SELECT [1, line_id], center_name, cohort_code, rate, first_day, last_day FROM new_rules),
    stored AS (
        SELECT [0, cost_entry_id] AS cost_entry_id, cohort_code AS cohort_id, month, allocated_amount
        FROM {ALLOCATIONS_WITH_ENTRIES} JOIN {COHORT_DETAILS} USING (cohort_id)),
    added AS (
        FROM {sql_shares("all_entries", "all_rules")} ANTI JOIN stored USING (cost_entry_id, cohort_id)
        WHERE {IN_PERIOD})
    SELECT cohort_code, program_name, month, {sql_total("allocated_amount")} AS allocated_total
    FROM (FROM stored UNION ALL BY NAME FROM added) JOIN cohorts ON cohort_code = cohort_id GROUP BY ALL"""


def _load(spark: SparkSession, folder: str, feed: Feed, *columns: str) -> DataFrame:
    """Load one feed and return its target table, flagging inserted rows with ``is_new``."""
    tables = Workspace(spark, folder)
    store = tables.trial_store()
    with store.transaction() as txn:
        counts = loading.load_feed(txn, feed, tables.read(feed))
        previous_max_id = txn.last_id(feed.target) - counts.inserted
    return (
        store.snapshot()
        .read(feed.target)
        .select(*columns, (col("id") > previous_max_id).alias("is_new"))
    )
