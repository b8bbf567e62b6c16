"""Store-level jobs: the end-to-end pipeline, a dry-run audit and compaction."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from apportion.errors import RuleConflictError
from apportion.functions.dates import DateRange
from apportion.model import (
    CENTERS,
    COHORTS,
    COUNT,
    MONTHLY_LEDGER,
    RULES,
    TEXT,
    ENTRIES_WITH_LINEAGE,
    Table,
)
from apportion.operators.joins import union_all
from apportion.operators.reports import standard_reports
from apportion.plans.exports import export_reports
from apportion.plans.ledger import RunCounts, apply_allocations, recalculate_allocations
from apportion.plans.loading import load_feeds
from apportion.scratch import scratch_folder
from apportion.sources.store import Store
from apportion.sources.tables import TableSource, create_local_df

log = logging.getLogger(__name__)

# Maps each audit measure to the report whose rows it counts.
AUDITED_REPORTS = {
    "allocation_gap_rows": "allocation_gaps",
    "rule_coverage_rows": "rule_coverage",
    "center_balance_rows": "center_allocation_balance",
    "entry_status_rows": "entry_allocation_status",
    "variance_rows": "center_allocation_variance",
    "cohort_category_rows": "cohort_category_monthly",
}


def load_allocate_report(
    store: Store, feeds: TableSource, period: DateRange, output: str, run: str
) -> DataFrame:
    """Load the four feeds, allocate the period and export the reports. Return the reports' control totals.

    To resume after an interruption, rerun with the same ``run``: feeds already loaded are skipped, and the
    other steps are idempotent.
    """
    load_feeds(store, feeds, run=run)
    apply_allocations(store, period)
    return export_reports(store.snapshot(), output)


def row_count_audit(store: Store, period: DateRange) -> DataFrame:
    """Dry-run a period close on a scratch branch: apply, recalculate, then count table and report rows."""
    scratch_store = store.branch(scratch_folder(store.spark, "rehearsal"))
    inserted_count = apply_allocations(scratch_store, period)
    after_apply = scratch_store.snapshot()
    try:
        recalc_counts = recalculate_allocations(scratch_store, period)
    except RuleConflictError as exc:
        log.warning("%s", exc)
        recalc_counts = RunCounts(0, 0)
    after_recalc = scratch_store.snapshot()

    relations = {
        "cost_centers": after_recalc.centers,
        "cohorts": after_recalc.cohorts,
        "allocations": after_apply.ledger,
    }
    reports = standard_reports(after_recalc, free_text=False)
    relations |= {
        measure: reports[report] for measure, report in AUDITED_REPORTS.items()
    }
    count_dfs = [
        df.agg(lit(measure).alias("measure"), count("*").alias("row_count"))
        for measure, df in relations.items()
    ]
    job_counts = {"inserted_allocations": inserted_count, **recalc_counts._asdict()}
    return union_all(
        [
            *count_dfs,
            create_local_df(
                store.spark, {"measure": TEXT, "row_count": COUNT}, job_counts.items()
            ),
        ]
    )


def compact(store: Store, log_tables: Sequence[Table] = ()) -> None:
    """Compact the five core tables and any existing ``log_tables`` into fewer files inside the store.

    Run this after adopting external tables, to enable partition pruning by month, and after many small loads.
    """
    with store.transaction() as txn:
        txn.replace(MONTHLY_LEDGER, txn.monthly_ledger())
        for table in (CENTERS, COHORTS, ENTRIES_WITH_LINEAGE, RULES, *log_tables):
            if txn.paths(table.name):
                df = txn.read(table)
                txn.replace(table, df if table.month_from else df.hint("rebalance"))
