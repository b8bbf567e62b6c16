"""Tests for invariants across query results, using tables with many ties and boundary cases."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from apportion.model import STORED_TABLES
from apportion.queries import catalog

QUERIES = """
    allocation_pools cent_conserving_shares center_cohort_chargeback cohort_category_monthly cohort_monthly
    cohort_statements ledger_drift merge_rule_edits monetary_unit_sample program_region_rollup proposed_rules_impact
    rebalance_shares rule_history rule_usage vendor_concentration
""".split()


@pytest.fixture(scope="module")
def rows(spark, awkward_folder):
    """Return the rows of each stored table and query result, keyed by name."""
    queries = catalog()
    with ThreadPoolExecutor(6) as pool:
        results = list(
            pool.map(
                lambda name: queries[name](
                    spark.newSession(), awkward_folder
                ).toArrow(),
                QUERIES,
            )
        )
    tables = {
        table.name: pq.read_table(f"{awkward_folder}/{table.name}.parquet")
        for table in STORED_TABLES
    }
    return {
        name: table.to_pylist()
        for name, table in (tables | dict(zip(QUERIES, results, strict=True))).items()
    }


def sum_column(rows, column, *group_by):
    totals = Counter()
    for row in rows:
        if row[column] is not None:
            totals[tuple(row[name] for name in group_by)] += row[column]
    return totals if group_by else totals[()]


def test_breakdowns_reconcile_with_ledger_total(rows):
    ledger_total = sum_column(rows["allocations"], "allocated_amount")
    by_month = ("allocated_total", "cohort_code", "month")
    assert sum_column(rows["cohort_category_monthly"], *by_month) == sum_column(
        rows["cohort_monthly"], *by_month
    )
    statements = sorted(rows["cohort_statements"], key=lambda row: row["line_no"])
    closing_totals = {(row["cohort_code"],): row["running_total"] for row in statements}
    assert closing_totals == sum_column(
        rows["cohort_monthly"], "allocated_total", "cohort_code"
    )
    rollup_rows = [
        row
        | {
            "subset": tuple(
                row[name] is None for name in ("program_name", "region", "year")
            )
        }
        for row in rows["program_region_rollup"]
    ]
    assert (
        list(sum_column(rollup_rows, "allocated_total", "subset").values())
        == [ledger_total] * 8
    )


def test_ledger_plus_drift_equals_total_rule_shares(rows):
    corrected_total = sum_column(rows["allocations"], "allocated_amount") + sum_column(
        rows["ledger_drift"], "difference"
    )
    assert corrected_total == sum_column(rows["rule_usage"], "share_total")


def test_cent_conserving_shares_are_within_one_cent_and_preserve_totals(rows):
    amounts = sum_column(rows["cost_entries"], "amount_usd", "id")
    shares = rows["cent_conserving_shares"]
    rounding_errors = [
        row
        | {
            "error": row["allocated_amount"]
            - amounts[row["cost_entry_id"],] * row["percent"] / 100
        }
        for row in shares
    ]
    assert max(abs(row["error"]) for row in rounding_errors) < Decimal("0.01")
    assert max(
        map(abs, sum_column(rounding_errors, "error", "cost_entry_id").values())
    ) <= Decimal("0.005")


def test_cohort_shares_and_proposed_percents_sum_to_100_percent(rows):
    cohort_totals = sum_column(
        rows["center_cohort_chargeback"], "share_of_cohort", "cohort_code", "year"
    )
    center_totals = sum_column(
        rows["rebalance_shares"], "proposed_percent", "center_id"
    )
    assert {round(share, 9) for share in cohort_totals.values()} == {1}
    assert {round(percent, 9) for percent in center_totals.values()} == {100}


def test_vendor_ranking_and_sampling_cover_total_spend(rows):
    total_spend = sum_column(rows["cost_entries"], "amount_usd")
    assert (
        max(row["cumulative_spend"] for row in rows["vendor_concentration"])
        == total_spend
    )
    assert (
        sum_column(rows["monetary_unit_sample"], "hit_count")
        == (total_spend - 7500) // 25_000 + 1
    )
    sampled_ids = {row["cost_entry_id"] for row in rows["monetary_unit_sample"]}
    assert {
        row["id"] for row in rows["cost_entries"] if row["amount_usd"] >= 25_000
    } <= sampled_ids
    assert (
        not {row["id"] for row in rows["cost_entries"] if row["amount_usd"] == 0}
        & sampled_ids
    )


def test_current_rule_versions_match_merged_rules(rows):
    current_versions = [
        row
        for row in rows["rule_history"]
        if row["valid_to"] is None and not row["is_deleted"]
    ]
    merged_percents = sum_column(
        rows["merge_rule_edits"], "percent", "id", "effective_end"
    )
    assert (
        sum_column(current_versions, "percent", "rule_id", "effective_end")
        == merged_percents
    )


def test_no_cohort_spans_multiple_pools_and_proposed_rules_only_increase_totals(rows):
    pool_by_center = {
        row["center_id"]: row["pool_id"] for row in rows["allocation_pools"]
    }
    cohort_pool_pairs = {
        (rule["cohort_id"], pool_by_center[rule["center_id"]])
        for rule in rows["allocation_rules"]
    }
    assert len(cohort_pool_pairs) == len(dict(cohort_pool_pairs))
    assert min(row["difference"] for row in rows["proposed_rules_impact"]) > 0
