"""End-to-end tests from feeds to reports, checked against hand-calculated results.

The dataset has three centers, three cohorts, six expenses and six rules.
"""

import pytest

from apportion import Store, TableFolder
from apportion.operators.reports import REPORTS, register_views
from apportion.plans.ledger import apply_allocations
from apportion.plans.loading import load_feeds
from apportion.plans.runs import row_count_audit
from tests.builders import cohort_line, days, entry_line, rule_line, write_tables
from tests.support import values

PERIOD = days("2025-08-01", "2025-10-31")
FEEDS = {
    "incoming_centers": [
        {"line_id": line_id, "name": name, "owner": "operations"}
        for line_id, name in enumerate(["delivery", "support", "platform"])
    ],
    "incoming_cohorts": [
        cohort_line(1, "FALL", "2025-08-15", "2025-12-15"),
        cohort_line(2, "SUM", "2025-06-01", "2025-09-30"),
        cohort_line(3, "ALUM", "2025-01-01"),
    ],
    "incoming_entries": [
        entry_line(1, "2025-08-20", "1840.50", "delivery", category="travel"),
        entry_line(2, "2025-09-10", "2650.00", "delivery", category="events"),
        entry_line(3, "2025-08-25", "1320.00", "support", category="coaching"),
        entry_line(4, "2025-09-18", "980.00", "support", category="wellness"),
        entry_line(5, "2025-08-05", "2100.00", "platform", category="hosting"),
        entry_line(6, "2025-09-05", "780.00", "platform", category="analytics"),
    ],
    "incoming_rules": [
        rule_line(1, "FALL", "60", "2025-08-01", "2025-12-31", "delivery"),
        rule_line(2, "SUM", "40", "2025-08-01", "2025-09-30", "delivery"),
        rule_line(3, "FALL", "55", "2025-08-01", "2025-12-31", "support"),
        rule_line(4, "ALUM", "45", "2025-01-01", None, "support"),
        rule_line(5, "FALL", "70", "2025-08-01", "2025-12-31", "platform"),
        rule_line(6, "ALUM", "30", "2025-01-01", None, "platform"),
    ],
}


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    return TableFolder(spark, write_tables(tmp_path_factory.mktemp("feeds"), **FEEDS))


@pytest.fixture(scope="module")
def loaded(spark, feeds, tmp_path_factory):
    store = Store.create(spark, str(tmp_path_factory.mktemp("loaded")))
    load_feeds(store, feeds, strict=True)
    return store


@pytest.fixture(scope="module")
def allocated(loaded, tmp_path_factory):
    store = loaded.branch(str(tmp_path_factory.mktemp("allocated")))
    assert apply_allocations(store, PERIOD) == 12
    return store.snapshot()


def test_each_expense_is_allocated_to_two_cohorts(allocated):
    assert values(
        REPORTS["entry_allocations"](allocated),
        "category",
        "cohort_code",
        "allocated_amount",
    ) == [
        *[("analytics", "ALUM", "234.00"), ("analytics", "FALL", "546.00")],
        *[("coaching", "ALUM", "594.00"), ("coaching", "FALL", "726.00")],
        *[("events", "FALL", "1590.00"), ("events", "SUM", "1060.00")],
        *[("hosting", "ALUM", "630.00"), ("hosting", "FALL", "1470.00")],
        *[("travel", "FALL", "1104.30"), ("travel", "SUM", "736.20")],
        *[("wellness", "ALUM", "441.00"), ("wellness", "FALL", "539.00")],
    ]


def test_monthly_cohort_costs(allocated):
    assert values(
        REPORTS["cohort_monthly"](allocated), "month", "cohort_code", "allocated_total"
    ) == [
        ("2025-08-01", "ALUM", "1224.00"),
        ("2025-08-01", "FALL", "3300.30"),
        ("2025-08-01", "SUM", "736.20"),
        ("2025-09-01", "ALUM", "675.00"),
        ("2025-09-01", "FALL", "2675.00"),
        ("2025-09-01", "SUM", "1060.00"),
    ]


def test_apply_allocations_balances_every_expense(loaded, allocated):
    assert REPORTS["unallocated_entries"](loaded.snapshot()).count() == 6
    assert REPORTS["unallocated_entries"](allocated).count() == 0
    status_df = REPORTS["entry_allocation_status"](allocated)
    assert (
        values(status_df, "allocation_percent", "unallocated_amount", "status")
        == [("100.00", "0.00", "balanced")] * 6
    )


def test_coverage_groups_only_identical_periods(allocated):
    assert (
        values(REPORTS["rule_coverage"](allocated), "rule_count", "status")
        == [(1, "under")] * 6
    )


def test_variance_counts_spend_per_allocation_and_balance_counts_it_once(
    spark, allocated
):
    register_views(allocated)
    variance_df = spark.sql(
        "SELECT sum(total_spend) a, sum(variance_amount) b FROM v_center_allocation_variance"
    )
    balance_df = spark.sql(
        "SELECT sum(total_spend) a, sum(allocation_gap) b FROM v_center_allocation_balance"
    )
    assert values(variance_df) == [("19341.00", "9670.50")]
    assert values(balance_df) == [("9670.50", "0.00")]


def test_row_count_audit_returns_counts_without_modifying_store(loaded):
    assert dict(values(row_count_audit(loaded, PERIOD))) == {
        "cost_centers": 3,
        "cohorts": 3,
        "inserted_allocations": 12,
        "allocations": 12,
        "deleted_count": 12,
        "inserted_count": 12,
        "allocation_gap_rows": 6,
        "rule_coverage_rows": 6,
        "center_balance_rows": 6,
        "entry_status_rows": 6,
        "variance_rows": 6,
        "cohort_category_rows": 12,
    }
    assert loaded.snapshot().ledger.count() == 0


def test_reloading_feeds_inserts_only_expenses(loaded, feeds, tmp_path):
    counts = load_feeds(loaded.branch(str(tmp_path)), feeds)
    inserted = {table: count.inserted for table, count in counts.items()}
    assert inserted == {
        "cost_centers": 0,
        "program_cohorts": 0,
        "cost_entries": 6,
        "allocation_rules": 0,
    }
