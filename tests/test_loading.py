"""Test quarantining, strict loads, restarts and the store integrity audit."""

from pathlib import Path
from random import Random

import pytest

from apportion.errors import RejectedLinesError
from apportion.model import ENTRY_FEED, RULE_FEED, quarantine_of
from apportion.operators.audit import store_integrity_audit
from apportion.plans import runs
from apportion.plans.exports import read_report
from apportion.plans.loading import LoadCounts, load_entry_batches, load_feeds
from apportion.queries.checks import STORE_INTEGRITY_AUDIT_SQL
from tests.builders import (
    center,
    cohort,
    days,
    entry,
    entry_line,
    rule,
    rule_line,
    share,
)
from tests.support import LARGE_TABLE_CONF, assert_matches_sql, settings, values

DIMENSION_TABLES = {"cost_centers": [center(1)], "program_cohorts": [cohort(1)]}

# The data quality errors in these lines are synthetic.
MIXED_LINES = [
    entry_line(1, amount=" 1.005 "),
    entry_line(1, amount=" 1.005 "),
    entry_line(2, center_name="Center 1", amount="NaN"),
    entry_line(3, day="2025-02-30", batch_id=2),
    entry_line(4, amount="-0.01", batch_id=2),
    entry_line(5, amount="10000000000", batch_id=2),
    entry_line(6, vendor=None, batch_id=2),
    entry_line(7, batch_id=2),
]


def test_invalid_lines_are_quarantined_with_raw_values_and_reason(store_of, tables_of):
    store = store_of(**DIMENSION_TABLES)
    counts = load_feeds(store, tables_of(incoming_entries=MIXED_LINES), [ENTRY_FEED])
    assert counts == {
        "cost_entries": LoadCounts(
            received=8, unresolved=1, rejected=4, skipped=0, inserted=3
        )
    }
    assert values(store.snapshot().entries, "amount_usd") == ["1.01", "1.01", "100.00"]
    assert values(
        store.snapshot().read(quarantine_of(ENTRY_FEED)),
        "line_id",
        "amount_usd",
        "reason",
    ) == [
        (2, "NaN", "center_name: unknown"),
        (3, "100.00", "incurred_on: bad_date"),
        (4, "-0.01", "amount_usd: out_of_range"),
        (5, "10000000000", "amount_usd: overflow"),
        (6, "100.00", "vendor: missing"),
    ]


def test_strict_load_fails_on_first_invalid_feed_without_writing_it(
    store_of, tables_of
):
    store = store_of(**DIMENSION_TABLES)
    feeds = tables_of(
        incoming_centers=[{"line_id": 1, "name": "new", "owner": ""}],
        incoming_entries=MIXED_LINES,
        incoming_rules=[rule_line(1, "C1", "50")],
    )
    with pytest.raises(
        RejectedLinesError, match="4 invalid lines; line 3 has incurred_on: bad_date"
    ):
        load_feeds(store, feeds, strict=True)
    snapshot = store.snapshot()
    assert (
        snapshot.centers.count(),
        snapshot.entries.count(),
        snapshot.rules.count(),
    ) == (2, 0, 0)
    assert not list(Path(store.location.removeprefix("file:")).glob("*entries"))


def test_unknown_center_does_not_fail_strict_load(store_of, tables_of):
    counts = load_feeds(
        store_of(**DIMENSION_TABLES),
        tables_of(incoming_entries=MIXED_LINES[:3]),
        [ENTRY_FEED],
        strict=True,
    )
    assert (counts["cost_entries"].unresolved, counts["cost_entries"].inserted) == (
        1,
        2,
    )


def test_new_rule_ids_are_assigned_in_line_order(spark, store_of, tables_of):
    lines = [
        rule_line(line_id, "C1", str(line_id), start=f"{2100 - line_id}-01-01")
        for line_id in range(1, 101)
    ]
    Random(0).shuffle(lines)
    store = store_of(**DIMENSION_TABLES)
    with settings(spark, LARGE_TABLE_CONF):
        load_feeds(store, tables_of(incoming_rules=lines), [RULE_FEED])
    percents_in_id_order = [
        percent for _, percent in values(store.snapshot().rules, "id", "percent")
    ]
    assert percents_in_id_order == [f"{line_id}.00" for line_id in range(1, 101)]


def test_invalid_line_rejects_entire_batch(store_of, tables_of):
    store = store_of(**DIMENSION_TABLES)
    outcomes_df = load_entry_batches(
        store, tables_of(incoming_entries=MIXED_LINES).read(ENTRY_FEED)
    )
    assert values(outcomes_df) == [
        (1, 3, 1, 0, "loaded", 2, "2.02"),
        (2, 5, 0, 4, "refused", 0, "0.00"),
    ]
    assert values(store.snapshot().entries, "amount_usd") == ["1.01", "1.01"]
    assert values(
        store.snapshot().read(quarantine_of(ENTRY_FEED)).filter("batch_id = 2"),
        "line_id",
    ) == [3, 4, 5, 6]


def test_restarted_run_completes_without_duplicating_entries(
    spark, store_of, tables_of, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    store = store_of(**DIMENSION_TABLES)
    output_dir = str(tmp_path / "reports")
    feeds = tables_of(
        incoming_entries=[entry_line(1)], incoming_rules=[rule_line(1, "C1", "50")]
    )
    run_args = (store, feeds, days("2025-08-01", "2025-08-31"), output_dir, "august")
    monkeypatch.setattr(runs, "apply_allocations", raise_interrupted)
    with pytest.raises(InterruptedError):
        runs.load_allocate_report(*run_args)
    monkeypatch.undo()
    runs.load_allocate_report(*run_args)
    assert store.snapshot().entries.count() == 1
    assert values(
        read_report(spark, output_dir, "cohort_monthly"),
        "cohort_code",
        "allocated_total",
    ) == [("C1", "50.00")]


def test_audit_counts_each_invalid_row_once_per_check(tables_of):
    # The constraint violations in these rows are synthetic.
    invalid_tables = tables_of(
        cost_centers=[
            center(1),
            center(1),
            center(2, "twin"),
            center(3, "twin"),
            center(4, owner=None),
        ],
        program_cohorts=[cohort(1), cohort(None, "a"), cohort(None, "b")],
        cost_entries=[
            entry(1),
            entry(2, amount="-0.01"),
            entry(3, center_id=9),
            entry(4, None, None, None),
        ],
        allocation_rules=[
            rule(1, 1, "0"),
            rule(2, 1, "100.01"),
            rule(3, 9, "100", center_id=9),
            rule(4, None, None),
        ],
        allocations=[
            share(1, 1, 1, "0.00"),
            share(1, 2, 1, "-1.00"),
            share(2, 2, 1, "1.00"),
            share(3, 9, 1, "1.00"),
        ],
    )
    audit_df = store_integrity_audit(invalid_tables)
    assert values(
        audit_df.filter("violations > 0"), "table_name", "check_name", "violations"
    ) == [
        ("allocation_rules", "foreign_key", 1),
        ("allocation_rules", "not_null", 1),
        ("allocation_rules", "range", 2),
        ("allocation_rules", "unique", 2),
        ("allocations", "foreign_key", 1),
        ("allocations", "range", 1),
        ("allocations", "unique", 3),
        ("cost_centers", "not_null", 1),
        ("cost_centers", "unique", 4),
        ("cost_entries", "foreign_key", 1),
        ("cost_entries", "not_null", 1),
        ("cost_entries", "range", 1),
        ("program_cohorts", "not_null", 2),
    ]
    assert_matches_sql(audit_df, STORE_INTEGRITY_AUDIT_SQL, invalid_tables.location)
