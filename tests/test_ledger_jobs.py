"""Test the invariants of jobs that modify the ledger, on both adopted and month-partitioned tables."""

from datetime import date

import pytest

from apportion import DateRange, Store, TableFolder
from apportion.errors import RuleConflictError
from apportion.model import (
    ALLOCATION_FEED,
    CENTERS,
    COHORTS,
    ENTRIES,
    ENTRY_EDITS,
    LEDGER,
    LEDGER_BACKUP,
    RULE_EDITS,
    RULES,
    quarantine_of,
)
from apportion.operators.audit import store_integrity_audit
from apportion.operators.joins import with_entry
from apportion.operators.reconciliation import ledger_changes
from apportion.operators.totals import cohort_month_totals
from apportion.plans import edits, ledger, summaries
from apportion.plans.loading import load_feeds
from apportion.plans.runs import compact
from apportion.sources.store import Transaction
from apportion.sources.workspace import Workspace
from tests.builders import (
    LOADED_AT,
    center,
    cohort,
    days,
    entry,
    instant,
    rule,
    share,
    share_line,
    write_rows,
)
from tests.support import settings, values

JULY, AUGUST, SEPTEMBER = (date(2025, month, 1) for month in (7, 8, 9))
ALL_OF_AUGUST = days("2025-08-01", "2025-08-31")
TABLES = {
    "cost_centers": [center(1), center(2)],
    "program_cohorts": [cohort(1), cohort(2), cohort(3)],
    "cost_entries": [
        entry(1, "2025-07-31"),
        entry(2, "2025-08-01"),
        entry(3, "2025-08-31"),
        entry(4, "2025-09-01"),
    ],
    "allocation_rules": [
        rule(1, 1, "60"),
        rule(2, 2, "40", "2025-08-31", "2025-08-31"),
        rule(3, 3, "100", center_id=2),
    ],
    "allocations": [
        share(10, 1, 1, "55.00"),
        share(11, 2, 1, "5.00", "manual"),
        share(12, 3, 3, "9.00", "manual"),
    ],
}
STORED_ALLOCATIONS = [
    (1, 1, "55.00", "rule"),
    (2, 1, "5.00", "manual"),
    (3, 3, "9.00", "manual"),
]


@pytest.fixture(params=["adopted", "by month"])
def make_store(request, store_of):
    def create_store(**overrides) -> Store:
        store = store_of(**TABLES | overrides)
        if request.param == "by month":
            compact(store)
        return store

    return create_store


@pytest.fixture
def stop_at_insert(monkeypatch):
    """Return a callable that makes jobs fail on insert, after any deletes. Revert with ``monkeypatch.undo()``."""

    def raise_interrupted(*_):
        raise InterruptedError

    return lambda: monkeypatch.setattr(Transaction, "insert", raise_interrupted)


def rows(store):
    return values(
        store.snapshot().ledger,
        "cost_entry_id",
        "cohort_id",
        "allocated_amount",
        "method",
    )


def list_table_files(store, table, month=None):
    return {
        path
        for path in store.snapshot().read(table).inputFiles()
        if month is None or f"={month}/" in path
    }


def rule_edit(edit_id, kind, **overrides):
    return {"edit_id": edit_id, "edit_kind": kind, "edited_at": LOADED_AT} | overrides


def test_apply_inserts_only_missing_allocations_and_is_idempotent(make_store):
    store = make_store()
    assert ledger.apply_allocations(store, ALL_OF_AUGUST) == 2
    assert ledger.apply_allocations(store, ALL_OF_AUGUST) == 0
    assert rows(store) == sorted(
        [*STORED_ALLOCATIONS, (3, 1, "60.00", "rule"), (3, 2, "40.00", "rule")]
    )
    inserted_df = store.snapshot().ledger.filter("id > 12")
    assert (
        len(set(values(inserted_df, "id"))),
        len(set(values(inserted_df, "created_at"))),
    ) == (2, 1)


def test_applying_adjacent_ranges_equals_applying_their_union(spark, awkward_folder):
    incremental_store, single_run_store = (
        Workspace(spark, awkward_folder).trial_store() for _ in range(2)
    )
    ledger.apply_allocations(incremental_store, days("2025-08-09", "2025-12-01"))
    ledger.apply_allocations(incremental_store, days("2024-02-29", "2025-08-08"))
    assert (
        ledger.apply_allocations(single_run_store, days("2024-02-29", "2025-12-01")) > 0
    )
    assert rows(incremental_store) == rows(single_run_store)


@pytest.mark.parametrize(
    "period",
    [
        days("2025-08-31", "2025-08-01"),
        DateRange(AUGUST, None),
        DateRange(None, AUGUST),
    ],
)
def test_empty_date_range_is_noop(store_of, period):
    store = store_of(**TABLES)
    assert ledger.apply_allocations(store, period) == 0
    assert ledger.clear_allocations(store, period) == 0
    assert ledger.recalculate_allocations(store, period) == (0, 0)
    assert rows(store) == STORED_ALLOCATIONS


def test_partial_month_recalculation_replaces_manual_rows_only_within_range(make_store):
    store = make_store()
    out_of_range_rows = values(store.snapshot().ledger.filter("cost_entry_id < 3"))
    assert ledger.recalculate_allocations(store, days("2025-08-02", "2025-08-31")) == (
        1,
        2,
    )
    assert ledger.recalculate_allocations(store, days("2025-08-02", "2025-08-31")) == (
        2,
        2,
    )
    assert rows(store) == [
        *STORED_ALLOCATIONS[:2],
        (3, 1, "60.00", "rule"),
        (3, 2, "40.00", "rule"),
    ]
    assert values(store.snapshot().ledger.filter("id <= 12")) == out_of_range_rows


def test_recalculation_does_not_rewrite_other_month_partitions(store_of):
    store = store_of(**TABLES)
    compact(store)
    july_paths = store.snapshot().paths(LEDGER.name, {JULY})
    ledger.recalculate_allocations(store, ALL_OF_AUGUST)
    assert store.snapshot().paths(LEDGER.name, {JULY}) == july_paths


def test_recalculation_clears_month_with_no_matching_rules(make_store):
    store = make_store(allocation_rules=[])
    assert ledger.recalculate_allocations(store, ALL_OF_AUGUST) == (2, 0)
    assert not list_table_files(store, LEDGER, AUGUST)
    assert rows(store) == STORED_ALLOCATIONS[:1]


def test_overlapping_rules_fail_recalculation_while_apply_uses_lowest_rule_id(store_of):
    store = store_of(
        **TABLES
        | {"allocation_rules": [rule(2, 2, "50"), rule(1, 2, "80", "2025-08-15")]}
    )
    with pytest.raises(RuleConflictError):
        ledger.recalculate_allocations(store, ALL_OF_AUGUST)
    assert rows(store) == STORED_ALLOCATIONS
    ledger.apply_allocations(store, ALL_OF_AUGUST)
    assert rows(store) == sorted(
        [*STORED_ALLOCATIONS, (2, 2, "50.00", "rule"), (3, 2, "80.00", "rule")]
    )


def test_interrupted_recalculation_leaves_ledger_unchanged(
    store_of, stop_at_insert, monkeypatch
):
    store = store_of(**TABLES)
    stop_at_insert()
    with pytest.raises(InterruptedError):
        ledger.recalculate_allocations(store, ALL_OF_AUGUST)
    assert rows(store) == STORED_ALLOCATIONS
    monkeypatch.undo()
    assert ledger.recalculate_allocations(store, ALL_OF_AUGUST) == (2, 3)


def test_backfill_resumes_after_completed_months(
    make_store, stop_at_insert, monkeypatch
):
    store = make_store()
    assert ledger.backfill_allocations(
        store, "first", months_per_step=1, max_steps=2
    ) == [JULY, AUGUST]
    stop_at_insert()
    with pytest.raises(InterruptedError):
        ledger.backfill_allocations(store, "first")
    monkeypatch.undo()
    assert ledger.backfill_allocations(store, "first") == [SEPTEMBER]
    assert ledger.backfill_allocations(store, "first") == []
    assert rows(store) == sorted(
        [
            *STORED_ALLOCATIONS,
            (3, 1, "60.00", "rule"),
            (3, 2, "40.00", "rule"),
            (4, 1, "60.00", "rule"),
        ]
    )


def test_manual_posting_preserves_ids_and_quarantines_invalid_lines(
    make_store, tables_of
):
    store = make_store()
    charges = [(1, "1.00"), (1, "2.00"), (1, "-3.00"), (4, "4.00"), (99, "5.00")]
    feed = [
        share_line(line_id, entry_id, 1, amount)
        for line_id, (entry_id, amount) in enumerate(charges, start=1)
    ]
    ledger.post_manual_allocations(
        store, tables_of(incoming_allocations=feed).read(ALLOCATION_FEED)
    )
    snapshot = store.snapshot()
    assert rows(store) == [
        (1, 1, "2.00", "posted"),
        *STORED_ALLOCATIONS[1:],
        (4, 1, "4.00", "posted"),
    ]
    assert values(snapshot.ledger.filter("id <= 12"), "id", "cost_entry_id") == [
        (10, 1),
        (11, 2),
        (12, 3),
    ]
    assert values(
        snapshot.read(quarantine_of(ALLOCATION_FEED)), "line_id", "reason"
    ) == [
        (3, "allocated_amount: out_of_range"),
        (5, "cost_entry_id: unknown"),
    ]


def test_manual_posting_rewrites_only_files_with_updated_rows(store_of, tables_of):
    def post_line(*fields):
        files_before = list_table_files(store, LEDGER)
        feed_df = tables_of(incoming_allocations=[share_line(1, *fields)]).read(
            ALLOCATION_FEED
        )
        ledger.post_manual_allocations(store, feed_df)
        return len(files_before - list_table_files(store, LEDGER)), len(
            list_table_files(store, LEDGER) - files_before
        )

    store = store_of(**TABLES)
    with settings(store.spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        compact(store)
    assert len(list_table_files(store, LEDGER, AUGUST)) == 2
    assert post_line(2, 2, "1.00") == (0, 1)
    assert [
        post_line(2, 1, "2.00"),
        post_line(2, 1, "2.00"),
        post_line(3, 3, "3.00"),
    ] == [(1, 1), (0, 0), (1, 1)]
    assert rows(store) == [
        STORED_ALLOCATIONS[0],
        (2, 1, "2.00", "posted"),
        (2, 2, "1.00", "posted"),
        (3, 3, "3.00", "posted"),
    ]


def test_recalculation_rewrites_only_adopted_files_spanning_multiple_periods(
    spark, tmp_path
):
    folder = tmp_path / "tables é 100%"
    for table in (CENTERS, COHORTS, ENTRIES, RULES):
        write_rows(folder / f"{table.name}.parquet", table, TABLES[table.name])
    july, august, mixed = TABLES["allocations"]
    for name, records in {
        "july": [july],
        "august": [august],
        "mixed": [mixed, share(13, 4, 1, "4.00")],
    }.items():
        write_rows(folder / "allocations.parquet" / f"{name}.parquet", LEDGER, records)
    store = Store.adopt(TableFolder(spark, str(folder)), str(tmp_path / "store"))
    assert ledger.recalculate_allocations(store, ALL_OF_AUGUST) == (2, 3)
    retained_df = store.snapshot().locate(LEDGER).filter("id <= 13")
    assert values(
        retained_df.selectExpr("id", "file LIKE '%/july.parquet' AS is_adopted")
    ) == [(10, True), (13, False)]
    assert values(store.snapshot().monthly_ledger().filter("id = 13"), "month") == [
        "2025-09-01"
    ]


def test_strict_insert_is_atomic_per_entry_and_rejects_replays(make_store, tables_of):
    store = make_store()
    charges = [
        (1, 1, "1.00"),
        (1, 2, "1.00"),
        (2, 2, "500.00"),
        (2, 3, "0.00"),
        (3, None, "-0.01"),
        (3, 9, "1.00"),
    ]
    lines = [
        share_line(i, *charge)
        for i, charge in enumerate([*charges, (4, 1, "1.00"), (None, 1, "1.00")])
    ]
    feed_df = tables_of(incoming_allocations=[*lines, *lines[-2:]]).read(
        ALLOCATION_FEED
    )
    assert values(ledger.insert_allocations_strict(store, feed_df)) == [
        (None, 2, 2, 0, 0, 0, "refused"),
        (1, 2, 0, 0, 0, 1, "refused"),
        (2, 2, 0, 0, 0, 0, "inserted"),
        (3, 2, 1, 1, 1, 0, "refused"),
        (4, 2, 0, 0, 0, 2, "refused"),
    ]
    assert values(
        store.snapshot().ledger.filter("id > 12"), "cost_entry_id", "cohort_id"
    ) == [(2, 2), (2, 3)]
    reasons = dict(
        values(
            store.snapshot().read(quarantine_of(ALLOCATION_FEED)), "line_id", "reason"
        )
    )
    assert reasons[4] == "cohort_id: not_null; allocated_amount: range"
    assert set(values(ledger.insert_allocations_strict(store, feed_df), "outcome")) == {
        "refused"
    }


def test_restore_recovers_period_and_ledger_diff_reports_changes(make_store, tables_of):
    store = make_store()
    saved = [
        share(3, 1, 2, "1.00"),
        share(4, 2, 1, "5.00", "Manual"),
        share(12, 2, 2, "0.00"),
        share(10, 3, 1, "7.00"),
    ]
    backup = tables_of(
        allocations_backup=[*saved, share(5, 3, 9, "8.00"), share(6, 99, 1, "9.00")]
    ).read(LEDGER_BACKUP)
    previous_version = store.snapshot().version
    assert ledger.restore_allocations(
        store, backup, days("2025-08-31", "2025-08-01")
    ) == (0, 0)
    assert ledger.restore_allocations(store, backup, ALL_OF_AUGUST) == (2, 2)
    old_df = store.snapshot(previous_version).ledger
    new_df = store.snapshot().ledger
    assert values(new_df, "id", "cost_entry_id", "cohort_id") == [
        (4, 2, 1),
        (10, 1, 1),
        (12, 2, 2),
    ]
    rejected_df = store.snapshot().read(quarantine_of(LEDGER_BACKUP))
    assert values(rejected_df, "id", "reason") == [
        (5, "cohort_id: foreign_key"),
        (10, "id: unique"),
    ]
    assert values(ledger_changes(old_df, new_df)) == [
        (2, 1, "changed", "5.00", "manual", "5.00", "Manual", "0.00"),
        (2, 2, "added", None, None, "0.00", "rule", "0.00"),
        (3, 3, "removed", "9.00", "manual", None, None, "-9.00"),
    ]
    assert values(ledger_changes(new_df, old_df), "change_kind", "difference")[0] == (
        "added",
        "9.00",
    )
    ledger.restore_allocations(store, backup, ALL_OF_AUGUST)
    assert values(store.snapshot().ledger) == values(new_df) and not values(
        ledger_changes(new_df, new_df)
    )


@pytest.mark.parametrize(
    "calls", [[[0, 1, 2, 3, 4]], [[2, 4], [1], [0, 3]], [[1, 3], [0], [2, 4]]]
)
def test_edits_are_independent_of_batching_and_idempotent_on_redelivery(
    store_of, tables_of, calls
):
    # Record 1 is updated, deleted and updated again. Record 2 is updated and deleted at the same timestamp.
    events = [
        ("update", 1, "01", "10"),
        ("delete", 1, "02", None),
        ("update", 1, "03", "90"),
    ]
    events += [("update", 2, "04", "5"), ("delete", 2, "04", None)]
    rule_log = []
    entry_log = []
    store = store_of(**TABLES)
    for edit_id, (kind, target_id, month, value) in enumerate(events):
        base_edit = rule_edit(edit_id, kind, edited_at=f"2025-{month}-01")
        rule_log.append(base_edit | {"rule_id": target_id, "percent": value})
        entry_fields = {"center_id": 1, "incurred_on": "2025-10-05"}
        entry_log.append(
            base_edit | entry_fields | {"cost_entry_id": target_id, "amount_usd": value}
        )

    def apply_edits(edit_ids):
        tables = tables_of(
            rule_edits=[rule_log[n] for n in edit_ids],
            entry_edits=[entry_log[n] for n in edit_ids],
        )
        rule_edit_counts = edits.reallocate_after_rule_edits(
            store, tables.read(RULE_EDITS)
        )
        return rule_edit_counts, edits.reallocate_after_entry_edits(
            store, tables.read(ENTRY_EDITS)
        )

    for edit_ids in calls:
        apply_edits(edit_ids)
    snapshot = store.snapshot()
    assert values(snapshot.rules, "id", "cohort_id", "percent") == [
        (1, 1, "90.00"),
        (3, 3, "100.00"),
    ]
    assert values(snapshot.entries, "id", "vendor", "amount_usd")[:2] == [
        (1, "vendor", "90.00"),
        (3, "vendor", "100.00"),
    ]
    assert rows(store) == [
        (1, 1, "81.00", "rule"),
        (3, 1, "90.00", "rule"),
        (4, 1, "90.00", "rule"),
    ]
    assert apply_edits(range(5)) == ((0, 0), (0, 0))
    assert values(store.snapshot().ledger) == values(snapshot.ledger)


def test_summary_refresh_includes_inserts_after_future_dated_row(store_of):
    store = store_of(
        **TABLES
        | {"allocations": [share(10, 1, 1, "55.00", created_at="2999-01-01 00:00:00")]}
    )
    summaries.refresh_cohort_monthly(store)
    ledger.apply_allocations(store, days("2025-09-01", "2025-09-01"))
    summaries.refresh_cohort_monthly(store)
    assert values(
        store.snapshot().read(summaries.COHORT_MONTHLY), "allocated_total"
    ) == ["55.00", "60.00"]


def test_rule_edits_and_reallocation_commit_atomically(
    make_store, tables_of, stop_at_insert, monkeypatch
):
    store = make_store()
    edit_log = [
        rule_edit(1, "update", rule_id=2, percent="25"),
        rule_edit(2, "UPDATE", rule_id=1, percent="1"),
        rule_edit(3, "update", rule_id=1),
    ]
    edit_log = tables_of(rule_edits=edit_log).read(RULE_EDITS)
    stop_at_insert()
    with pytest.raises(InterruptedError):
        edits.reallocate_after_rule_edits(store, edit_log)
    assert values(store.snapshot().rules, "percent") == ["40.00", "60.00", "100.00"]
    monkeypatch.undo()

    assert edits.reallocate_after_rule_edits(store, edit_log) == (1, 4)
    reallocated = [
        (entry_id, *split, "rule")
        for entry_id in (3, 4)
        for split in ((1, "60.00"), (2, "25.00"))
    ]
    assert rows(store) == [*STORED_ALLOCATIONS[:2], *reallocated]
    assert values(
        store.snapshot().read(quarantine_of(RULE_EDITS)), "edit_id", "reason"
    ) == [
        (2, "edit_kind: unknown"),
        (3, "percent: missing or out_of_range"),
    ]


def test_changing_entry_month_leaves_no_stale_rows_in_old_partition(
    make_store, tables_of
):
    store = make_store()
    edit_log = [
        rule_edit(
            1,
            "update",
            cost_entry_id=1,
            center_id=2,
            incurred_on="2025-09-09",
            amount_usd="7.00",
        ),
        rule_edit(2, "delete", cost_entry_id=2),
    ]
    assert edits.reallocate_after_entry_edits(
        store, tables_of(entry_edits=edit_log).read(ENTRY_EDITS)
    ) == (2, 1)
    snapshot = store.snapshot()
    assert snapshot.paths(ENTRIES.name, {JULY}) == [] and not list_table_files(
        store, LEDGER, JULY
    )
    assert values(snapshot.read(ENTRIES, {SEPTEMBER}), "id") == [1, 4]
    assert values(
        snapshot.monthly_ledger(),
        "cost_entry_id",
        "cohort_id",
        "allocated_amount",
        "month",
    ) == [
        (1, 3, "7.00", "2025-09-01"),
        (3, 3, "9.00", "2025-08-01"),
    ]


def test_summary_refresh_reflects_appends_and_rewrites_and_is_idempotent(make_store):
    def assert_current_after_refresh():
        summaries.refresh_cohort_monthly(store)
        snapshot = store.snapshot()
        expected_df = cohort_month_totals(with_entry(snapshot.ledger, snapshot.entries))
        summary_df = snapshot.read(summaries.COHORT_MONTHLY)
        assert values(summary_df, *expected_df.columns) == values(expected_df)
        assert sum(values(summary_df, "allocation_count")) == snapshot.ledger.count()
        return snapshot.paths(summaries.COHORT_MONTHLY.name, {JULY})

    store = make_store()
    summaries.refresh_cohort_monthly(store, before=instant(LOADED_AT))
    assert store.snapshot().read(summaries.COHORT_MONTHLY).count() == 0
    july_paths = assert_current_after_refresh()
    assert assert_current_after_refresh() == july_paths
    ledger.apply_allocations(store, ALL_OF_AUGUST)
    assert assert_current_after_refresh() == july_paths
    ledger.clear_allocations(store, ALL_OF_AUGUST)
    assert_current_after_refresh()


def test_job_sequence_preserves_constraints_and_month_partitioning(
    spark, awkward_folder
):
    tables = Workspace(spark, awkward_folder)
    store = tables.trial_store()
    load_feeds(store, tables)
    ledger.apply_allocations(store, days("0001-01-01", "9999-12-31"))
    ledger.post_manual_allocations(store, tables.read(ALLOCATION_FEED))
    edits.reallocate_after_entry_edits(store, tables.read(ENTRY_EDITS))
    edits.reallocate_after_rule_edits(store, tables.read(RULE_EDITS))
    ledger.recalculate_month_by_month(store)
    ledger.backfill_allocations(store, "all", months_per_step=100)

    snapshot = store.snapshot()
    assert set(values(store_integrity_audit(snapshot), "violations")) == {0}
    joined_df = snapshot.monthly_ledger().join(
        snapshot.entries.withColumnRenamed("id", "cost_entry_id"), "cost_entry_id"
    )
    assert joined_df.filter("NOT month <=> trunc(incurred_on, 'month')").count() == 0
    assert ledger.apply_allocations(store, days("0001-01-01", "9999-12-31")) == 0
