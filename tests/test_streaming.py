"""Tests for streaming jobs with late duplicates, out-of-order data and restarts."""

import os
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from apportion.model import (
    ENTRIES,
    ENTRY_EDITS,
    ENTRY_FEED,
    LEDGER,
    ENTRIES_WITH_LINEAGE,
    quarantine_of,
)
from apportion.plans.edits import reallocate_after_entry_edits
from apportion.plans.runs import compact
from apportion.queries import streams
from apportion.sources.workspace import Workspace
from apportion.streaming import alerts, ingest, totals
from apportion.streaming.runtime import StreamJob, read_parquet_stream
from tests.awkward import generate_edge_case_tables
from tests.builders import LOADED_AT, center, entry, entry_line, rule, share, write_rows
from tests.support import assert_matches_sql, get_physical_plan, run_sql, values

# Job name -> (job builder, input tables, result reader, reference SQL).
JOBS = {
    "load_entries": (
        ingest.load_entries,
        [ENTRY_FEED],
        lambda snapshot: snapshot.read(ENTRIES_WITH_LINEAGE).filter(
            "line_id IS NOT NULL"
        ),
        streams.STREAM_LOAD_ENTRIES_SQL,
    ),
    "apply_allocations": (
        ingest.apply_allocations,
        [ENTRIES],
        lambda snapshot: snapshot.ledger,
        streams.STREAM_APPLY_ALLOCATIONS_SQL,
    ),
    "center_monthly": (
        totals.center_monthly,
        [ENTRIES],
        lambda snapshot: snapshot.read(totals.CENTER_SPEND),
        streams.STREAM_CENTER_MONTHLY_SQL,
    ),
    "cohort_monthly": (
        totals.cohort_monthly,
        [ENTRIES],
        lambda snapshot: snapshot.read(totals.COHORT_ACCRUALS),
        streams.STREAM_COHORT_MONTHLY_SQL,
    ),
    "entry_status": (
        totals.entry_status,
        [ENTRIES, LEDGER],
        totals.current_statuses,
        streams.STREAM_ENTRY_STATUS_SQL,
    ),
    "overdue_entries": (
        alerts.overdue_entries,
        [ENTRIES, LEDGER],
        lambda snapshot: snapshot.read(alerts.OVERDUE_ALERTS),
        streams.STREAM_OVERDUE_ENTRIES_SQL,
    ),
    "duplicate_alerts": (
        alerts.duplicate_alerts,
        [ENTRIES],
        lambda snapshot: snapshot.read(alerts.DUPLICATE_ALERTS),
        streams.STREAM_DUPLICATE_ALERTS_SQL,
    ),
}


class StreamingHarness:
    """Run a streaming job against Parquet files written to per-table landing folders."""

    def __init__(self, folder: Path, build_job, tables, store):
        self.folder = folder
        self.store = store
        self.deliveries = 0
        for table in tables:
            (folder / table.name).mkdir(exist_ok=True)
        self.job = build_job(
            *(
                read_parquet_stream(store.spark, table, str(folder / table.name))
                for table in tables
            ),
            store,
        )

    def put(self, table, rows):
        self.deliveries += 1
        path = self.folder / table.name / f"{self.deliveries}.parquet"
        write_rows(path, table, rows)
        return path

    def deliver(self, table, *rows):
        self.put(table, list(rows))
        self.job.catch_up()
        return self.store.snapshot()


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_with_out_of_order_rows_and_batch_replay(
    spark, awkward_folder, tmp_path, monkeypatch, name
):
    build_job, tables, read_result, reference_sql = JOBS[name]
    harness = StreamingHarness(
        tmp_path, build_job, tables, Workspace(spark, awkward_folder).trial_store()
    )
    rows_by_table = generate_edge_case_tables()
    commit_batch = StreamJob._commit_batch

    def commit_then_fail(job, batch_df, batch_id):
        commit_batch(job, batch_df, batch_id)
        raise RuntimeError("stopped between the store's commit and Spark's")

    for table in tables:
        Random(2).shuffle(rows_by_table[table.name])
    for chunk_index in range(3):
        for table in tables:
            harness.put(table, rows_by_table[table.name][chunk_index::3])
        if chunk_index == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped between"
            ):
                patch.setattr(StreamJob, "_commit_batch", commit_then_fail)
                harness.job.catch_up()
        harness.job.catch_up()

    columns = run_sql(reference_sql, awkward_folder).column_names
    assert_matches_sql(
        read_result(harness.store.snapshot()).select(*columns),
        reference_sql,
        awkward_folder,
    )


def test_late_duplicates_are_not_loaded_or_quarantined_again(
    store_of, tables_of, tmp_path
):
    store = store_of(cost_centers=[center(1)])
    harness = StreamingHarness(tmp_path, ingest.load_entries, [ENTRY_FEED], store)
    lines = [entry_line(1), entry_line(2, amount="-1"), entry_line(3)]
    snapshot = harness.deliver(ENTRY_FEED, *lines, *lines)

    entry_id = dict(values(snapshot.read(ENTRIES_WITH_LINEAGE), "line_id", "id"))[3]
    deletion = {
        "edit_id": 1,
        "cost_entry_id": entry_id,
        "edit_kind": "delete",
        "edited_at": LOADED_AT,
    }
    reallocate_after_entry_edits(
        store, tables_of(entry_edits=[deletion]).read(ENTRY_EDITS)
    )
    compact(store)

    snapshot = harness.deliver(
        ENTRY_FEED, *lines, entry_line(4, sent_at="2001-01-01 00:00:00")
    )
    assert values(snapshot.read(ENTRIES_WITH_LINEAGE), "line_id") == [1, 4]
    assert len(set(values(snapshot.entries, "id"))) == 2
    assert values(snapshot.read(quarantine_of(ENTRY_FEED)), "line_id", "reason") == [
        (2, "amount_usd: out_of_range")
    ]


def test_new_entry_and_its_allocations_are_inserted_once(store_of, tmp_path):
    store = store_of(
        cost_centers=[center(1)],
        cost_entries=[entry(1)],
        allocation_rules=[rule(1, 1, "50")],
    )
    snapshot = StreamingHarness(
        tmp_path, ingest.apply_allocations, [ENTRIES], store
    ).deliver(ENTRIES, *[entry(1), entry(9)] * 2)
    assert (
        values(snapshot.entries, "id")
        == values(snapshot.ledger, "cost_entry_id")
        == [1, 9]
    )
    assert snapshot.last_id(ENTRIES) == 9


def test_entries_violating_constraints_are_quarantined_and_not_allocated(
    store_of, tmp_path
):
    store = store_of(
        cost_centers=[center(1)],
        cost_entries=[entry(1)],
        allocation_rules=[rule(1, 1, "50")],
    )
    invalid_entries = [
        entry(1, "2025-02-02"),
        entry(2, amount="-1"),
        entry(3, center_id=9),
        entry(4, vendor=None),
    ]
    harness = StreamingHarness(tmp_path, ingest.apply_allocations, [ENTRIES], store)
    snapshot = harness.deliver(
        ENTRIES, *invalid_entries, entry(5), entry(5, amount="5.00"), entry(6)
    )
    assert (
        values(snapshot.entries, "id"),
        values(snapshot.ledger, "cost_entry_id"),
    ) == ([1, 6], [6])
    assert dict(values(snapshot.read(quarantine_of(ENTRIES)), "id", "reason")) == {
        1: "id: unique",
        2: "amount_usd: range",
        3: "center_id: foreign_key",
        4: "vendor: not_null",
        5: "id: unique",
    }


def test_only_pending_entries_are_retained_and_late_rows_still_match(
    store_of, tmp_path
):
    harness = StreamingHarness(
        tmp_path, alerts.overdue_entries, [ENTRIES, LEDGER], store_of()
    )
    harness.deliver(
        LEDGER, *(share(entry_id, entry_id, 1, "1.00") for entry_id in range(100))
    )
    harness.deliver(
        ENTRIES, *map(entry, range(50)), entry(500, created_at="2030-01-01 00:00:00")
    )
    snapshot = harness.deliver(ENTRIES, *map(entry, range(50, 101)))
    assert values(snapshot.read(alerts.AWAITED_ENTRIES), "cost_entry_id") == [500]
    assert values(snapshot.read(alerts.OVERDUE_ALERTS), "cost_entry_id") == [100]
    assert not list(tmp_path.glob("*/_streams/*/state"))


def test_payment_window_pushes_down_date_filter_and_prunes_partitions(
    store_of, tables_of, tmp_path
):
    payments = [
        entry(day, f"2025-{7 + day // 31:02}-{1 + day % 31:02}") for day in range(62)
    ]
    snapshot = StreamingHarness(
        tmp_path, alerts.duplicate_alerts, [ENTRIES], store_of()
    ).deliver(ENTRIES, *payments)
    window_df = alerts.read_payments_in_window(
        snapshot, tables_of(cost_entries=[entry(99, "2025-08-15")]).entries, days=2
    )
    assert values(window_df, "incurred_on") == [
        f"2025-08-{day}" for day in range(13, 18)
    ]
    assert "GreaterThanOrEqual(incurred_on,2025-08-13)" in get_physical_plan(window_df)
    assert all("=2025-08-01/" in path for path in window_df.inputFiles())


def test_late_file_with_old_modification_time_is_processed(store_of, tmp_path):
    harness = StreamingHarness(
        tmp_path, totals.center_monthly, [ENTRIES], store_of(cost_centers=[center(1)])
    )
    harness.deliver(ENTRIES, entry(1))
    os.utime(harness.put(ENTRIES, [entry(2)]), (1e9, 1e9))
    harness.job.catch_up()
    assert values(
        harness.store.snapshot().read(totals.CENTER_SPEND), "entry_count"
    ) == [2]


def test_entry_status_emits_only_changes_and_includes_early_ledger_rows(
    store_of, tmp_path
):
    harness = StreamingHarness(
        tmp_path, totals.entry_status, [ENTRIES, LEDGER], store_of()
    )
    assert (
        harness.deliver(LEDGER, share(1, 1, 1, "60.00"))
        .read(totals.STATUS_CHANGES)
        .count()
        == 0
    )
    harness.deliver(ENTRIES, entry(1), entry(2))
    snapshot = harness.deliver(LEDGER, share(2, 1, 2, "40.00"))
    status_changes = values(
        snapshot.read(totals.STATUS_CHANGES), "cost_entry_id", "status"
    )
    assert status_changes == [(1, "balanced"), (1, "under"), (2, "unallocated")]
    assert values(totals.current_statuses(snapshot), "cost_entry_id", "status") == [
        (1, "balanced"),
        (2, "unallocated"),
    ]


def test_overdue_alert_fires_strictly_after_deadline_and_can_be_retracted(
    store_of, tmp_path
):
    def deliver_and_get_overdue_ids(table, *rows):
        return values(
            harness.deliver(table, *rows).read(alerts.OVERDUE_ALERTS), "cost_entry_id"
        )

    harness = StreamingHarness(
        tmp_path, alerts.overdue_entries, [ENTRIES, LEDGER], store_of()
    )
    deadline = "2025-01-11 00:00:00"
    after_deadline = "2025-01-11 00:00:00.000001"
    assert (
        deliver_and_get_overdue_ids(
            ENTRIES, entry(1), entry(2), entry(3, created_at=deadline)
        )
        == []
    )
    assert deliver_and_get_overdue_ids(
        ENTRIES, entry(4, created_at=after_deadline)
    ) == [1, 2]
    assert deliver_and_get_overdue_ids(
        LEDGER,
        share(1, 1, 1, "0.00", created_at=deadline),
        share(2, 2, 1, "1.00", created_at=after_deadline),
    ) == [2]


def test_restart_fails_when_checkpoint_is_missing(store_of, tmp_path):
    store = store_of(cost_centers=[center(1)])
    StreamingHarness(tmp_path, totals.center_monthly, [ENTRIES], store).deliver(
        ENTRIES, entry(1)
    )
    without_checkpoint = StreamingHarness(
        tmp_path,
        totals.center_monthly,
        [ENTRIES],
        store.branch(str(tmp_path / "branch")),
    )
    with pytest.raises(StreamingQueryException, match="checkpoint of center_monthly"):
        without_checkpoint.deliver(ENTRIES, entry(2))
