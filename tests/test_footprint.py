"""Tests for job resource usage: rows per task, shuffle volume and output size."""

import re

import pyarrow.parquet as pq
import pytest

from apportion import TableFolder, session
from apportion.learning import categories
from apportion.model import ENTRIES, LEDGER
from apportion.operators import chargeback, reports
from apportion.plans.exports import export_reports, read_report
from apportion.scratch import materialize
from apportion.sources.store import Transaction
from apportion.streaming import alerts, totals
from apportion.streaming.replay import replay
from apportion.streaming.runtime import StreamJob
from tests.builders import center, cohort, entry, share
from tests.support import (
    LARGE_TABLE_CONF,
    get_final_plan,
    get_physical_plan,
    settings,
    values,
)

ROWS_PER_TASK = 200


@pytest.fixture
def tables(spark, tables_of, monkeypatch):
    """Yield tables of 1,000 entries with two allocations each, well above the per-task row limit."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    with settings(
        spark,
        LARGE_TABLE_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "true"},
    ):
        yield tables_of(
            cost_centers=[center(1)],
            program_cohorts=[cohort(0), cohort(1, region="south")],
            cost_entries=[entry(id) for id in range(1000)],
            allocations=[share(id, id // 2, id % 2, "1.00") for id in range(2000)],
        )


def min_tasks_per_shuffle(key: str, plan: str) -> list[int]:
    """Return the minimum task count after AQE coalescing for each shuffle whose partition keys include ``key``."""
    exchanges = re.findall(
        rf"Exchange hashpartitioning\([^)]*\b{key}#[^)]*, (\d+)\), (\w+)", plan
    )
    return [
        int(num_partitions) if origin == "REPARTITION_BY_NUM" else 1
        for num_partitions, origin in exchanges
    ]


def tasks_needed(tables: TableFolder) -> float:
    return tables.ledger.count() / ROWS_PER_TASK


def test_rollup_distinct_count_limits_rows_per_task(tables):
    rollup_df = chargeback.program_region_rollup(
        tables.ledger, tables.entries, tables.cohorts
    )
    assert min(
        min_tasks_per_shuffle("cost_entry_id", get_final_plan(rollup_df))
    ) >= tasks_needed(tables)
    assert values(rollup_df, "entry_count") == [1000] * 12


def test_category_vote_aggregation_limits_rows_per_task(tables):
    predictions_df = categories.predict_category(tables.entries, tables.entries)
    plan = get_physical_plan(predictions_df)
    assert min(min_tasks_per_shuffle("cost_entry_id", plan)) >= tasks_needed(tables)
    assert "SortMergeJoin" not in plan
    assert values(predictions_df, "predicted_category") == ["travel"] * 1000


@pytest.mark.parametrize("chosen", [None, "gzip"])
def test_parquet_codec_defaults_to_zstd_unless_set_in_session(
    spark, store_of, tmp_path, chosen
):
    store = store_of(cost_centers=[center(1)], cost_entries=[entry(1)])
    output_dir = str(tmp_path / "reports")
    with settings(
        spark, {"spark.sql.parquet.compression.codec": chosen} if chosen else {}
    ):
        with store.transaction() as txn:
            stored_df = txn.replace(ENTRIES, txn.entries)
        export_reports(store.snapshot(), output_dir)
        written_dfs = (
            stored_df,
            materialize(stored_df),
            read_report(spark, output_dir, "allocation_gaps"),
        )
    for df in written_dfs:
        footers = [pq.read_metadata(path) for path in df.inputFiles()]
        codecs = {
            footer.row_group(0).column(0).compression.lower()
            for footer in footers
            if footer.num_rows
        }
        assert codecs == {chosen or "zstd"}


def test_standard_reports_scan_ledger_once_and_charge_cohorts_regardless_of_center(
    tables_of, monkeypatch
):
    tables = tables_of(
        cost_centers=[center(1), center(1, "same id")],
        program_cohorts=[cohort(1)],
        cost_entries=[entry(1), entry(2, center_id=9)],
        allocations=[share(1, 1, 1, "1.00"), share(2, 2, 1, "10.00")],
    )
    input_files = []
    monkeypatch.setattr(
        reports,
        "materialize",
        lambda df: input_files.extend(df.inputFiles()) or materialize(df),
    )
    report_dfs = reports.standard_reports(tables)
    assert sum(path.endswith("allocations.parquet") for path in input_files) == 1
    assert values(report_dfs["cohort_monthly"], "allocated_total") == ["11.00"]
    assert values(report_dfs["allocation_gaps"], "cost_entry_id", "cost_center") == [
        (1, "center 1"),
        (1, "same id"),
    ]


def test_duplicate_alerts_check_only_repeated_payments(
    tables_of, store_of, monkeypatch
):
    amounts = {1: "5.00", 2: "6.00", 3: "7.00", 4: "5.00"}
    payments = [
        entry(id, amount=amount, created_at=f"2025-09-0{id} 00:00:00")
        for id, amount in amounts.items()
    ]
    original_search = alerts.possible_double_payments
    searched_ids = set()

    def search_spy(df, days):
        searched_ids.update(values(df, "id"))
        return original_search(df, days)

    monkeypatch.setattr(alerts, "possible_double_payments", search_spy)
    state = replay(
        alerts.duplicate_alerts,
        tables_of(cost_entries=payments),
        [ENTRIES],
        store_of(),
        deliveries=2,
    )
    assert searched_ids == {1, 4}
    assert values(
        state.read(alerts.DUPLICATE_ALERTS),
        "cost_entry_id",
        "match_count",
        "first_match_id",
    ) == [(4, 1, 1)]


def test_stateless_replay_scales_shuffle_partitions_with_row_count(
    spark, tables, store_of
):
    key = "spark.sql.shuffle.partitions"
    partition_counts = []

    def build_spy_job(df, store):
        return StreamJob(
            "noting",
            df,
            store,
            lambda txn, _: partition_counts.append(int(txn.spark.conf.get(key))),
        )

    with settings(spark, {key: "8"}):
        spark.conf.unset(key)
        replay(build_spy_job, tables, [LEDGER], store_of())
    assert min(partition_counts) >= tasks_needed(tables)


def test_balance_upsert_deletes_only_keys_updated_by_batch(
    tables_of, store_of, monkeypatch
):
    second_batch_fields = {"created_at": "2025-02-01 00:00:00"}
    source = tables_of(
        cost_entries=[
            entry(1),
            entry(2),
            *(entry(id, **second_batch_fields) for id in (3, 4, 5)),
        ],
        allocations=[share(1, 1, 1, "100.00", **second_batch_fields)],
    )
    original_delete = Transaction.delete
    deleted_keys = []

    def delete_spy(txn, table, keys, *args, **kwargs):
        deleted_keys.extend(values(keys))
        return original_delete(txn, table, keys, *args, **kwargs)

    monkeypatch.setattr(Transaction, "delete", delete_spy)
    state = replay(
        totals.entry_status, source, [ENTRIES, LEDGER], store_of(), deliveries=2
    )
    assert deleted_keys == [1]
    assert (
        values(totals.current_statuses(state), "status")
        == ["balanced"] + ["unallocated"] * 4
    )


def test_cost_driver_aggregation_limits_rows_per_task(tables):
    cost_drivers_df = chargeback.cohort_cost_drivers(tables.ledger, tables.entries)
    assert min(
        min_tasks_per_shuffle("cost_entry_id", get_final_plan(cost_drivers_df))
    ) >= tasks_needed(tables)
    assert (
        values(cost_drivers_df, "allocated_total", "share_effect")
        == [("1000.00", "1000.00")] * 2
    )
