"""Tests for store commits, ID assignment, monthly partitioning and scratch folders."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from apportion import Store, TableFolder
from apportion.errors import (
    ApportionError,
    ConstraintViolationError,
    MissingTableError,
    SchemaMismatchError,
    StoreError,
)
from apportion.model import (
    CENTERS,
    ENTRIES,
    LEDGER,
    MONTHLY_LEDGER,
    STORED_TABLES,
    ENTRIES_WITH_LINEAGE,
)
from apportion.plans.ledger import write_ledger
from apportion.plans.runs import compact
from apportion.queries.loading import assign_ids_and_load_time, read_tables
from apportion.scratch import scratch_folder, scratch_scope
from apportion.sources.files import SharedPath
from apportion.sources.store import COMPACTION_THRESHOLD
from apportion.sources.tables import read_table
from tests.builders import center, cohort, entry, instant, share, write_rows
from tests.support import values

JULY, AUGUST = date(2025, 7, 1), date(2025, 8, 1)
TWO_MONTH_TABLES = {
    "cost_centers": [center(1)],
    "program_cohorts": [cohort(1), cohort(2)],
    "cost_entries": [entry(1, "2025-07-31"), entry(2, "2025-08-01")],
    "allocations": [share(7, 1, 1, "1.00"), share(2**40, 2, 1, "2.00")],
}


def to_local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def make_centers(spark, count):
    ids_df = spark.range(0, count, numPartitions=4)
    return ids_df.selectExpr(
        "string(id) AS name", "'finance' AS owner", "NULL AS notes"
    )


def test_create_initializes_all_tables_and_preserves_existing_rows(spark, tmp_path):
    store = Store.create(spark, str(tmp_path))
    for table in STORED_TABLES:
        assert store.snapshot().read(table).schema == table.schema
    with store.transaction() as txn:
        txn.insert(CENTERS, make_centers(spark, 3))
    assert Store.create(spark, str(tmp_path)).snapshot().centers.count() == 3


def test_missing_location_store_or_table_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(StoreError, match="required"):
        Store(spark, "")
    with pytest.raises(StoreError, match="no store"):
        Store(spark, str(tmp_path)).snapshot()
    with pytest.raises(MissingTableError, match="cost_entries"):
        TableFolder(spark, str(tmp_path)).read(ENTRIES)


def test_read_table_rejects_missing_columns_and_type_mismatches(
    spark, tables_of, tmp_path
):
    path = str(tmp_path / "broken")
    tables_of(**TWO_MONTH_TABLES).entries.drop("vendor").withColumn(
        "amount_usd", lit(1.5)
    ).write.parquet(path)
    with pytest.raises(
        SchemaMismatchError, match="vendor is missing.*amount_usd is double"
    ):
        read_table(spark, ENTRIES, path)


@pytest.mark.parametrize(
    "fault", ["amount_usd", "description", "created_at", "type", None]
)
def test_schema_is_validated_for_every_part_file(spark, tables_of, tmp_path, fault):
    source_dir = Path(tables_of(**TWO_MONTH_TABLES).location)
    table_dir = tmp_path / "a copy" / "cost_entries.parquet"
    shutil.copytree(source_dir, table_dir.parent, ignore=lambda *_: [table_dir.name])
    for i in range(3):
        write_rows(
            table_dir / f"{i}.parquet", ENTRIES, [entry(i, amount="-9999999999.98")]
        )
    middle_part = pq.read_table(table_dir / "1.parquet")
    if fault is None:
        profile_df = read_tables(spark, str(table_dir.parent)).filter(
            "table_name = 'cost_entries'"
        )
        assert set(values(profile_df, "row_count")) == {3}
        return
    invalid_part = (
        middle_part.set_column(0, "id", [["text"]])
        if fault == "type"
        else middle_part.drop_columns(fault)
    )
    pq.write_table(invalid_part, table_dir / "1.parquet")
    with pytest.raises(SchemaMismatchError, match=fault):
        read_tables(spark, str(table_dir.parent))
    with pytest.raises(SchemaMismatchError, match=fault):
        Store.adopt(TableFolder(spark, str(table_dir.parent)), str(tmp_path / "store"))


def test_failed_transaction_rolls_back_all_tables(spark, store_of):
    store = store_of(**TWO_MONTH_TABLES)
    with pytest.raises(RuntimeError), store.transaction() as txn:
        txn.insert(CENTERS, make_centers(spark, 3))
        txn.truncate(LEDGER)
        assert (txn.centers.count(), txn.ledger.count()) == (4, 0)
        raise RuntimeError("stopped")
    assert (store.snapshot().centers.count(), store.snapshot().ledger.count()) == (1, 2)


def test_snapshot_is_isolated_from_later_commits(store_of):
    store = store_of(**TWO_MONTH_TABLES)
    before = store.snapshot()
    with store.transaction() as txn:
        txn.truncate(LEDGER)
    assert (before.ledger.count(), store.snapshot().ledger.count()) == (2, 0)


def test_concurrent_write_conflict_fails_later_commit(store_of):
    store = store_of(**TWO_MONTH_TABLES)
    with pytest.raises(
        StoreError, match="another writer"
    ), store.transaction() as stale_txn:
        stale_txn.truncate(CENTERS)
        with store.transaction() as concurrent_txn:
            concurrent_txn.truncate(LEDGER)
    assert (store.snapshot().centers.count(), store.snapshot().ledger.count()) == (1, 0)


def test_ids_are_contiguous_and_not_reused_after_delete(spark, store_of):
    store = store_of(cost_centers=[center(2**40)])
    with store.transaction(created_at=instant("2026-02-01 00:00:00")) as txn:
        txn.truncate(CENTERS)
        txn.insert(CENTERS, make_centers(spark, 50))
    ids = values(store.snapshot().centers, "id")
    assert (
        ids == list(range(2**40 + 1, 2**40 + 51))
        and store.snapshot().last_id(CENTERS) == ids[-1]
    )
    assert set(values(store.snapshot().centers, "created_at")) == {
        instant("2026-02-01 00:00:00")
    }


def test_task_retries_do_not_lose_or_duplicate_rows(spark, store_of):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this failure is made up for the test")

    store = store_of()
    df = make_centers(spark, 1000).withColumn("notes", lit("none"))
    with store.transaction() as txn:
        assert (
            txn.insert(CENTERS, df.mapInArrow(fail_on_first_attempt, df.schema)) == 1000
        )
    assert [
        len(set(values(store.snapshot().centers, column))) for column in ("id", "name")
    ] == [1000, 1000]


def test_assigned_ids_are_unique_and_stable(spark, awkward_folder):
    with_ids_df = assign_ids_and_load_time(spark, awkward_folder)
    ids = values(with_ids_df, "id")
    assert len(ids) == len(set(ids)) == len(set(values(with_ids_df, "line_id"))) == 500
    assert min(ids) > max(values(TableFolder(spark, awkward_folder).entries, "id"))
    assert values(with_ids_df) == values(with_ids_df.repartition(3))
    assert set(values(with_ids_df, "created_at")) == {instant("2026-02-01 00:00:00")}
    assert (
        len(
            set(
                values(
                    assign_ids_and_load_time(spark, awkward_folder, at=None),
                    "created_at",
                )
            )
        )
        == 1
    )


def test_reading_one_month_prunes_other_partitions(store_of):
    store = store_of(**TWO_MONTH_TABLES)
    compact(store)
    for table in (ENTRIES, LEDGER):
        august_df = store.snapshot().read(table, {AUGUST})
        assert august_df.count() == 1
        assert all("=2025-08-01/" in path for path in august_df.inputFiles())


def test_write_ledger_supports_append_and_replace_modes(store_of, tables_of):
    store = store_of(**TWO_MONTH_TABLES)
    new_allocations_df = tables_of(allocations=[share(2**41, 1, 2, "3.00")]).ledger
    write_ledger(store, store.snapshot().ledger, "replace")
    write_ledger(store, new_allocations_df, "append")
    assert values(store.snapshot().read(MONTHLY_LEDGER, {JULY}), "id") == [7, 2**41]
    assert store.snapshot().last_id(LEDGER) == 2**41
    write_ledger(store, new_allocations_df, "replace")
    assert values(store.snapshot().read(MONTHLY_LEDGER), "id", "month") == [
        (2**41, "2025-07-01")
    ]


@pytest.mark.parametrize(
    ("rows", "reason"),
    [
        (
            TWO_MONTH_TABLES["allocations"],
            "2 rows .id: unique; cost_entry_id, cohort_id: unique",
        ),
        ([share(7, 1, 2, "1.00")], r"\(id: unique\)"),
        ([share(8, 1, 2, "1.00"), share(9, 1, 2, "2.00")], "cohort_id: unique"),
        (
            [share(8, 1, 2, "-0.01"), share(9, 2, 2, "0.00", None)],
            "allocated_amount: range.*method: not_null",
        ),
        (
            [share(8, 3, 2, "1.00"), share(9, 2, 3, "1.00")],
            "cohort_id: foreign_key.*cost_entry_id: foreign_key",
        ),
        ([share(8, 1, 2, "-0.01")], "allocated_amount: range"),
        ([share(9, 2, 3, "1.00")], "cohort_id: foreign_key"),
    ],
)
def test_constraint_violation_rejects_entire_write(store_of, tables_of, rows, reason):
    store = store_of(**TWO_MONTH_TABLES)
    with pytest.raises(ConstraintViolationError, match=reason):
        write_ledger(store, tables_of(allocations=rows).ledger, "append")
    assert store.snapshot().version == 1


def test_small_appends_are_compacted_without_losing_columns(spark, tables_of, tmp_path):
    store = Store.create(spark, str(tmp_path / "store"))
    entry_df = tables_of(cost_entries=[entry(1)]).entries.withColumn("line_id", lit(5))
    for i in range(COMPACTION_THRESHOLD + 2):
        with store.transaction() as txn:
            txn.insert(ENTRIES if i else ENTRIES_WITH_LINEAGE, entry_df)
    snapshot = store.snapshot()
    assert (
        len(snapshot.paths(ENTRIES.name))
        == len(snapshot.paths(ENTRIES.name, {AUGUST}))
        == 3
    )
    rows_without_lineage = [
        (entry_id, None) for entry_id in range(2, COMPACTION_THRESHOLD + 3)
    ]
    assert values(snapshot.read(ENTRIES_WITH_LINEAGE), "id", "line_id") == [
        (1, 5),
        *rows_without_lineage,
    ]
    assert snapshot.last_revised(ENTRIES) == 0


def test_compaction_preserves_orphaned_ledger_rows_for_audit(store_of):
    store = store_of(**TWO_MONTH_TABLES | {"cost_entries": [entry(2)]})
    compact(store)
    assert values(store.snapshot().read(MONTHLY_LEDGER), "id", "month") == [
        (7, None),
        (2**40, "2025-08-01"),
    ]


def test_compacted_store_can_be_copied_to_new_location(spark, store_of, tmp_path):
    store = store_of(**TWO_MONTH_TABLES)
    compact(store)
    copy = Store(
        spark, str(shutil.copytree(to_local_path(store.location), tmp_path / "a copy"))
    ).snapshot()
    assert all("copy" in path for path in copy.ledger.inputFiles())
    for table in STORED_TABLES:
        assert values(copy.read(table)) == values(store.snapshot().read(table))


def test_unused_folders_excludes_referenced_and_uncommitted_folders(spark, store_of):
    store = store_of(**TWO_MONTH_TABLES)
    compact(store)
    old_center_paths = store.snapshot().paths(CENTERS.name)
    with store.transaction() as txn:
        txn.replace(CENTERS, txn.centers)
        txn.truncate(LEDGER, {JULY})
        assert store.snapshot().unused_folders() == []
    assert store.snapshot().unused_folders() == old_center_paths


def test_scratch_scope_removes_only_folders_it_created(spark, tmp_path):
    unscoped_dir = to_local_path(scratch_folder(spark, "test"))
    with scratch_scope():
        scoped_dir = to_local_path(scratch_folder(spark, "test"))
        assert scoped_dir.is_dir()
    SharedPath(spark, str(tmp_path)).remove_temporary_folder()
    assert (scoped_dir.exists(), unscoped_dir.exists(), tmp_path.exists()) == (
        False,
        True,
        True,
    )


def test_scratch_folder_requires_shared_storage_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ApportionError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")
