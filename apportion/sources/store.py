"""Parquet table store with atomic multi-table commits.

Spark writes every change to a new folder. A versioned commit file then lists the folders that make up
each table, and readers use the highest version. A job that fails before committing has no visible
effect, and files are never overwritten::

    <store>/_commits/0000000003.json
    <store>/cost_centers/<write>/part-*.parquet
    <store>/allocations/<write>/for_month=2025-08-01/part-*.parquet
"""

from __future__ import annotations

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import partial
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from apportion.concurrency import run_concurrently
from apportion.errors import MissingTableError, StoreError
from apportion.functions.dates import Months, month_start
from apportion.model import LEDGER, MONTHLY_LEDGER, STORED_TABLES, TEXT, Table
from apportion.operators.identity import NumberedRows, get_max_id, stamp_created_at
from apportion.operators.joins import skew_safe_join, with_entry
from apportion.sources.files import SharedPath, write_parquet
from apportion.sources.tables import TableFolder, TableSource, create_local_df

MONTH_PARTITION_COLUMN = "for_month"

# Once a month partition has this many small folders of similar size, they are compacted into one.
COMPACTION_THRESHOLD = 8
SMALL_FOLDER_BYTES = 512 << 20


def collect_distinct_months(rows: DataFrame, date_column: str) -> set[date]:
    """Return the distinct months in a date column. Cardinality is low enough to collect to the driver."""
    return {
        month for (month,) in rows.select(month_start(date_column)).distinct().collect()
    }


class ScanBounds(NamedTuple):
    """The months and id range of a DataFrame, used to prune scans for related rows in the store.

    Ids mostly increase over time, so for recent rows Parquet statistics allow nearly all files to be skipped.
    """

    months: Months
    lowest: int | None
    highest: int | None

    @classmethod
    def of(
        cls, rows: DataFrame, id_column: str, date_column: str | None = None
    ) -> ScanBounds:
        months = collect_set(month_start(date_column)) if date_column else lit(None)
        return cls(*rows.agg(months, F.min(id_column), F.max(id_column)).first())

    def covers(self, id_column: str) -> Column:
        return col(id_column).between(self.lowest, self.highest)

    def read(self, source: TableSource, table: Table, id_column: str) -> DataFrame:
        return source.read(table, self.months).filter(self.covers(id_column))


class Folder(NamedTuple):
    """A folder or single data file of a table. If ``month`` is unset, it may contain rows from any month.

    ``size`` is set for folders written by the store.
    """

    path: str
    month: str | None = None
    size: int | None = None

    def under(self, store_location: str) -> str:
        """Return the full path. Managed folders are relative to the store; adopted ones are external."""
        return self.path if ":/" in self.path else f"{store_location}/{self.path}"

    def may_hold(self, months: Months) -> bool:
        if months is None:
            return True
        return (
            bool(months)
            if self.month is None
            else date.fromisoformat(self.month) in months
        )


class Snapshot(TableSource):
    """A committed version of a store, isolated from later commits.

    ``marks`` holds small JSON metadata values committed atomically with the data, such as job progress.
    """

    def __init__(self, store: Store, version: int, commit: dict[str, Any]):
        self.spark = store.spark
        self.location = store.location
        self.version = version
        self.folders = {
            name: [Folder(*part) for part in parts]
            for name, parts in commit["tables"].items()
        }
        self.marks: dict[str, Any] = commit["marks"]

    def paths(self, name: str, months: Months = None) -> list[str]:
        """Return the data paths of a table, optionally pruned to ``months``."""
        return [
            folder.under(self.location)
            for folder in self.folders.get(name, [])
            if folder.may_hold(months)
        ]

    def read(self, table: Table, months: Months = None) -> DataFrame:
        """Read all rows from the folders that may contain any of ``months``, pruning the other folders."""
        return self._scan(table, self.paths(table.name, months))

    def monthly_ledger(self, months: Months = None) -> DataFrame:
        """Read the ledger with each row's month. Only adopted files lack it and need a join with the entries."""
        parts = [
            folder
            for folder in self.folders.get(LEDGER.name, [])
            if folder.may_hold(months)
        ]
        partitioned_df = self._scan(
            MONTHLY_LEDGER,
            [folder.under(self.location) for folder in parts if folder.month],
        )
        if adopted_paths := [
            folder.under(self.location) for folder in parts if not folder.month
        ]:
            return partitioned_df.unionByName(
                with_entry(self._scan(LEDGER, adopted_paths), self.entries, how="left")
            )
        return partitioned_df

    def locate(self, table: Table, months: Months = None) -> DataFrame:
        """Return ``read(table, months)`` with each row's source path in a ``file`` column."""
        file_path = (
            col("_metadata.file_path")
            if self.paths(table.name, months)
            else lit(None).cast(TEXT)
        )
        return self.read(table, months).withColumn("file", file_path)

    def last_id(self, table: Table) -> int:
        """Return the highest id the table has ever held. The value is cached after the first scan."""
        mark_key = f"{table.name}.last_id"
        if mark_key not in self.marks:
            self.marks[mark_key] = get_max_id(self.read(table))
        return self.marks[mark_key]

    def last_revised(self, table: Table) -> int:
        """Return the version of the table's last non-insert change, which cannot be detected from ids."""
        return self.marks.get(f"{table.name}.last_revised", 0)

    def unused_folders(self) -> list[str]:
        """Return the folders from earlier or failed writes that this snapshot does not reference."""
        root = SharedPath(self.spark, self.location)
        used = {
            folder.path.split(f"/{MONTH_PARTITION_COLUMN}=")[0]
            for parts in self.folders.values()
            for folder in parts
        }
        # Skip writes with a later version prefix, as their transactions may still commit.
        writes = [
            (name, write) for name in self.folders for write in (root / name).names()
        ]
        candidates = [
            f"{name}/{write}"
            for name, write in writes
            if write < f"{self.version + 1:010d}"
        ]
        return [f"{self.location}/{path}" for path in candidates if path not in used]

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, table.columns, [])
        return self.spark.read.schema(table.schema).parquet(*paths)


class Transaction(Snapshot):
    """The pending next version of a store. It reads its own writes; other readers see them after the commit."""

    def __init__(
        self, store: Store, version: int, commit: dict[str, Any], created_at: datetime
    ):
        super().__init__(store, version, commit)
        self.created_at = created_at
        self._grown: dict[str, Table] = {}

    def insert(self, table: Table, rows: DataFrame | NumberedRows) -> int:
        """Append rows with the next sequential ids and the transaction's load timestamp. Return the row count."""
        if not isinstance(rows, NumberedRows):
            rows, _ = run_concurrently(
                self.spark, partial(stage, table, rows), partial(self.last_id, table)
            )
        if rows.count:
            self._write(
                table,
                stamp_created_at(rows.after(self.last_id(table)), self.created_at),
            )
            self.marks[f"{table.name}.last_id"] += rows.count
        return rows.count

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows unchanged, preserving their ids. Return a DataFrame over the written files."""
        written_df = self._write(table, _repartition_for_write(table, rows))
        self.marks[f"{table.name}.last_revised"] = self.version
        if "id" in table.columns:
            self.marks[f"{table.name}.last_id"] = max(
                self.last_id(table), get_max_id(written_df)
            )
        return written_df

    def replace(
        self, table: Table, rows: DataFrame, months: Months = None
    ) -> DataFrame:
        """Replace all rows in ``read(table, months)`` with ``rows``. Return a DataFrame over the written files."""
        self.truncate(table, months)
        return self.append(table, rows)

    def truncate(self, table: Table, months: Months = None) -> None:
        """Remove all rows in ``read(table, months)`` from the table. Their ids are never reused."""
        self._keep_only(
            table,
            [
                folder
                for folder in self.folders.get(table.name, [])
                if not folder.may_hold(months)
            ],
        )

    def delete(
        self,
        table: Table,
        keys: DataFrame,
        months: Months = None,
        where: Column | None = None,
    ) -> int:
        """Delete the rows that match ``keys`` on all of its columns. Return the number of rows deleted.

        ``months`` and ``where`` prune the scan. Files with no matches are untouched, fully matched files are
        dropped from the table, and only partially matched files are rewritten.
        """
        if not self.paths(table.name, months):
            return 0
        df = self.locate(table, months)
        matched_df = skew_safe_join(
            df if where is None else df.filter(where), keys, keys.columns, "left_semi"
        )
        match_counts, _ = run_concurrently(
            self.spark,
            matched_df.groupBy("file").count().collect,
            partial(self._pin_last_id, table),
        )
        if not (match_counts := dict(match_counts)):
            return 0
        row_counts = (
            self._scan(table, list(map(unquote, match_counts)))
            .groupBy("_metadata.file_path")
            .count()
            .collect()
        )
        self._release(
            table,
            [file for file, row_count in row_counts if row_count == match_counts[file]],
        )
        files_to_rewrite = [
            file for file, row_count in row_counts if row_count > match_counts[file]
        ]
        self.rewrite(
            table,
            files_to_rewrite,
            lambda file_df: skew_safe_join(file_df, keys, keys.columns, "left_anti"),
        )
        return sum(match_counts.values())

    def rewrite(
        self,
        table: Table,
        files: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite ``files`` by applying ``transform`` to their rows. Paths are as returned by :meth:`locate`."""
        if files:
            self._release(table, files)
            self._write(
                table,
                _repartition_for_write(
                    table, transform(self._scan(table, list(map(unquote, files))))
                ),
            )

    def merge_small_folders(self) -> None:
        """Compact small folders in the tables this transaction wrote to. Each row is rewritten a few times at most."""
        for name, table in list(self._grown.items()):
            size_tiers = defaultdict(list)
            for folder in self.folders[name]:
                if folder.size is not None and folder.size < SMALL_FOLDER_BYTES:
                    size_tiers[
                        folder.month,
                        int(math.log(1 + (folder.size >> 20), COMPACTION_THRESHOLD)),
                    ].append(folder)
            if to_compact := {
                folder
                for tier in size_tiers.values()
                if len(tier) >= COMPACTION_THRESHOLD
                for folder in tier
            }:
                # Merge schemas, as other writers may have added columns that this writer does not declare.
                df = self.spark.read.parquet(
                    *(folder.under(self.location) for folder in to_compact),
                    mergeSchema=True,
                )
                merged_table = replace(
                    table, columns={field.name: field.dataType for field in df.schema}
                )
                self.folders[name] = [
                    folder for folder in self.folders[name] if folder not in to_compact
                ]
                self._write(
                    merged_table,
                    _repartition_for_write(merged_table, df.hint("rebalance")),
                )

    def _release(self, table: Table, files: Collection[str]) -> None:
        """Drop files from a table. The remaining files in their folders are then tracked individually."""
        removed_files = set(map(unquote, files))
        parents = {file.rpartition("/")[0] for file in removed_files}
        parts = []
        for folder in self.folders[table.name]:
            if folder.under(self.location) in parents:
                names = SharedPath(self.spark, folder.under(self.location)).names()
                parts += [
                    Folder(f"{folder.path}/{name}", folder.month)
                    for name in names
                    if name[0] not in "._"
                ]
            else:
                parts.append(folder)
        remaining_parts = [
            part for part in parts if part.under(self.location) not in removed_files
        ]
        if len(parts) - len(remaining_parts) != len(removed_files):
            raise StoreError(
                f"{table.name} has files in nested folders; compact the store first"
            )
        self._keep_only(table, remaining_parts)

    def _pin_last_id(self, table: Table) -> None:
        """Record the highest id before its row can be deleted."""
        if "id" in table.columns:
            self.last_id(table)

    def _keep_only(self, table: Table, folders: list[Folder]) -> None:
        self._pin_last_id(table)
        self.folders[table.name] = folders
        self.marks[f"{table.name}.last_revised"] = self.version

    def _write(self, table: Table, rows: DataFrame) -> DataFrame:
        path = f"{table.name}/{self.version:010d}-{uuid.uuid4().hex[:12]}"
        columns = [col(name).cast(dtype) for name, dtype in table.columns.items()]
        if table.month_from:
            write_parquet(
                rows.select(*columns, MONTH_PARTITION_COLUMN),
                f"{self.location}/{path}",
                folder_per=[MONTH_PARTITION_COLUMN],
            )
            written = self._month_folders(path)
        else:
            write_parquet(rows.select(*columns), f"{self.location}/{path}")
            written = [Folder(path)]
        sized = [
            folder._replace(
                size=SharedPath(self.spark, folder.under(self.location)).size()
            )
            for folder in written
        ]
        self.folders.setdefault(table.name, []).extend(sized)
        self._grown[table.name] = table
        return self._scan(table, [folder.under(self.location) for folder in written])

    def _month_folders(self, path: str) -> list[Folder]:
        folders = []
        for name in SharedPath(self.spark, f"{self.location}/{path}").names():
            column, _, month = name.partition("=")
            if column == MONTH_PARTITION_COLUMN:
                folders.append(
                    Folder(f"{path}/{name}", month if month[0].isdigit() else None)
                )
        return folders


def stage(table: Table, rows: DataFrame) -> NumberedRows:
    """Precompute rows for :meth:`Transaction.insert`, so this can overlap with other work in the transaction."""
    values_df = rows.select(
        *(name for name in table.columns if name not in ("id", "created_at"))
    )
    return NumberedRows.of(_repartition_for_write(table, values_df))


def _repartition_for_write(table: Table, rows: DataFrame) -> DataFrame:
    """Rebalance and sort rows to produce well-sized files per month. Large months are split across tasks."""
    sort_columns = [table.sorted_by] if table.sorted_by else []
    if not table.month_from:
        return (
            rows.hint("rebalance", *sort_columns).sortWithinPartitions(*sort_columns)
            if sort_columns
            else rows
        )
    rows = rows.withColumn(MONTH_PARTITION_COLUMN, month_start(table.month_from)).hint(
        "rebalance", MONTH_PARTITION_COLUMN
    )
    return rows.sortWithinPartitions(MONTH_PARTITION_COLUMN, *sort_columns)


class Store:
    """A folder of tables that supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, location: str):
        if not location:
            raise StoreError("the location of a store is required")
        self.spark = spark
        self._root = SharedPath(spark, location)
        self.location = str(self._root)
        self._known_version = 0

    @classmethod
    def create(cls, spark: SparkSession, location: str) -> Store:
        """Open the store at ``location``, initializing it with five empty tables if it does not exist."""
        store = cls(spark, location)
        if not store.exists():
            store._commit(1, {table.name: [] for table in STORED_TABLES}, {})
        return store

    @classmethod
    def adopt(cls, source: TableFolder, location: str) -> Store:
        """Create a store from existing Parquet tables, which are validated but never copied or modified.

        Tables missing from ``source`` start empty.
        """
        existing_tables = source.verify(STORED_TABLES)
        if not existing_tables:
            raise MissingTableError(
                f"{source.location} has none of the stored tables as Parquet"
            )
        folders = {
            table.name: [Folder(str(source.path(table)))] for table in existing_tables
        }
        store = cls(source.spark, location)
        store._commit(1, folders, {})
        return store

    def branch(self, location: str) -> Store:
        """Create a separate store as a shallow clone of the latest snapshot, without copying data."""
        snapshot = self.snapshot()
        folders = {
            name: [
                folder._replace(path=folder.under(self.location)) for folder in parts
            ]
            for name, parts in snapshot.folders.items()
        }
        store = Store(self.spark, location)
        store._commit(1, folders, snapshot.marks)
        return store

    def exists(self) -> bool:
        return self._latest_version() > 0

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, or the latest one by default."""
        if version is None:
            return Snapshot(self, *self._latest())
        if not self._commit_file(version).exists():
            raise StoreError(f"{self.location} has no version {version}")
        return Snapshot(
            self, version, json.loads(self._commit_file(version).read_text())
        )

    @contextmanager
    def transaction(self, created_at: datetime | None = None) -> Iterator[Transaction]:
        """Commit the block's writes atomically. Nothing is committed if the block raises."""
        version, commit = self._latest()
        txn = Transaction(self, version + 1, commit, created_at or datetime.now(UTC))
        yield txn
        txn.merge_small_folders()
        self._commit(txn.version, txn.folders, txn.marks)

    def _latest_version(self) -> int:
        """Return the latest version. Streams create many commits, so list them once and then probe for newer ones."""
        version = self._known_version
        if not version:
            names = (self._root / "_commits").names()
            version = max(
                (
                    int(name.removesuffix(".json"))
                    for name in names
                    if name.endswith(".json")
                ),
                default=0,
            )
        while self._commit_file(version + 1).exists():
            version += 1
        self._known_version = version
        return version

    def _commit_file(self, version: int) -> SharedPath:
        return self._root / f"_commits/{version:010d}.json"

    def _latest(self) -> tuple[int, dict[str, Any]]:
        version = self._latest_version()
        if not version:
            raise StoreError(f"there is no store at {self.location}")
        return version, json.loads(self._commit_file(version).read_text())

    def _commit(
        self, version: int, folders: dict[str, list[Folder]], marks: dict[str, Any]
    ) -> None:
        if not self._commit_file(version).publish_text(
            json.dumps({"tables": folders, "marks": marks})
        ):
            raise StoreError(
                f"{self.location} has a version {version} already, from another writer"
            )
