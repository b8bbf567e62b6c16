"""Read all of a job's inputs from a single folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apportion.functions.dates import Months
from apportion.model import STORED_TABLES, Table
from apportion.scratch import scratch_folder
from apportion.sources.store import Store
from apportion.sources.tables import TableFolder


class Workspace(TableFolder):
    """A read-only view of the stored tables and the pending feeds and edit logs in the same folder.

    If the folder is a store, the stored tables are read from its latest commit; otherwise they are plain files.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._store = Store(spark, location)
        self._committed = self._store.snapshot() if self._store.exists() else None

    def read(self, table: Table, months: Months = None) -> DataFrame:
        if self._committed and table in STORED_TABLES:
            return self._committed.read(table, months)
        return super().read(table, months)

    def monthly_ledger(self, months: Months = None) -> DataFrame:
        return (self._committed or super()).monthly_ledger(months)

    def derived_tables(self) -> dict[str, DataFrame]:
        """Return the store's tables other than the five core ones: quarantines, summaries and alerts."""
        if not self._committed:
            return {}
        names = self._committed.folders.keys() - {table.name for table in STORED_TABLES}
        return {
            name: self.spark.read.parquet(*paths)
            for name in names
            if (paths := self._committed.paths(name))
        }

    def trial_store(self) -> Store:
        """Create a writable scratch store from these tables without copying data."""
        location = scratch_folder(self.spark, "store")
        return (
            self._store.branch(location)
            if self._committed
            else Store.adopt(self, location)
        )
