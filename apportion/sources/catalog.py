"""A reporting copy of the five tables in a Spark catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apportion.functions.dates import Months
from apportion.model import ENTRIES, LEDGER, STORED_TABLES, Table
from apportion.sources.tables import TableSource, require_schema

_ENTRY_ID_COLUMNS = {ENTRIES: "id", LEDGER: "cost_entry_id"}


class CatalogTables(TableSource):
    """A source that reads tables by name from one database in the session's catalog."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    @classmethod
    def bucketed_copy(
        cls, source: TableSource, database: str, buckets: int
    ) -> CatalogTables:
        """Save the five tables into an existing, empty ``database``.

        Entries and ledger are bucketed identically by entry id, so their join, the most expensive step in most
        reports, needs no shuffle. This pays off when many reports run against the same finalized snapshot.
        """
        for table in STORED_TABLES:
            df = source.read(table)
            key = _ENTRY_ID_COLUMNS.get(table)
            writer = (
                df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
                if key
                else df.write
            )
            writer.saveAsTable(f"{database}.{table.name}", format="parquet")
        return cls(source.spark, database)

    def read(self, table: Table, months: Months = None) -> DataFrame:
        return require_schema(self.spark.table(f"{self.database}.{table.name}"), table)
