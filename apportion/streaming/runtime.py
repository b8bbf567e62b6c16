"""Shared streaming runtime: a file source and a sink that makes one commit per micro-batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from apportion.errors import StoreError
from apportion.model import Table
from apportion.scratch import materialize, scratch_scope
from apportion.session import defaults
from apportion.sources.store import Store, Transaction

# State per center and month can outgrow the heap, so use RocksDB unless the session overrides it.
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, table: Table, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the table's declared schema."""
    # By default Spark ignores files more than a week older than the newest one, even if they have just arrived.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(table.schema).parquet(folder)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that writes each micro-batch of ``rows`` to a store exactly once, using ``merge``.

    The batch id is committed atomically with the data. If the job stops between that commit and Spark's
    checkpoint commit, the replayed batch is recognized by its id and is not written again.

    If ``rows`` is a stateful aggregation (``keeps_state``), evaluating a batch updates the state, and the stream
    runs without adaptive query execution. Each batch is therefore materialized once to a scratch table, which
    ``merge`` reads in the regular session.
    """

    name: str
    rows: DataFrame
    store: Store
    merge: Callable[[Transaction, DataFrame], None]
    keeps_state: bool = False

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as "1 minute". If unset, process available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.rows.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.store.location}/_streams/{self.name}")
            .foreachBatch(self._commit_batch)
            .trigger(**trigger)
        )
        with defaults(self.rows.sparkSession, ROCKSDB_STATE_CONF):
            return writer.start()

    def catch_up(self) -> None:
        self.start().awaitTermination()

    def _commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        mark_key = f"stream.{self.name}"
        query_id = self.store.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        stored_query_id, last_batch_id = self.store.snapshot().marks.get(
            mark_key, (query_id, -1)
        )
        if stored_query_id != query_id:
            raise StoreError(
                f"the checkpoint of {self.name} is not the one that this store was written with"
            )
        with scratch_scope():
            if self.keeps_state:
                batch_df = materialize(batch_df, self.store.spark)
            if batch_id > last_batch_id:
                with self.store.transaction() as txn:
                    self.merge(txn, batch_df)
                    txn.marks[mark_key] = (query_id, batch_id)
