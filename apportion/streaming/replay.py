"""Replay historical data through a streaming job to backfill a live table or test restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql.functions import unix_micros

from apportion.model import Table
from apportion.scratch import scratch_folder
from apportion.session import defaults, estimate_partition_count
from apportion.sources.store import Snapshot, Store
from apportion.sources.tables import TableSource
from apportion.streaming.runtime import StreamJob, read_parquet_stream


def replay(
    build_job: Callable[..., StreamJob],
    source: TableSource,
    tables: Sequence[Table],
    store: Store,
    time_column: str = "created_at",
    deliveries: int = 3,
) -> Snapshot:
    """Stream every row of ``tables`` through a job unchanged, and return the resulting snapshot.

    The rows are split into ``deliveries`` time ranges with similar row counts. After each range is written, the job
    resumes from its checkpoint, processes the available data and stops, as it would under a scheduler.
    """
    folders = {table: scratch_folder(source.spark, table.name) for table in tables}
    job = build_job(
        *(
            read_parquet_stream(source.spark, table, folder)
            for table, folder in folders.items()
        ),
        store,
    )

    if job.keeps_state:
        # Each shuffle partition has its own state store, and Spark does not coalesce them.
        num_partitions = source.spark.sparkContext.defaultParallelism
    else:
        num_partitions = estimate_partition_count(
            source.spark, sum(source.read(table).count() for table in tables)
        )

    event_time = unix_micros(time_column)
    probabilities = [i / deliveries for i in range(1, deliveries)]
    boundaries = (
        source.read(tables[0])
        .select(event_time.alias("instant"))
        .approxQuantile("instant", probabilities, 0.01)
    )
    for start, stop in pairwise([float("-inf"), *boundaries, float("inf")]):
        for table, folder in folders.items():
            source.read(table).filter(
                (event_time >= start) & (event_time < stop)
            ).write.mode("append").parquet(folder)
        with defaults(
            source.spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            job.catch_up()
    return store.snapshot()
