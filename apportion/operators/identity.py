"""Surrogate keys and load timestamps for new rows."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, datetime
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from apportion.scratch import materialize

# monotonically_increasing_id() stores the row index in this many low bits and the partition id above them.
_ROW_INDEX_BITS = 33


def get_max_id(df: DataFrame) -> int:
    """Return the maximum ``id``, floored at 0 so that subsequent ids are positive."""
    return max(df.agg(F.max("id")).first()[0] or 0, 0)


class NumberedRows(NamedTuple):
    """Materialized rows with a sequential ``id`` from 1 to ``count``."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, df: DataFrame) -> NumberedRows:
        """Materialize rows with per-partition indexes, then add partition offsets to make the ids contiguous.

        The rows are not shuffled, sorted input is numbered in order, and ids are stable across evaluations.
        """
        materialized = materialize(df.withColumn("id", monotonically_increasing_id()))
        partition_id = shiftright("id", _ROW_INDEX_BITS).cast("int")
        row_index = col("id") % (1 << _ROW_INDEX_BITS)
        row_counts = Counter(dict(materialized.groupBy(partition_id).count().collect()))
        offsets = accumulate(
            (row_counts[partition] for partition in range(max(row_counts, default=0))),
            initial=1,
        )
        first_ids = expr("array(" + ", ".join(f"{offset}L" for offset in offsets) + ")")
        return cls(
            materialized.withColumn("id", first_ids[partition_id] + row_index),
            row_counts.total(),
        )

    def after(self, last_id: int) -> DataFrame:
        return self.rows.withColumn("id", col("id") + last_id)


def assign_ids(df: DataFrame, after: int) -> DataFrame:
    """Add a contiguous ``id`` starting at ``after + 1``, in row order if the input is sorted."""
    return NumberedRows.of(df).after(after)


def stamp_created_at(df: DataFrame, created_at: datetime | None = None) -> DataFrame:
    """Add the same ``created_at`` timestamp to every row, defaulting to the time of this call."""
    return df.withColumn("created_at", lit(created_at or datetime.now(UTC)))
