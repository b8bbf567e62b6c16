"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
)

from apportion.scratch import materialize
from apportion.session import get_shuffle_partitions


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group running total, including the current row, for each expression in ``sums``.

    A plain window would sort an entire group (or the entire table, if ungrouped) in one task. Instead, rows
    are range-partitioned evenly regardless of group boundaries. Each partition computes local running totals,
    and groups that span partitions add their totals from preceding partitions as an offset.

    ``order_by`` must be unique within a group, and summed values must not be null. Summing 1 gives row numbers.
    """
    if not group_by:
        return with_running_totals(
            df.withColumn("_all", lit(0)), ["_all"], order_by, sums
        ).drop("_all")

    # Range boundaries are sampled, so materialize to give both downstream plans the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    local_keys = [*group_by, "_slice"]

    # This window holds only one row per range partition of a group.
    offset_window = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*local_keys)
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select(
            struct(*local_keys).alias("_piece"),
            struct(
                *(F.sum(name).over(offset_window).alias(name) for name in sums)
            ).alias("_carried"),
        )
        .filter(col("_carried")[next(iter(sums))].isNotNull())
    )

    running_window = (
        Window.partitionBy(*local_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Hash partitioning would assign several range partitions to some tasks and none to others.
    repartitioned = partitioned.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_slice"
    )
    # Safe to broadcast: only a partition's first group can have an offset, so there are fewer offsets than partitions.
    return (
        repartitioned.withColumns(
            {name: F.sum(value).over(running_window) for name, value in sums.items()}
        )
        .join(broadcast(offsets), struct(*local_keys) == col("_piece"), "left")
        .withColumns(
            {name: col(name) + coalesce(col("_carried")[name], lit(0)) for name in sums}
        )
        .drop("_slice", "_piece", "_carried")
    )
