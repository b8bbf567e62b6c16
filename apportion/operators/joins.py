"""Joins on skewed keys, and common lookup joins."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    sequence,
    spark_partition_id,
    xxhash64,
)

from apportion.functions.dates import month_start
from apportion.session import get_shuffle_partitions, is_skew_join_enabled

# At most this many keys can each account for more than 0.1% of the rows.
MAX_SALTED_KEYS = 1000


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Equi-join on ``keys`` and an optional ``where`` condition, spreading hot keys in ``left`` across tasks.

    Adaptive query execution (AQE) broadcasts a side that is small at runtime and otherwise splits skewed
    partitions. However, it cannot split a join that shares its partitioning with an upstream or downstream
    aggregate, as happens when rows are joined to their own group totals. Adding a hash of the keys as an
    extra join key gives the join its own partitioning without changing the result.

    If AQE skew join handling is disabled, hot keys are detected in an extra pass over ``left`` and salted.
    """
    if is_skew_join_enabled(left.sparkSession) or not (
        salt_counts := _get_hot_key_salt_counts(left, keys)
    ):
        return _join_with_renamed_keys(left, right, keys, how, where)

    def get_salt_count(*key_columns: Column | str) -> Column:
        salt_count_by_hash = map_from_arrays(
            lit(list(salt_counts)), lit(list(salt_counts.values()))
        )
        return coalesce(salt_count_by_hash[xxhash64(*key_columns)], lit(1))

    cast_keys = [col(key).try_cast(left.schema[key].dataType) for key in keys]
    left = left.withColumn("_salt", spark_partition_id() % get_salt_count(*keys))
    right = right.withColumn(
        "_salt", explode(sequence(lit(0), get_salt_count(*cast_keys) - 1))
    )
    # Force a sort-merge join: the optimizer underestimates the exploded right side and might broadcast it.
    return _join_with_renamed_keys(
        left, right.hint("merge"), [*keys, "_salt"], how, where
    ).drop("_salt")


def _get_hot_key_salt_counts(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return the number of salt buckets, by key hash, for keys that exceed the target partition size."""
    counts = df.select(xxhash64(*keys).alias("hash")).rollup("hash").count()
    top_counts = dict(counts.orderBy(desc("count")).take(MAX_SALTED_KEYS + 1))
    target_size = top_counts.pop(None, 0) / get_shuffle_partitions(df.sparkSession)
    return {
        key: math.ceil(4 * count / target_size)
        for key, count in top_counts.items()
        if count > max(target_size, 100)
    }


def _join_with_renamed_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    right_keys = {key: f"_right_{key}" for key in keys}
    # Cast to the left side's key types, since equal numbers of different types hash differently.
    cast_keys = [
        col(right_keys[key]).try_cast(left.schema[key].dataType) for key in keys
    ]
    conditions = [
        xxhash64(*keys) == xxhash64(*cast_keys),
        *(col(key) == col(right_keys[key]) for key in keys),
    ]
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def with_center_name(df: DataFrame, centers: DataFrame) -> DataFrame:
    """Look up the center name by ``center_id`` and add it as ``cost_center``."""
    center_names = centers.select(
        col("id").alias("center_id"), col("name").alias("cost_center")
    )
    return skew_safe_join(df, center_names, ["center_id"])


def with_cohort(
    df: DataFrame, cohorts: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Add the given ``columns`` from ``cohorts``, joining on ``cohort_id``."""
    return skew_safe_join(
        df, cohorts.select(col("id").alias("cohort_id"), *columns), ["cohort_id"], how
    )


def with_entry(
    df: DataFrame, entries: DataFrame, *columns: Column | str, how: str = "inner"
) -> DataFrame:
    """Add the ``month`` incurred and the given ``columns`` from ``entries``, joining on ``cost_entry_id``."""
    details = entries.select(
        col("id").alias("cost_entry_id"),
        month_start("incurred_on").alias("month"),
        *columns,
    )
    return df.join(details, "cost_entry_id", how)


def with_entry_repartitioned(
    df: DataFrame, entries: DataFrame, num_partitions: int, *columns: Column | str
) -> DataFrame:
    """Apply :func:`with_entry` after repartitioning by entry id into ``num_partitions``, which AQE does not coalesce.

    This bounds the memory use of a downstream aggregate that has nearly as many groups as rows.
    """
    return with_entry(
        df.repartition(num_partitions, "cost_entry_id"),
        entries.repartition(num_partitions, "id"),
        *columns,
    )
