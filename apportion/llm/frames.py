"""DataFrame helpers shared by the operators, designed to minimize shuffling of document text."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from apportion.llm.text import BATCH_BYTES, replace_spans, text_batches

SPANS = "array<struct<start:int,end:int>>"
# Maximum number of ids to broadcast (16 MB). Larger sets use a shuffle join.
MAX_BROADCAST_IDS = 2_000_000


def apply_in_batches(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column | str,
    limit: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF, in batches of about ``limit`` bytes of the first column."""

    def process_batches(*arrays: pa.Array) -> pa.Array:
        results = [
            func(*(array[batch] for array in arrays))
            for batch in text_batches(arrays[0], limit)
        ]
        return pa.concat_arrays(results)

    return arrow_udf(process_batches, return_type)(*columns)


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns of the same name."""
    temp_col = unique_column_name(rows)
    rows = rows.withColumn(temp_col, struct)
    return rows.withColumns(
        {field: col(temp_col)[field] for field in rows.schema[temp_col].dataType.names}
    ).drop(temp_col)


def unique_column_name(rows: DataFrame, prefix: str = "_") -> str:
    return prefix + "_" * max(map(len, rows.columns))


def text_key() -> list[Column]:
    """Return a join key (``id``, ``version``) that identifies a text even if ``doc_id`` is null or duplicated."""
    text_hash = xxhash64("text")
    return [
        coalesce(col("doc_id").cast("long"), text_hash).alias("id"),
        text_hash.alias("version"),
    ]


def total_text_bytes(rows: DataFrame) -> int:
    return rows.agg(F.sum(octet_length("text"))).first()[0] or 0


def shard_count(rows: DataFrame, total: float, shard_size: int) -> int:
    """Return the number of ``shard_size`` shards needed for ``total``, but at least enough to use every core."""
    return max(
        math.ceil(total / shard_size), rows.sparkSession.sparkContext.defaultParallelism
    )


def sample_by_hash(rows: DataFrame, size: int, *columns: str) -> DataFrame:
    """Sample about ``size`` rows (never more) with the lowest hash of ``columns``, or all rows if they fit.

    Most rows are filtered out map-side, so the data that tasks emit does not grow with the number of tasks.
    """
    row_hash = xxhash64(*columns)
    fraction = (1.2 * size + 100) / max(rows.count(), 1)
    return (
        rows.filter(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(size)
    )


def split_by_ids(
    rows: DataFrame, row_id: Column, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with ``row_id`` in ``ids`` and the rest. Materialize ``ids`` first, as it is counted."""
    id_col = unique_column_name(rows)
    ids = ids.toDF(id_col)
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = broadcast(ids)
    return rows.join(ids, row_id == col(id_col), "left_semi"), rows.join(
        ids, row_id == col(id_col), "left_anti"
    )


def join_annotations(
    rows: DataFrame, key: Sequence[Column], notes: DataFrame
) -> DataFrame:
    """Left join the last column of the materialized ``notes`` onto ``rows``, matching its other columns to ``key``.

    Unmatched rows get null. If the ids are small enough to broadcast, these rows are split off first to avoid a shuffle.
    """
    annotation_field = notes.schema[-1]
    temp_col = unique_column_name(rows)
    key_names = [unique_column_name(rows, name) for name in notes.columns[:-1]]
    condition = [
        key_col == col(name) for key_col, name in zip(key, key_names, strict=True)
    ]

    def with_annotation(df: DataFrame) -> DataFrame:
        joined = df.join(notes.toDF(*key_names, temp_col), condition, "left")
        return joined.withColumn(annotation_field.name, col(temp_col)).drop(
            *key_names, temp_col
        )

    if notes.count() > MAX_BROADCAST_IDS:
        return with_annotation(rows)
    matched, unmatched = split_by_ids(rows, key[0], notes.select(notes.columns[0]))
    return with_annotation(matched).union(
        unmatched.withColumn(
            annotation_field.name, lit(None).cast(annotation_field.dataType)
        )
    )


def remove_spans(text: Column | str, spans: Column | str) -> Column:
    """Remove the sorted character ``spans`` from ``text``. Nulls are preserved."""
    return apply_in_batches(
        lambda texts, batch_spans: replace_spans(texts, batch_spans, lambda span: ""),
        "string",
        text,
        spans,
    )
