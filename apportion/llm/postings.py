"""Duplicate detection across billions of mostly unique keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from apportion.llm.arrays import (
    hash_to_bucket,
    flatten_values,
    make_list_array,
    mix64,
    run_offsets,
)
from apportion.llm.frames import shard_count
from apportion.llm.text import text_batches

Postings = dict[str, np.ndarray]

POSTINGS_PER_SHARD = 500_000
_TEXT_BYTES_PER_BATCH = 1 << 23


def find_duplicate_postings(
    texts: DataFrame,
    build_postings: Callable[[pa.RecordBatch], Postings],
    schema: Mapping[str, str],
    estimated_count: float,
) -> DataFrame:
    """Return one row for each posting of ``texts`` whose ``key`` occurs more than once.

    ``build_postings`` converts a batch with a ``text`` column into equal-length arrays, named and typed by ``schema``.
    ``key`` must be a long. ``estimated_count`` is the approximate total number of postings.

    Postings are shuffled as one row of arrays per (batch, shard) pair, which is much cheaper than one row per posting.
    When a key repeats within a batch, one posting goes to the key's shard and the rest, already known to be duplicates,
    are salted across shards. This limits skew, since a hot key is routed to its own shard only once per batch.
    """
    num_shards = shard_count(texts, estimated_count, POSTINGS_PER_SHARD)

    def shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_batches(batch["text"], _TEXT_BYTES_PER_BATCH)
        ):
            chunks = [
                build_postings(rows[row_slice])
                for row_slice in text_batches(rows["text"])
            ]
            yield _shard_postings(
                {
                    name: np.concatenate([chunk[name] for chunk in chunks])
                    for name in schema
                },
                num_shards,
            )

    def select_duplicates(shard: pa.Table) -> pa.Table:
        is_duplicate = (
            flatten_values(shard["repeated"])
            | _rank_occurrences(flatten_values(shard["key"]))[1]
        )
        return pa.table(
            {name: flatten_values(shard[name])[is_duplicate] for name in schema}
        )

    array_schema = ", ".join(
        f"{name} array<{data_type}>"
        for name, data_type in {**schema, "repeated": "boolean"}.items()
    )
    # A posting's shard depends on its batch, so sort to ensure that a retried task forms the same batches.
    sharded = texts.sortWithinPartitions(*texts.columns).mapInArrow(
        shard_batches, f"shard long, {array_schema}"
    )
    return sharded.groupBy("shard").applyInArrow(
        select_duplicates, ", ".join(map(" ".join, schema.items()))
    )


def _rank_occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each occurrence's zero-based rank within its key, and whether that key is duplicated."""
    sort_order = np.argsort(keys)
    offsets = run_offsets(keys[sort_order])
    counts = np.diff(offsets)
    ranks = np.empty(len(keys), np.int64)
    is_duplicate = np.empty(len(keys), bool)
    ranks[sort_order] = np.arange(len(keys)) - np.repeat(offsets[:-1], counts)
    is_duplicate[sort_order] = np.repeat(counts > 1, counts)
    return ranks, is_duplicate


def _shard_postings(postings: Postings, num_shards: int) -> pa.RecordBatch:
    ranks, is_duplicate = _rank_occurrences(postings["key"])
    shard_ids = hash_to_bucket(
        mix64((postings["key"] + ranks).view(np.uint64)), num_shards
    )
    # A stable sort keeps each text's postings adjacent, which improves compression.
    sort_order = np.argsort(
        shard_ids.astype(np.min_scalar_type(num_shards)), kind="stable"
    )
    offsets = run_offsets(shard_ids[sort_order])
    list_columns = {
        name: make_list_array(offsets, values[sort_order])
        for name, values in {**postings, "repeated": is_duplicate}.items()
    }
    return pa.record_batch(
        {"shard": shard_ids[sort_order[offsets[:-1]]], **list_columns}
    )
