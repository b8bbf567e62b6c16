"""Best-fit-decreasing packing of documents into training sequences of several allowed lengths.

Pieces are processed longest first, and each is assigned to the open sequence, of any length, with the least remaining
capacity that fits it. If none fits, a new sequence is opened at the length with the lowest cost per token that can
hold the piece. Finally, each sequence is shrunk to the cheapest length that fits its contents (Friesen and Langston,
"Variable sized bin packing", 1986). Shards of many thousands of pieces are packed in parallel, which wastes about one
sequence per shard.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    flatten,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from apportion.scratch import materialize

# Training cost by sequence length: a fixed overhead, a per-token term and a quadratic attention term.
SEQUENCE_COSTS = {
    length: 128 + length + length**2 / 32_768
    for length in (512, 1024, 2048, 4096, 8192)
}
_PIECE_COLUMNS = ["doc_id", "piece", "token_start", "n_tokens"]


def pack_documents(
    lengths: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pieces_per_shard: int = 20_000,
) -> DataFrame:
    """Assign every token of the documents in ``lengths`` (``doc_id``, ``n_tokens``) to a position in a sequence.

    The keys of ``costs`` are the allowed sequence lengths. Only documents longer than the maximum are split, into
    pieces of that length plus a remainder. Returns one row per piece: ``doc_id``, ``piece``, ``token_start`` and
    ``n_tokens`` locate it in the document, and ``sequence_id``, ``offset`` and ``sequence_length`` give its placement.

    Documents with a null or non-positive length produce no pieces. Rows with a null or duplicate ID are packed
    normally, and other columns are ignored. Ties are broken by ID, so the result does not depend on row order.
    """
    max_length = _max_sequence_length(costs)
    lengths = materialize(
        lengths.select(col("doc_id").cast("long"), col("n_tokens").cast("long"))
    )
    return _pack_pieces(
        _split_into_pieces(lengths, max_length).select(_PIECE_COLUMNS),
        costs,
        pieces_per_shard,
    )


def pack_tokens(
    encoded: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pieces_per_shard: int = 20_000,
) -> DataFrame:
    """Pack ``encoded`` (``doc_id``, ``tokens``) like ``pack_documents``, and include each piece's ``tokens``.

    The result can be passed directly to ``assemble_sequences``. Rows with a null or duplicate ID keep their own tokens.
    """
    docs = encoded.select(
        col("doc_id").cast("long"),
        "tokens",
        F.size("tokens").cast("long").alias("n_tokens"),
    )
    piece_tokens = F.slice("tokens", col("token_start") + 1, col("n_tokens")).alias(
        "tokens"
    )
    # The digest breaks ties between pieces with the same ID, regardless of row order.
    keys = {"digest": xxhash64("tokens"), "row": monotonically_increasing_id()}
    pieces = materialize(
        _split_into_pieces(docs, _max_sequence_length(costs))
        .select(*_PIECE_COLUMNS, piece_tokens)
        .withColumns(keys)
    )
    # Pack by size only, so that a task does not have to hold its shard's tokens in memory.
    placements = _pack_pieces(pieces.drop("tokens"), costs, pieces_per_shard)
    return placements.join(pieces.select("row", "tokens"), "row").drop(*keys)


def _max_sequence_length(costs: Mapping[int, float]) -> int:
    if not costs or min(costs) < 1:
        raise ValueError(
            "at least one sequence length is needed, and all must be positive"
        )
    return max(costs)


def _split_into_pieces(docs: DataFrame, max_length: int) -> DataFrame:
    starts = when(
        col("n_tokens") > 0, sequence(lit(0), col("n_tokens") - 1, lit(max_length))
    )
    pieces = docs.select("*", posexplode(starts).alias("piece", "token_start"))
    return pieces.withColumn(
        "n_tokens", least(col("n_tokens") - col("token_start"), lit(max_length))
    )


def _pack_pieces(
    pieces: DataFrame, costs: Mapping[int, float], pieces_per_shard: int
) -> DataFrame:
    """Add placement columns to each piece. Pieces of equal size are ordered by their remaining columns."""
    costs, columns = dict(costs), pieces.columns
    sort_keys = [
        ("n_tokens", "descending"),
        *((name, "ascending") for name in columns if name != "n_tokens"),
    ]

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(sort_keys)
        sequence_ids, offsets, lengths = pack_best_fit(
            shard["n_tokens"].to_pylist(), costs
        )
        placements = {
            "sequence_id": (shard["shard"].to_numpy() << 32) + sequence_ids,
            "offset": offsets,
        }
        return pa.table(
            {
                **{name: shard[name] for name in columns},
                **placements,
                "sequence_length": lengths[sequence_ids],
            }
        )

    num_shards = max(math.ceil(pieces.count() / pieces_per_shard), 1)
    schema = (
        f"{pieces.schema.toDDL()}, sequence_id long, offset long, sequence_length long"
    )
    sharded = pieces.withColumn(
        "shard", pmod(xxhash64(*_PIECE_COLUMNS), lit(num_shards))
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, schema)


def pack_best_fit(
    sizes: list[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack ``sizes`` in the given order, returning each item's sequence ID and offset, and each sequence's length."""
    lengths_by_unit_cost = sorted(
        costs, key=lambda length: (costs[length] / length, -length)
    )
    lengths_by_cost = sorted(costs, key=lambda length: (costs[length], length))
    free_capacities: list[int] = []
    sequences_by_capacity: dict[int, list[int]] = defaultdict(list)
    used_tokens: list[int] = []
    sequence_ids, offsets = [], []
    for size in sizes:
        if (best_fit_index := bisect_left(free_capacities, size)) < len(
            free_capacities
        ):
            capacity = free_capacities[best_fit_index]
            sequence_id = sequences_by_capacity[capacity].pop()
            if not sequences_by_capacity[capacity]:
                del free_capacities[best_fit_index]
        else:
            capacity = next(length for length in lengths_by_unit_cost if length >= size)
            sequence_id = len(used_tokens)
            used_tokens.append(0)
        sequence_ids.append(sequence_id)
        offsets.append(used_tokens[sequence_id])
        used_tokens[sequence_id] += size
        if not sequences_by_capacity[capacity - size]:
            insort(free_capacities, capacity - size)
        sequences_by_capacity[capacity - size].append(sequence_id)
    lengths = [
        next(length for length in lengths_by_cost if length >= num_tokens)
        for num_tokens in used_tokens
    ]
    return (
        np.array(sequence_ids, np.int64),
        np.array(offsets, np.int64),
        np.array(lengths, np.int64),
    )


def fill_sequences(
    placements: DataFrame, encoded: DataFrame, pad_token_id: int
) -> DataFrame:
    """Apply the placements from ``pack_documents`` to ``encoded`` (``doc_id``, ``tokens``), whose IDs must be unique.

    See ``assemble_sequences`` for the output schema.
    """
    pieces_by_doc = placements.groupBy("doc_id").agg(
        collect_list(struct("*")).alias("pieces")
    )

    def attach_tokens(piece: Column) -> Column:
        return piece.withField(
            "tokens", F.slice("tokens", piece["token_start"] + 1, piece["n_tokens"])
        )

    pieces = (
        encoded.select("doc_id", "tokens")
        .join(pieces_by_doc, "doc_id")
        .select(inline(transform("pieces", attach_tokens)))
    )
    return assemble_sequences(pieces, pad_token_id)


def assemble_sequences(pieces: DataFrame, pad_token_id: int) -> DataFrame:
    """Concatenate the ``pieces`` from ``pack_tokens`` into sequences.

    Returns one row per ``sequence_id`` with its ``tokens``, padded to the sequence length, and the ``doc_ids`` and
    ``offsets`` of its pieces.
    """
    contents = sort_array(collect_list(struct("offset", "doc_id", "tokens"))).alias(
        "contents"
    )
    tokens = flatten("contents.tokens")
    pad_tokens = array_repeat(
        lit(pad_token_id), (col("sequence_length") - F.size(tokens)).cast("int")
    )
    return (
        pieces.groupBy("sequence_id", "sequence_length")
        .agg(contents)
        .select(
            "sequence_id",
            concat(tokens, pad_tokens),
            "contents.doc_id",
            "contents.offset",
        )
        .toDF("sequence_id", "tokens", "doc_ids", "offsets")
    )
