"""Render conversations with a chat template and compute the spans included in the training loss.

A turn is rendered as ``<|im_start|>``, the role, a newline, the text, ``<|im_end|>`` and a newline. To prevent special
token injection, an extra backslash is inserted wherever the text has ``<`` and ``|`` separated by zero or more
backslashes. Roles are percent-encoded. Both escapes are reversible.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from urllib.parse import unquote_plus

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    url_encode,
    xxhash64,
)

from apportion.llm.arrays import (
    batch_slices,
    list_offsets,
    lengths_to_offsets,
    concat_ranges,
    make_span_array,
)
from apportion.llm.frames import SPANS, split_by_ids
from apportion.llm.text import BATCH_BYTES, flatten_bytes
from apportion.scratch import materialize

TURNS_PER_PART = 1024
TURN_START = "<|im_start|>"
ROLE_END = "\n"
TURN_END = "<|im_end|>\n"
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?){ROLE_END}(.*?){re.escape(TURN_END)}", re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"<\\(\\*+)\|")


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply the chat template to ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), ignoring other columns.

    Returns ``conv_id``, ``part``, ``formatted`` and ``loss_spans``, the character spans of ``formatted`` containing
    text from ``loss_roles``. Each conversation produces one row, unless it has turn numbers outside
    ``[0, turns_per_part)`` or more than ``turns_per_part`` turns. In that case, concatenating its rows in ``part``
    order gives the full conversation, so no conversation has to fit in memory.

    Null roles and texts are treated as empty. Null turn numbers sort last, and ties are broken by role, then text.
    Duplicate rows are preserved. Rows with a null ``conv_id`` form one conversation.
    """
    part_index = _part_index(turns_per_part)
    normalized = turns.select(
        "conv_id",
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    turn_window = Window.partitionBy("conv_id", "section").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    numbered = normalized.withColumn("section", part_index).withColumn(
        "place", row_number().over(turn_window) - 1
    )

    turn_struct = struct(
        "place",
        url_encode("role").alias("role"),
        regexp_replace("text", r"<(\\*+)\|", r"<\\$1|").alias("text"),
        col("role").isin(*loss_roles).alias("in_loss"),
    )
    parts = numbered.groupBy(
        "conv_id", "section", floor(col("place") / turns_per_part).alias("piece")
    )
    parts = parts.agg(sort_array(collect_list(turn_struct)).alias("turns"))
    schema = f"conv_id {dict(turns.dtypes)['conv_id']}, part array<long>, formatted string, loss_spans {SPANS}"
    return parts.select(
        "conv_id", array("section", "piece").alias("part"), "turns"
    ).mapInArrow(_render_batches, schema)


def split_long_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> tuple[DataFrame, DataFrame]:
    """Split ``turns`` into conversations that may span multiple parts and those guaranteed to render as one row.

    The split only reads ids and turn numbers. Rows with a null ``conv_id`` stay together.
    """
    key = xxhash64("conv_id")
    part_index = _part_index(turns_per_part)
    is_multipart = (count("*") > turns_per_part) | (
        F.min(part_index) < F.max(part_index)
    )
    conversations = (
        turns.select(key.alias("key"), "turn")
        .groupBy("key")
        .agg(is_multipart.alias("in_parts"))
    )
    return split_by_ids(
        turns, key, materialize(conversations.filter("in_parts").select("key"))
    )


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation back into ``(role, text)`` pairs."""
    return [
        (unquote_plus(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"<\1|", text)


def _part_index(turns_per_part: int) -> Column:
    return call_function(
        "div", coalesce(col("turn").cast("long"), lit(2**63 - 1)), lit(turns_per_part)
    )


def _render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns = batch["turns"].flatten()
        row_offsets = list_offsets(batch["turns"])
        segments = [
            TURN_START,
            turns.field("role"),
            ROLE_END,
            turns.field("text"),
            TURN_END,
        ]

        byte_offsets = _segment_offsets(segments, pc.binary_length, len(turns))
        buffer = pa.allocate_buffer(byte_offsets[-1])
        for i, segment in enumerate(segments):
            _scatter_segment(
                segment,
                byte_offsets[i : -1 : len(segments)],
                np.frombuffer(buffer, np.uint8),
            )
        formatted = pa.LargeStringArray.from_buffers(
            len(batch), pa.py_buffer(byte_offsets[row_offsets * len(segments)]), buffer
        )

        char_offsets = _segment_offsets(segments, pc.utf8_length, len(turns))
        loss_turns = np.flatnonzero(
            turns.field("in_loss").to_numpy(zero_copy_only=False)
        )
        row_starts = char_offsets[
            np.repeat(row_offsets[:-1], np.diff(row_offsets))[loss_turns]
            * len(segments)
        ]
        starts, ends = (
            char_offsets[loss_turns * len(segments) + boundary] - row_starts
            for boundary in (3, 4)
        )
        loss_spans = make_span_array(
            np.searchsorted(loss_turns, row_offsets), starts, ends
        )
        columns = [
            batch["conv_id"],
            batch["part"],
            formatted.cast(pa.string()),
            loss_spans,
        ]
        yield pa.record_batch(columns, ["conv_id", "part", "formatted", "loss_spans"])


def _segment_offsets(
    segments: list[str | pa.Array], length_fn: Callable, num_turns: int
) -> np.ndarray:
    """Return the offset of every segment of every turn, in turn order. Literal segments must be ASCII."""
    lengths = np.empty((num_turns, len(segments)), np.int64)
    for i, segment in enumerate(segments):
        lengths[:, i] = (
            len(segment) if isinstance(segment, str) else length_fn(segment).to_numpy()
        )
    return lengths_to_offsets(lengths.ravel())


def _scatter_segment(
    segment: str | pa.Array, output_offsets: np.ndarray, output: np.ndarray
) -> None:
    """Copy one segment of every turn into ``output``. Indices use 8x the data's memory, so they are built in batches."""
    if isinstance(segment, str):
        output[output_offsets[:, None] + np.arange(len(segment))] = np.frombuffer(
            segment.encode(), np.uint8
        )
        return
    data, offsets = flatten_bytes(segment)
    lengths = np.diff(offsets)
    for rows in batch_slices(lengths, BATCH_BYTES):
        output[concat_ranges(output_offsets[rows], lengths[rows])] = data[
            offsets[rows.start] : offsets[rows.stop]
        ]
