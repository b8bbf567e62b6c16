"""Line- and paragraph-level deduplication across a corpus."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_distinct, struct

from apportion.llm.arrays import merged_spans, make_struct_array
from apportion.llm.frames import (
    SPANS,
    join_annotations,
    apply_in_batches,
    total_text_bytes,
    text_key,
    expand_struct,
)
from apportion.llm.postings import Postings, find_duplicate_postings
from apportion.llm.text import replace_spans
from apportion.operators.joins import skew_safe_join
from apportion.scratch import materialize

# Each unit includes its trailing line or paragraph break.
_UNIT_PATTERNS = {
    "line": re.compile(r"[^\n]+\n?"),
    "paragraph": re.compile(r"(?:^[^\S\n]*+\S[^\n]*\n?)+(?:[^\S\n]*\n)*", re.MULTILINE),
}
_SENTENCE_END = re.compile(r"[.!?][^\w\s]{0,3}\s+|[。！？]\s*")
_DIGEST_COLUMNS = ["key", "check"]
_POSTING_SCHEMA = dict.fromkeys([*_DIGEST_COLUMNS, "id", "version"], "long")
_POSTING_SCHEMA |= {
    "unnamed": "boolean",
    "short": "boolean",
    "start": "int",
    "end": "int",
    "lead": "int",
}

# (normalized text of a unit or run, segment start, segment end, offset of the segment within the unit or run)
TextSpan = tuple[str, int, int, int]


def remove_repeated_units(
    docs: DataFrame,
    unit: str = "line",
    min_chars: int = 40,
    rank: Column | None = None,
    sentences: bool = True,
    min_documents: int = 5,
) -> DataFrame:
    """Deduplicate the corpus by ``line`` or ``paragraph``, keeping the first occurrence of each.

    Units are compared after case, whitespace and Unicode (NFKC) normalization. Occurrences are ordered by ``rank``
    (an expression over ``docs`` such as a crawl date, nulls last), then ``doc_id`` (nulls last), then offset.

    A unit with fewer than ``min_chars`` normalized characters, such as a heading, can repeat by chance. Its later
    occurrences are removed only if it appears in at least ``min_documents`` documents, or if they are part of a
    duplicate run of adjacent units totalling at least ``min_chars`` characters, such as a menu or a verse. Blank lines
    are not units and do not interrupt a run.

    Line matching misses passages pasted into the middle of a line. To catch these, ``sentences`` also treats each
    sentence as a unit. Short sentences are extended backwards and, separately, forwards to reach ``min_chars``.

    Adds ``kept_text`` and ``removed``, the merged removed spans as character offsets into the original text. Null text
    stays null. Rows with the same ID and text are treated as one document and get the same result.
    """
    if unit not in _UNIT_PATTERNS:
        raise ValueError(f"the unit must be one of {', '.join(_UNIT_PATTERNS)}")
    splitter = TextSplitter(_UNIT_PATTERNS[unit], max(min_chars, 1), sentences)
    texts = docs.select(*text_key(), col("doc_id").isNull().alias("unnamed"), "text")
    units = find_duplicate_postings(
        texts, splitter.postings, _POSTING_SCHEMA, total_text_bytes(docs) / 40
    )
    sort_keys = ["unnamed"]
    if rank is not None:
        ranks = docs.groupBy(*text_key()).agg(F.min(rank).alias("rank"))
        units = units.join(ranks, ["id", "version"])
        sort_keys = [col("rank").isNull(), "rank", *sort_keys]
    units = materialize(units).withColumn(
        "place", struct("id", "version", col("start") - col("lead"))
    )

    first_location = F.min(struct(*sort_keys, "place"))["place"].alias("earliest")
    long_units = (
        units.filter(~col("short")).groupBy(*_DIGEST_COLUMNS).agg(first_location)
    )
    short_units = (
        units.filter("short")
        .groupBy(*_DIGEST_COLUMNS)
        .agg(first_location, count_distinct("id", "version").alias("shared"))
    )
    first_occurrences = long_units.union(
        short_units.filter(col("shared") >= min_documents).drop("shared")
    )
    duplicates = skew_safe_join(units, first_occurrences, _DIGEST_COLUMNS).filter(
        "place != earliest"
    )
    spans = duplicates.groupBy("id", "version").agg(
        collect_set(struct("start", "end")).alias("removed")
    )
    result_struct = apply_in_batches(
        _remove_char_spans, f"removed {SPANS}, kept_text string", "text", "removed"
    )
    return expand_struct(
        join_annotations(docs, text_key(), materialize(spans)), result_struct
    )


@dataclass(frozen=True)
class TextSplitter:
    """Splits texts into units matching ``pattern``, runs of adjacent units and, optionally, runs of ``sentences``."""

    pattern: re.Pattern
    min_chars: int
    sentences: bool

    def postings(self, batch: pa.RecordBatch) -> Postings:
        digests = bytearray()
        spans = []
        counts = np.zeros(len(batch), np.int64)
        for row, text in enumerate(batch["text"].to_pylist()):
            previous_count = len(spans)
            for normalized, start, end, offset_in_run in self.units(text or ""):
                digests += xxhash.xxh3_128_digest(normalized.encode())
                spans.append((start, end, offset_in_run, len(normalized)))
            counts[row] = len(spans) - previous_count
        key, check_hash = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        start, end, offset_in_run, num_chars = (
            np.array(spans, np.int32).reshape(-1, 4).T
        )
        doc_columns = {
            name: np.repeat(batch[name], counts)
            for name in ("id", "version", "unnamed")
        }
        is_short = num_chars < self.min_chars
        return {
            "key": key,
            "check": check_hash,
            **doc_columns,
            "short": is_short,
            "start": start,
            "end": end,
            "lead": offset_in_run,
        }

    def units(self, text: str) -> Iterator[TextSpan]:
        """Yield the spans of all non-blank units and all runs."""
        units = [
            (normalized, *match.span())
            for match in self.pattern.finditer(text)
            if (normalized := _normalize_text(match[0]))
        ]
        for normalized, start, end in units:
            yield normalized, start, end, 0
            if self.sentences and len(normalized) >= self.min_chars:
                yield from self._sentence_runs(
                    text, start, start + len(text[start:end].rstrip())
                )
        if any(len(normalized) < self.min_chars for normalized, _, _ in units):
            yield from self._unit_runs(units)

    def _unit_runs(self, units: list[tuple[str, int, int]]) -> Iterator[TextSpan]:
        """Yield the shortest runs reaching ``min_chars`` that start or end at each short unit, split at blank lines."""
        normalized, starts, ends = zip(*units, strict=True)
        for run_start, run_end in self._shortest_runs(normalized):
            if run_end - run_start > 1:
                run_text = " ".join(normalized[run_start:run_end])
                split_indices = (
                    i for i in range(run_start + 1, run_end) if starts[i] > ends[i - 1]
                )
                for segment_start, segment_end in pairwise(
                    [run_start, *split_indices, run_end]
                ):
                    yield run_text, starts[segment_start], ends[
                        segment_end - 1
                    ], starts[segment_start] - starts[run_start]

    def _sentence_runs(self, text: str, start: int, end: int) -> Iterator[TextSpan]:
        """Yield the shortest runs reaching ``min_chars`` that start or end at each sentence, except the whole unit."""
        boundaries = [
            start,
            *(match.end() for match in _SENTENCE_END.finditer(text, start, end - 1)),
            end,
        ]
        normalized = [
            _normalize_text(text[left:right]) for left, right in pairwise(boundaries)
        ]
        for run_start, run_end in self._shortest_runs(normalized):
            if run_end - run_start < len(normalized):
                yield " ".join(normalized[run_start:run_end]), boundaries[
                    run_start
                ], boundaries[run_end], 0

    def _shortest_runs(self, parts: Sequence[str]) -> list[tuple[int, int]]:
        """Return the bounds of the shortest slices reaching ``min_chars`` that start or end at each of ``parts``."""
        offsets = list(accumulate((len(part) + 1 for part in parts), initial=0))
        min_length = self.min_chars + 1
        runs = {
            (start, bisect_left(offsets, start_offset + min_length))
            for start, start_offset in enumerate(offsets)
        }
        runs |= {
            (bisect_right(offsets, end_offset - min_length) - 1, end)
            for end, end_offset in enumerate(offsets)
        }
        return [
            (start, end)
            for start, end in sorted(runs)
            if start >= 0 and end <= len(parts)
        ]


def _normalize_text(text: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


def _remove_char_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    removed = merged_spans(spans)
    return make_struct_array(
        removed=removed, kept_text=replace_spans(texts, removed, lambda span: "")
    )
