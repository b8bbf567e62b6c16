"""PII detection and redaction, combining regex patterns with a conditional random field (CRF) over word shapes."""

from __future__ import annotations

import string
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_type

from apportion.llm.arrays import GOLDEN_RATIO_64, offsets_to_row_indices
from apportion.llm.crf import Crf, fit_crf
from apportion.llm.frames import apply_in_batches, sample_by_hash
from apportion.llm.pii_patterns import is_card_number, is_ip_address, find_pattern_spans
from apportion.llm.text import WordBatch, make_translation_table, replace_spans

Tags = tuple[tuple[str, bool], ...]

_TOKEN_TRANSLATION = make_translation_table(
    string.whitespace + "\"'`,;:=<>[]{}|!?*#$%&", fold_case=False
)
_FEATURE_BITS = 19
_BATCH_BYTES = 1 << 20
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)
# The tagger only sees word shapes, so it cannot distinguish these kinds from similarly formatted numbers.
_VALIDATORS = {"card": is_card_number, "ip": is_ip_address}


@dataclass(frozen=True)
class Tagger:
    """BIO-style PII tagger that treats each line as a separate sequence. Label 0 marks a non-PII token. Label ``n``
    maps to ``tags[n - 1]``: the PII kind, and whether the token continues a span rather than starting one.
    """

    tags: Tags
    crf: Crf

    def spans(self, text: Column | str = "text") -> Column:
        """Return the PII spans in the full text as an array of ``kind``, ``start``, ``end`` and ``by_pattern``.

        Offsets are in characters, and spans are sorted by start. Matches from ``find_pattern_spans`` are always kept;
        CRF predictions are added only if they overlap none of them. Null or empty text returns an empty array.
        """
        return apply_in_batches(
            self._finder(),
            f"array<{from_arrow_type(_SPAN_TYPE).simpleString()}>",
            text,
            limit=_BATCH_BYTES,
        )

    def redacted(self, text: Column | str = "text") -> Column:
        """Replace each PII span in the text with a placeholder such as ``[EMAIL]``. Null text stays null."""
        find_spans = self._finder()

        def redact(texts: pa.Array) -> pa.Array:
            return replace_spans(
                texts, find_spans(texts), lambda span: f"[{span['kind'].upper()}]"
            )

        return apply_in_batches(redact, "string", text, limit=_BATCH_BYTES)

    def _finder(self) -> Callable[[pa.Array], pa.Array]:
        tags = self.tags
        transitions = self.crf.transitions
        emissions = SparkSession.active().sparkContext.broadcast(self.crf.emissions)
        return lambda texts: _detect_pii(texts, tags, Crf(emissions.value, transitions))


def train_tagger(examples: DataFrame, max_examples: int = 20_000) -> Tagger:
    """Train on short annotated passages: ``text``, and ``spans`` with ``kind``, ``start`` and ``end`` in characters.

    At most ``max_examples`` rows are sampled by content hash. Null texts and incomplete spans are ignored, and a null
    ``spans`` array is treated as empty. Without any labelled spans, the tagger returns only pattern matches.
    """
    sample = examples.select("text", "spans").where(col("text").isNotNull())
    sample = sample_by_hash(sample, max_examples, "text", "spans").toArrow()
    annotations = [
        (row, span["kind"], span["start"], span["end"])
        for row, spans in enumerate(sample["spans"].to_pylist())
        for span in spans or []
        if span and None not in span.values()
    ]

    tokens = WordBatch(sample["text"], _TOKEN_TRANSLATION)
    row_indices = offsets_to_row_indices(tokens.offsets)
    starts = tokens.code_points(row_indices, tokens.starts)
    ends = tokens.code_points(row_indices, tokens.ends)
    token_tags = {}
    for row, kind, start, end in annotations:
        token_indices = np.arange(*tokens.offsets[row : row + 2])
        for position, token_index in enumerate(
            token_indices[(starts[token_indices] < end) & (ends[token_indices] > start)]
        ):
            token_tags[token_index] = (kind, position > 0)
    tags = tuple(sorted(set(token_tags.values())))
    labels = np.zeros(len(row_indices), np.int64)
    line_offsets = _line_offsets(tokens)
    labels[list(token_tags)] = [1 + tags.index(tag) for tag in token_tags.values()]
    return Tagger(
        tags,
        fit_crf(
            _extract_features(tokens, line_offsets),
            line_offsets,
            labels,
            (1 << _FEATURE_BITS, 1 + len(tags)),
        ),
    )


def _line_offsets(tokens: WordBatch) -> np.ndarray:
    """Return the token offsets of line boundaries, skipping lines with no tokens."""
    return np.unique(
        np.append(
            0,
            np.searchsorted(tokens.starts, np.flatnonzero(tokens.written == ord("\n"))),
        )
    )


def _extract_features(tokens: WordBatch, line_offsets: np.ndarray) -> np.ndarray:
    """Build hashed features from each token's shape and length, adjacent shapes and the two preceding cue words."""

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[line_offsets[:-1]] = 0
        return shifted

    length = np.minimum(tokens.ends - tokens.starts, 24).view(np.uint64)
    # The cue includes a trailing delimiter such as ":" or "=", even though the token does not.
    shape = tokens.shapes()
    cue = lag(tokens.hashes(fold_case=True) + tokens.written[tokens.ends])
    shape_with_length = shape + length
    next_shape = np.roll(shape, -1)
    next_shape[line_offsets[1:] - 1] = 0
    feature_hashes = [
        np.zeros_like(shape),
        shape,
        shape_with_length,
        lag(shape_with_length) * GOLDEN_RATIO_64 + shape_with_length,
        next_shape * GOLDEN_RATIO_64 + shape_with_length,
        cue * GOLDEN_RATIO_64 + length,
        cue * GOLDEN_RATIO_64 + shape,
        (lag(cue) * GOLDEN_RATIO_64 + cue) * GOLDEN_RATIO_64 + shape,
        (lag(cue) * GOLDEN_RATIO_64 + lag(shape)) * GOLDEN_RATIO_64 + shape,
    ]
    features = np.empty((len(feature_hashes), len(shape)), np.uint32)
    for i, hashes in enumerate(feature_hashes):
        features[i] = ((hashes + np.uint64(i << 32)) * GOLDEN_RATIO_64) >> (
            64 - _FEATURE_BITS
        )
    return features


def _detect_pii(texts: pa.Array, tags: Tags, crf: Crf) -> pa.Array:
    tokens = WordBatch(texts, _TOKEN_TRANSLATION)
    line_offsets = _line_offsets(tokens)
    labels = crf.decode(_extract_features(tokens, line_offsets), line_offsets)
    # Tags are sorted, so each kind's continuation label comes directly after its begin label.
    previous_labels = np.roll(labels, 1)
    is_continuation = np.array([False, *(continues for _, continues in tags)])
    extends_span = is_continuation[labels] & (
        (previous_labels == labels) | (previous_labels == labels - 1)
    )
    extends_span[line_offsets[:-1]] = False
    first_tokens = np.flatnonzero((labels > 0) & ~extends_span)
    last_tokens = np.flatnonzero((labels > 0) & ~np.roll(extends_span, -1))
    row_indices = tokens.text_of(first_tokens)
    starts = tokens.code_points(row_indices, tokens.starts[first_tokens])
    ends = tokens.code_points(row_indices, tokens.ends[last_tokens])

    predictions = {
        row: []
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, "[0-9@]")
        ).to_pylist()
    }
    for row, label, start, end in np.stack(
        [row_indices, labels[first_tokens], starts, ends], axis=1
    ).tolist():
        predictions.setdefault(row, []).append((tags[label - 1][0], start, end))
    spans_by_row = [
        (
            _combine_spans(texts[row].as_py(), predictions[row])
            if row in predictions
            else []
        )
        for row in range(len(texts))
    ]
    return pa.array(spans_by_row, pa.list_(_SPAN_TYPE))


def _combine_spans(
    text: str, predicted_spans: list[tuple[str, int, int]]
) -> list[tuple[str, int, int, bool]]:
    pattern_spans = find_pattern_spans(text)
    starts = [span[1] for span in pattern_spans]
    running_max_end = list(
        accumulate((span[2] for span in pattern_spans), max, initial=0)
    )
    spans = [(*span, True) for span in pattern_spans]
    for kind, start, end in predicted_spans:
        value = text[start:end].rstrip(".)")
        end = start + len(value)
        if (
            value
            and running_max_end[bisect_left(starts, end)] <= start
            and _VALIDATORS.get(kind, bool)(value)
        ):
            spans.append((kind, start, end, False))
    return sorted(spans, key=lambda span: span[1])
