"""Compute token ids and counts using a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession

from apportion.llm.arrays import make_list_array
from apportion.llm.frames import apply_in_batches

# Pre-tokenization regex, applied before BPE merges. The group has no lookahead, so it is matched in one step.
_SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
# Longer texts are encoded in chunks, since the regex overflows its stack on very long runs of one character class.
_MAX_CHUNK_CHARS = 100_000


class Tokenizer:
    """Encodes each text without special tokens and appends an end-of-text id (max rank + 1). Null is treated as empty.

    ``path`` is a ranks file in ``tiktoken`` format and defaults to ``byte_bpe_50k.tiktoken`` in the
    ``TOKENIZER_DIR`` directory. It is read once and broadcast, so executors do not need a local copy.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, file.read_bytes().splitlines())
        }
        self.end_of_text = max(ranks.values()) + 1
        encoding = tiktoken.Encoding(
            file.stem, pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._encoding = spark.sparkContext.broadcast(encoding)

    def count(self, text: Column | str = "text") -> Column:
        encoding = self._encoding

        def count_tokens(texts: pa.Array) -> pa.Array:
            return pa.array(
                [len(_encode(encoding.value, text)) + 1 for text in texts.to_pylist()],
                pa.int64(),
            )

        return apply_in_batches(count_tokens, "long", text)

    def ids(self, text: Column | str = "text") -> Column:
        encoding = self._encoding
        eot_id = self.end_of_text

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids, offsets = array("I"), [0]
            for text in texts.to_pylist():
                ids.fromlist(_encode(encoding.value, text))
                ids.append(eot_id)
                offsets.append(len(ids))
            return make_list_array(np.array(offsets), np.frombuffer(ids, np.int32))

        return apply_in_batches(encode_batch, "array<int>", text)


def _encode(encoding: tiktoken.Encoding, text: str | None) -> list[int]:
    """Encode ``text`` in chunks, splitting before a space where possible to match pre-tokenization boundaries."""
    text, ids, start = text or "", [], 0
    while len(text) - start > _MAX_CHUNK_CHARS:
        last_space = text.rfind(" ", start + 1, start + _MAX_CHUNK_CHARS)
        end = last_space if last_space > 0 else start + _MAX_CHUNK_CHARS
        ids += encoding.encode_ordinary(text[start:end])
        start = end
    return ids + encoding.encode_ordinary(text[start:])
