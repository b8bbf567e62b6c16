"""Stupid Backoff scoring (Brants et al., "Large language models in machine translation", 2007) using joins.

Documents are exploded into hash-partitioned n-grams, which are aggregated into a count table. Each n-gram is joined to
that table to look up its count, and the resulting scores are summed per document. No table is broadcast.

A corpus has several n-grams per word, so one row per n-gram is too expensive. Instead, documents are grouped into
blocks, and each row stores the distinct n-grams of one (block, partition) pair as arrays. This also pre-aggregates
counts before the shuffle and limits skew: even the most frequent word is sent to its partition only once per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, try_divide, xxhash64

from apportion.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_to_bucket,
    find_sorted,
    flatten_values,
    make_list_array,
    list_offsets,
    lengths_to_offsets,
    combine_chunks,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)
from apportion.llm.frames import shard_count, total_text_bytes
from apportion.llm.text import (
    LOWERCASE_TRANSLATION,
    WordBatch,
    hash_windows,
    text_batches,
)
from apportion.operators.joins import union_all
from apportion.scratch import materialize

# Hash of the empty n-gram, which occurs once per word and is the context of every unigram.
_EMPTY_NGRAM_HASH = GOLDEN_RATIO_64
_NGRAM_SCHEMA = "partition long, grams array<long>, counts array<int>"
_SCORE_SCHEMA = (
    "doc_id long, n_words long, n_backed_off long, n_unseen long, log10_score double"
)


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    passes: int = 3,
    block_bytes: int = 4_000_000,
) -> DataFrame:
    """Score each row of ``docs`` using n-gram counts from ``corpus``, or leave-one-out counts from ``docs`` if omitted.

    Text is split on ASCII whitespace and A-Z is lowercased. A word's score is count(context and word) /
    count(context), where the context is up to ``order`` - 1 preceding words in the same text. While the n-gram is
    unseen, the context is shortened and the score is multiplied by ``backoff``. An out-of-vocabulary word has a base
    score of 1 / (total words + 1).

    Returns ``doc_id``, ``n_words``, ``n_backed_off``, ``n_unseen``, the total ``log10_score`` and ``perplexity``.
    Text that is null or has no words gets a score of 0 and null perplexity. IDs may be null or duplicated, and
    duplicate rows contribute to each other's counts like any other copies. N-grams are compared by 64-bit hash.

    The count table is built and joined in ``passes`` sequential slices, which reduces peak shuffle space at the cost
    of reading the texts once per slice. Neither ``passes`` nor ``block_bytes`` affects the result.
    """
    if order < 1 or passes < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "order and passes must be positive, and the backoff above 0 and at most 1"
        )
    docs_bytes = total_text_bytes(docs)
    corpus_bytes = 0 if corpus is None else total_text_bytes(corpus)
    blocks = _assign_blocks(
        docs.select(col("doc_id").cast("long"), "text"), docs_bytes, block_bytes
    )
    num_partitions = passes * shard_count(
        docs, (docs_bytes + corpus_bytes) * order / passes, 2 * block_bytes
    )
    model = BackoffModel(order, backoff, num_partitions, leave_out=corpus is None)

    counts_by_pass = []
    for pass_index in range(passes):
        doc_ngrams = explode_ngrams(
            blocks, model, range(pass_index, num_partitions, passes)
        )
        corpus_ngrams = (
            doc_ngrams
            if corpus is None
            else explode_corpus(
                corpus, model, range(pass_index, num_partitions, passes)
            )
        )
        count_table = build_count_table(
            corpus_ngrams, min_count=2 if model.leave_out else 1
        )
        cogrouped = doc_ngrams.groupBy("partition").cogroup(
            count_table.groupBy("partition")
        )
        counts_by_pass.append(
            materialize(
                cogrouped.applyInArrow(
                    _lookup_counts, "block long, partition long, counts array<long>"
                )
            )
        )

    blocks_with_counts = blocks.groupBy("block").cogroup(
        union_all(counts_by_pass).groupBy("block")
    )
    scores = blocks_with_counts.applyInArrow(
        lambda block, counts: model.scores(block, counts), _SCORE_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -try_divide("log10_score", "n_words"))
    )


def explode_ngrams(
    blocks: DataFrame, model: BackoffModel, partitions: range
) -> DataFrame:
    """Return the sorted ``grams`` and their ``counts`` for each ``block`` and each ``partition`` in ``partitions``."""

    def explode_block(block: pa.Table) -> pa.Table:
        ngrams = model.ngrams(block["text"], partitions)
        return ngrams.append_column("block", pa.repeat(block["block"][0], len(ngrams)))

    return blocks.groupBy("block").applyInArrow(
        explode_block, f"{_NGRAM_SCHEMA}, block long"
    )


def explode_corpus(
    corpus: DataFrame, model: BackoffModel, partitions: range
) -> DataFrame:
    """Like ``explode_ngrams``, but skip the shuffle into blocks, since these texts are counted and not scored."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (batch["text"] for batch in batches):
            for row_slice in text_batches(texts, 1 << 22):
                yield from model.ngrams(texts[row_slice], partitions).to_batches()

    return corpus.select("text").mapInArrow(explode_batches, _NGRAM_SCHEMA)


def build_count_table(ngrams_df: DataFrame, min_count: int = 1) -> DataFrame:
    """Return one row per ``partition``: the sorted ``grams`` seen at least ``min_count`` times and their ``counts``."""

    def sum_counts(rows: pa.Table) -> pa.Table:
        ngrams = flatten_values(rows["grams"])
        counts = flatten_values(rows["counts"])
        sort_order = np.argsort(ngrams)
        run_starts = run_offsets(ngrams[sort_order])[:-1]
        ngrams = ngrams[sort_order[run_starts]]
        counts = np.add.reduceat(counts[sort_order], run_starts, dtype=np.int64)
        is_frequent = counts >= min_count
        offsets = np.array([0, is_frequent.sum()])
        list_columns = {
            "grams": make_list_array(offsets, ngrams[is_frequent]),
            "counts": make_list_array(offsets, counts[is_frequent]),
        }
        return pa.table({"partition": rows["partition"][:1], **list_columns})

    return ngrams_df.groupBy("partition").applyInArrow(
        sum_counts, "partition long, grams array<long>, counts array<long>"
    )


@dataclass(frozen=True)
class BackoffModel:
    """Stupid Backoff parameters. With ``leave_out``, a document's own n-gram counts are subtracted when scoring it."""

    order: int
    factor: float
    partitions: int
    leave_out: bool

    def ngrams(self, texts: pa.Array, partitions: range) -> pa.Table:
        lengths, hashes_by_order = self._ngrams_by_order(texts)
        hashes = np.concatenate([*hashes_by_order, [_EMPTY_NGRAM_HASH]])
        in_partitions = (
            hash_to_bucket(hashes, self.partitions) % partitions.step
            == partitions.start
        )
        hashes, counts = np.unique(
            np.compress(in_partitions, hashes), return_counts=True
        )
        counts[hashes == _EMPTY_NGRAM_HASH] = lengths.sum()
        partition_ids = hash_to_bucket(hashes, self.partitions)
        offsets = run_offsets(partition_ids)
        return pa.table(
            {
                "partition": partition_ids[offsets[:-1]],
                "grams": make_list_array(offsets, hashes.view(np.int64)),
                "counts": make_list_array(offsets, counts.astype(np.int32)),
            }
        )

    def scores(self, block: pa.Table, ngram_counts: pa.Table) -> pa.Table:
        """Score a block's documents. Sorted by partition, ``ngram_counts`` aligns with the block's sorted n-grams."""
        lengths, hashes_by_order = self._ngrams_by_order(block["text"])
        doc_indices = offsets_to_row_indices(lengths_to_offsets(lengths))
        positions = concat_ranges(0, lengths)
        ngram_ends = [
            np.flatnonzero(positions >= context_length)
            for context_length in range(self.order)
        ]
        inverse = np.unique(
            np.concatenate([*hashes_by_order, [_EMPTY_NGRAM_HASH]]), return_inverse=True
        )[1]
        corpus_counts = flatten_values(ngram_counts.sort_by("partition")["counts"])
        context_counts = (
            corpus_counts[inverse[-1]] - lengths[doc_indices] * self.leave_out
        )

        word_scores = 1 / (context_counts + 1)
        matched_order = np.zeros(len(doc_indices), np.int64)
        for n, (word_indices, ngram_ids) in enumerate(
            zip(ngram_ends, np.split(inverse, np.cumsum(list(map(len, ngram_ends))))), 1
        ):
            counts = np.zeros(len(doc_indices), np.int64)
            counts[word_indices] = corpus_counts[ngram_ids]
            if self.leave_out:
                _, doc_ngram_ids, doc_ngram_counts = np.unique(
                    ngram_ids * len(block) + doc_indices[word_indices],
                    return_inverse=True,
                    return_counts=True,
                )
                counts[word_indices] -= doc_ngram_counts[doc_ngram_ids]
            if n > 1:
                word_scores[word_indices] *= self.factor
            seen = np.flatnonzero(counts > 0)
            word_scores[seen], matched_order[seen] = (
                counts[seen] / np.maximum(context_counts[seen], counts[seen]),
                n,
            )
            context_counts = np.roll(counts, 1)

        def sum_by_document(values: np.ndarray) -> np.ndarray:
            return np.bincount(doc_indices, values, len(block)).astype(
                np.result_type(values, np.int64)
            )

        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_words": lengths,
                "n_backed_off": sum_by_document(
                    matched_order < np.minimum(positions + 1, self.order)
                ),
                "n_unseen": sum_by_document(matched_order == 0),
                "log10_score": sum_by_document(np.log10(word_scores)),
            }
        )

    def _ngrams_by_order(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the word count of each text and the hashes of all unigrams, bigrams, etc., in text order."""
        texts, lengths, hashes = combine_chunks(texts), [], []
        for row_slice in text_batches(texts):
            words = WordBatch(texts[row_slice], LOWERCASE_TRANSLATION)
            lengths.append(words.counts)
            hashes.append(words.hashes())
        lengths, hashes = np.concatenate(lengths), np.concatenate(hashes)
        doc_starts = lengths_to_offsets(lengths)[:-1]
        return lengths, [
            hash_windows(hashes, n)[
                concat_ranges(doc_starts, np.maximum(lengths - n + 1, 0))
            ]
            for n in range(1, self.order + 1)
        ]


def _assign_blocks(docs: DataFrame, total_bytes: int, block_bytes: int) -> DataFrame:
    # Add a per-row overhead, since empty texts also take up space.
    num_blocks = shard_count(docs, total_bytes + 16 * docs.count(), block_bytes)
    return docs.withColumn("block", pmod(xxhash64("doc_id", "text"), lit(num_blocks)))


def _lookup_counts(wanted: pa.Table, table: pa.Table) -> pa.Table:
    ngrams = flatten_values(wanted["grams"])
    found, table_indices = find_sorted(flatten_values(table["grams"]), ngrams)
    counts = np.zeros(len(ngrams), np.int64)
    counts[found] = flatten_values(table["counts"])[table_indices]
    counts_by_row = make_list_array(list_offsets(wanted["grams"]), counts)
    return wanted.select(["block", "partition"]).append_column("counts", counts_by_row)
