"""Each corpus operator with its production settings, as a function of a session and a folder of Parquet tables."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from apportion.llm.chat import (
    TURNS_PER_PART,
    format_conversations,
    parse_turns,
    split_long_conversations,
    unescape,
)
from apportion.llm.decontamination import find_contamination
from apportion.llm.embeddings import near_duplicate_vectors
from apportion.llm.jaccard import similarity_classes
from apportion.llm.language_model import score_documents
from apportion.llm.lines import remove_repeated_units
from apportion.llm.packing import pack_tokens
from apportion.llm.pii import train_tagger
from apportion.llm.pii_examples import generate_seed_examples
from apportion.llm.pii_patterns import PATTERN_KINDS
from apportion.llm.quality import QualityModel, train_quality_model
from apportion.llm.repeats import remove_repeats
from apportion.llm.tokens import Tokenizer

QUALITY_THRESHOLD = 0.7


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's edges at cosine similarity >= 0.9, its connected component, and whether to keep it."""
    return near_duplicate_vectors(read(spark, folder, "embeddings"), threshold=0.9)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of PII pattern matches, plus all ``spans``, including the tagger's."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    tagged = read(spark, folder, "documents").select(
        "doc_id", train_tagger(generate_seed_examples(spark)).spans().alias("found")
    )
    pattern_spans = F.filter("found", lambda span: span["by_pattern"])
    return tagged.select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(col("found")).alias("spans"),
    )


def jaccard_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose sets of 3-word shingles have a Jaccard similarity of at least 0.9."""
    return similarity_classes(read(spark, folder, "documents"), width=3, threshold=0.9)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines and sentences across the corpus, keeping first occurrences and reporting the removed spans."""
    return remove_repeated_units(
        read(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        _total_span_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        "removed",
        col("kept_text").alias("text"),
    )


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's score and perplexity under a trigram model of all other documents."""
    return score_documents(read(spark, folder, "documents"), order=3)


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train a classifier on ``labels.quality``, excluding the held-out quarter of the documents."""
    labels = (
        read(spark, folder, "labels")
        .where(~_is_held_out())
        .select("doc_id", col("quality").alias("label"))
    )
    return train_quality_model(read(spark, folder, "documents"), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether it was held out from training."""
    score = quality_model(spark, folder).score().alias("score")
    scored = read(spark, folder, "documents").select(
        "doc_id", _is_held_out().alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarize the matching benchmark items."""
    return find_contamination(
        read(spark, folder, "documents"), read(spark, folder, "benchmark"), width=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse the output of ``format_conversations`` and hash each conversation's turns and loss-span text.

    Parts are hashed incrementally and in order, so memory use does not grow with conversation length.
    """
    return _digest_partitions(
        formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    )


def round_trip_digests(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format ``turns`` and return their ``conversation_digests``. Only multi-part conversations are reshuffled."""
    long, short = split_long_conversations(turns, turns_per_part)
    multi_part, single_part = (
        format_conversations(df, turns_per_part=turns_per_part) for df in (long, short)
    )
    return conversation_digests(multi_part).union(_digest_partitions(single_part))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token ids in chunks, with their positions in packed sequences of 512 to 8,192 tokens."""
    return pack_tokens(
        read(spark, folder, "documents").select(
            "doc_id", Tokenizer(spark).ids().alias("tokens")
        )
    )


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once in the corpus, and summarize the result per document."""
    return remove_repeats(
        read(spark, folder, "documents").select("doc_id", "text"), min_bytes=200
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        _total_span_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _is_held_out() -> Column:
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2, lit(False)
    )


def _total_span_length(spans_col: str) -> Column:
    return aggregate(
        spans_col,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _digest_partitions(formatted: DataFrame) -> DataFrame:
    """Compute digests per conversation. Its parts must be contiguous and in order within a single partition."""
    digest_ddl = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    schema = StructType([formatted.schema["conv_id"], *StructType.fromDDL(digest_ddl)])
    row_type = pa.struct(to_arrow_schema(schema))

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        rows = (
            (conv_id, *_digest_conversation(group))
            for conv_id, group in groupby(parts, itemgetter("conv_id"))
        )
        while batch_rows := list(islice(rows, 10_000)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, row_type))

    return formatted.mapInArrow(digest_batches, schema)


def _digest_conversation(parts: Iterator[dict]) -> tuple[int, str, int, str, int]:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["formatted"])
        for role, text in parse_turns(part["formatted"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            text = unescape(part["formatted"][span["start"] : span["end"]])
            loss_chars += len(text)
            loss_hash.update(text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
