"""Pipeline that converts raw documents to token IDs and their positions in packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Every stage except
the last preserves the document schema. Each stage's output is materialized to shared storage before the next starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from apportion.llm.decontamination import drop_contaminated
from apportion.llm.jaccard import drop_near_duplicates
from apportion.llm.packing import pack_tokens
from apportion.llm.pii import train_tagger
from apportion.llm.pii_examples import generate_seed_examples
from apportion.llm.queries import QUALITY_THRESHOLD, quality_model, read
from apportion.llm.tokens import Tokenizer
from apportion.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold. Null text scores as empty; with no labels, all rows are dropped."""
    return docs.filter(quality_model(spark, sf_dir).score() >= QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep one document per near-duplicate cluster. Documents with no words are all kept."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Documents with no words are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"), width=10)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null text stays null."""
    redacted_df = docs.withColumn(
        "text", train_tagger(generate_seed_examples(spark)).redacted()
    )
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token IDs and sequence position. Null or empty text yields only the end-of-text token."""
    return pack_tokens(docs.select("doc_id", Tokenizer(spark).ids().alias("tokens")))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
