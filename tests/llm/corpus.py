"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"
# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "id version key shard block start order score removed n_hit spans _ a.b".split()
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00",
    "É é \U0001f600 ÉÉ",
    "one two",
    "ONE\ntwo",
    "y" * 30_000,
]


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        *(lit(f"extra {name}").alias(name) for name in CONFLICTING_COLUMNS), "*"
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def generate_words(rng: Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"wörd{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    edited = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(edited) + 1)
        edited[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return edited


def compute_expected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
