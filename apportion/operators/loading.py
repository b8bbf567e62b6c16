"""Validate feed lines and convert them to rows of the target tables.

Names and codes are matched exactly, and text is loaded without normalization.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from apportion.functions.money import is_within_limits, total
from apportion.functions.parsing import conversion_error, parse_feed_column
from apportion.model import LIMITS, TEXT, Feed
from apportion.operators.joins import skew_safe_join
from apportion.sources.tables import TableSource

VALID = "valid"
REJECTED = "rejected"
UNRESOLVED = "unresolved"


def validate_feed(lines: DataFrame, feed: Feed, tables: TableSource) -> DataFrame:
    """Validate every line of a feed without dropping any.

    The ``verdict`` is ``unresolved`` if a foreign key lookup fails, else ``rejected`` if the line violates a
    constraint, else ``valid``. ``reason`` holds the first error found. The raw columns are preserved, and
    parsed values and resolved parent ids are added as ``typed_<column>``.
    """
    lines = lines.withColumns(
        {
            _typed_column_name(name): parse_feed_column(feed, name)
            for name in feed.converted
        }
    )
    for fk in feed.foreign_keys:
        parents = (
            tables.read(fk.parent)
            .select(fk.parent_column, "id")
            .toDF(fk.column, _typed_column_name(fk.id_column))
        )
        lines = skew_safe_join(lines, parents, [fk.column], "left")

    fk_error = _coalesce_reasons(
        when(col(_typed_column_name(fk.id_column)).isNull(), f"{fk.column}: unknown")
        for fk in feed.foreign_keys
    )
    verdict = (
        when(fk_error.isNotNull(), UNRESOLVED)
        .when(col("reason").isNotNull(), REJECTED)
        .otherwise(VALID)
    )
    return lines.withColumn(
        "reason", coalesce(fk_error, _coalesce_reasons(_build_constraint_checks(feed)))
    ).withColumn("verdict", verdict)


def get_valid_rows(validated: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid lines, with typed columns renamed to match the target schema."""
    typed_columns = [*feed.converted, *(fk.id_column for fk in feed.foreign_keys)]
    return validated.filter(col("verdict") == VALID).select(
        *(name for name in feed.columns if name not in typed_columns),
        *(col(_typed_column_name(name)).alias(name) for name in typed_columns),
    )


def get_invalid_rows(validated: DataFrame) -> DataFrame:
    """Return the lines or edits that failed validation (non-null ``reason``)."""
    return validated.filter(col("reason").isNotNull())


def get_new_rows(validated: DataFrame, feed: Feed, target_df: DataFrame) -> DataFrame:
    """Return the rows to insert, each with its ``line_id``.

    If the table has a key, keep the first valid line per key and skip keys already in ``target_df``.
    Entries have no key because identical expenses are legitimate, so every valid line is inserted.
    """
    key_columns = list(feed.target.key)
    if not key_columns:
        return get_valid_rows(validated, feed)
    return _deduplicate_by_key(validated, feed, min_by).join(
        target_df.select(*key_columns), key_columns, "left_anti"
    )


def get_latest_rows(validated: DataFrame, feed: Feed) -> DataFrame:
    """Return the last valid line per key, for loads in which later lines supersede earlier ones."""
    return _deduplicate_by_key(validated, feed, max_by)


def compute_batch_outcomes(validated_entries: DataFrame) -> DataFrame:
    """Return the row counts and overall outcome (``loaded`` or ``refused``) of each expense batch.

    A single rejected line fails the whole batch. Lines with an unknown center are skipped without failing it.
    """
    verdict = col("verdict")
    is_loaded = col("invalid") == 0
    return (
        validated_entries.groupBy("batch_id")
        .agg(
            count("*").alias("received"),
            count_if(verdict == UNRESOLVED).alias("unresolved"),
            count_if(verdict == REJECTED).alias("invalid"),
            total(when(verdict == VALID, col(_typed_column_name("amount_usd")))).alias(
                "valid_amount"
            ),
        )
        .withColumns(
            {
                "outcome": when(is_loaded, "loaded").otherwise("refused"),
                "inserted": when(
                    is_loaded, col("received") - col("unresolved")
                ).otherwise(0),
                "inserted_amount": when(is_loaded, col("valid_amount")).otherwise(0),
            }
        )
        .drop("valid_amount")
    )


def _typed_column_name(column: str) -> str:
    return f"typed_{column}"


def _deduplicate_by_key(
    validated: DataFrame, feed: Feed, agg_func: Callable[[Column, str], Column]
) -> DataFrame:
    selected_row = agg_func(struct("*"), "line_id").alias("chosen")
    return (
        get_valid_rows(validated, feed)
        .groupBy(*feed.target.key)
        .agg(selected_row)
        .select("chosen.*")
    )


def _build_constraint_checks(feed: Feed) -> Iterator[Column]:
    for name, data_type in feed.stored_types.items():
        raw_value = col(name)
        typed_value = col(_typed_column_name(name) if name in feed.converted else name)
        if name not in feed.optional:
            yield when(raw_value.isNull(), f"{name}: missing")
        if name in feed.converted:
            yield concat(
                lit(f"{name}: "), conversion_error(raw_value, typed_value, data_type)
            )
        if data_type in LIMITS:
            yield when(
                ~is_within_limits(typed_value, data_type), f"{name}: out_of_range"
            )


def _coalesce_reasons(reasons: Iterator[Column]) -> Column:
    return coalesce(*reasons, lit(None).cast(TEXT))
