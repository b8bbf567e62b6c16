"""Data quality checks that validate the feeds against the model's constraints.

The checks return one row per violation, with ``table_name``, ``constraint_name`` and ``row_key`` (the
``line_id``). Redelivered lines are deduplicated, and each check is independent of a line's other violations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    struct,
    when,
)

from apportion.functions.choosing import any_of
from apportion.functions.money import is_within_limits
from apportion.functions.parsing import conversion_error, parse_feed_column
from apportion.functions.text import normalize_name
from apportion.model import DATE, FEEDS, LIMITS, MONEY, Feed, ForeignKey
from apportion.operators.joins import skew_safe_join, union_all
from apportion.sources.tables import TableSource


def check_not_null(tables: TableSource, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Report nulls in required columns. Empty or malformed strings do not count as null."""
    return union_all(
        _find_violations(
            tables.read(feed),
            feed,
            {name: col(name).isNull() for name in feed.required},
        )
        for feed in feeds
    ).distinct()


def check_ranges(tables: TableSource, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Report each negative amount and each percent outside (0, 100], with its ``bad_value``.

    Numbers are checked as they would be stored, at two decimal places. Unparseable strings pass this check
    and are reported by :func:`conform_types`.
    """
    return union_all(
        tables.read(feed)
        .select(
            *_violation_columns(feed, lit(name)),
            parse_feed_column(feed, name).cast(MONEY).alias("bad_value"),
        )
        .filter(~is_within_limits(col("bad_value"), data_type))
        for feed in feeds
        for name, data_type in feed.stored_types.items()
        if data_type in LIMITS
    ).distinct()


def check_unique(tables: TableSource, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Report lines that are ``redelivered`` or duplicate the key of an earlier line or a stored row."""
    return union_all(_find_duplicates(tables, feed) for feed in feeds)


def check_foreign_keys(tables: TableSource, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Report references to centers, cohorts or entries that do not exist in the parent table."""
    return union_all(
        _find_orphans(tables, feed, fk).select(
            *_violation_columns(feed, lit(fk.column))
        )
        for feed in feeds
        for fk in feed.foreign_keys
    ).distinct()


def unresolved_names(tables: TableSource, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Report unmatched center names and cohort codes that block lines from loading, with a suggested match.

    The ``suggestion`` matches the name after normalizing case, whitespace and Unicode form. It is null unless
    exactly one stored name matches; ``candidate_count`` is the number of matches.
    """
    return union_all(
        _suggest_names(tables, feed, fk)
        for feed in feeds
        for fk in feed.foreign_keys
        if fk.parent_column != "id"
    )


def conform_types(tables: TableSource, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Parse each date and number string in the feeds, returning its typed value or conversion ``error``."""
    return union_all(
        _convert_fields(tables.read(feed), feed) for feed in feeds if feed.converted
    )


def get_parent_keys(tables: TableSource, fk: ForeignKey) -> DataFrame:
    """Return the parent table's key values, aliased to the foreign key column name."""
    return tables.read(fk.parent).select(col(fk.parent_column).alias(fk.column))


def _violation_columns(feed: Feed, constraint: Column) -> list[Column]:
    return [
        lit(feed.name).alias("table_name"),
        constraint.alias("constraint_name"),
        col("line_id").alias("row_key"),
    ]


def _find_violations(
    lines: DataFrame, feed: Feed, conditions: Mapping[str, Column]
) -> DataFrame:
    violated = explode(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
    return (
        lines.filter(any_of(conditions.values()))
        .select(*_violation_columns(feed, violated))
        .dropna(subset=["constraint_name"])
    )


def _find_orphans(tables: TableSource, feed: Feed, fk: ForeignKey) -> DataFrame:
    lines = tables.read(feed).dropna(subset=[fk.column])
    return skew_safe_join(lines, get_parent_keys(tables, fk), [fk.column], "left_anti")


def _suggest_names(tables: TableSource, feed: Feed, fk: ForeignKey) -> DataFrame:
    name = col(fk.column)
    candidates = (
        get_parent_keys(tables, fk)
        .withColumn("form", normalize_name(name))
        .groupBy("form")
        .agg(
            count("*").alias("candidate_count"),
            when(count("*") == 1, F.min(name)).alias("suggestion"),
        )
    )
    unmatched = (
        _find_orphans(tables, feed, fk)
        .groupBy(name)
        .agg(count_distinct("line_id").alias("line_count"))
    )
    return skew_safe_join(
        unmatched.withColumn("form", normalize_name(name)), candidates, ["form"], "left"
    ).select(
        lit(feed.name).alias("table_name"),
        lit(fk.column).alias("column_name"),
        name.alias("as_written"),
        "line_count",
        coalesce("candidate_count", lit(0)).alias("candidate_count"),
        "suggestion",
    )


def _find_duplicates(tables: TableSource, feed: Feed) -> DataFrame:
    key_cols = list(feed.key)
    lines = (
        tables.read(feed)
        .groupBy(
            "line_id", *(parse_feed_column(feed, name).alias(name) for name in key_cols)
        )
        .count()
    )
    conditions = {"redelivered": col("count") > 1}
    if key_cols:
        key_summary = (
            lines.dropna(subset=key_cols)
            .groupBy(*key_cols)
            .agg(F.min("line_id").alias("first_line"))
            .join(
                _get_stored_keys(tables, feed).withColumn("stored", lit(True)),
                key_cols,
                "left",
            )
        )
        lines = skew_safe_join(lines, key_summary, key_cols, "left")
        conditions |= {
            "key_repeated": col("line_id") > col("first_line"),
            "key_stored": col("stored"),
        }
    return _find_violations(lines, feed, conditions)


def _get_stored_keys(tables: TableSource, feed: Feed) -> DataFrame:
    """Return the target table's keys in the feed's format, with ids resolved to names and codes."""
    target_keys = tables.read(feed.target).select(*feed.target.key)
    for fk in feed.foreign_keys:
        if fk.column != fk.id_column:
            name_lookup = tables.read(fk.parent).select(
                col("id").alias(fk.id_column), col(fk.parent_column).alias(fk.column)
            )
            target_keys = skew_safe_join(target_keys, name_lookup, [fk.id_column])
    return target_keys.select(*feed.key)


def _convert_fields(lines: DataFrame, feed: Feed) -> DataFrame:
    def parse_field(name: str) -> Column:
        data_type = feed.converted[name]
        value = parse_feed_column(feed, name)
        return struct(
            lit(name).alias("column_name"),
            (value if data_type == DATE else lit(None)).cast(DATE).alias("date_value"),
            (lit(None) if data_type == DATE else value)
            .cast(MONEY)
            .alias("number_value"),
            conversion_error(col(name), value, data_type).alias("error"),
        )

    return (
        lines.select("line_id", *feed.converted)
        .distinct()
        .select(
            lit(feed.name).alias("table_name"),
            "line_id",
            inline(array(*map(parse_field, feed.converted))),
        )
    )
