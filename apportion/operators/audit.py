"""Profiling and integrity checks for the five stored tables, since Parquet does not enforce constraints."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from apportion.concurrency import map_concurrently
from apportion.functions.choosing import any_of
from apportion.functions.money import is_within_limits
from apportion.model import LIMITS, STORED_TABLES, Table
from apportion.operators.checks import get_parent_keys
from apportion.operators.joins import skew_safe_join, union_all
from apportion.scratch import materialize
from apportion.sources.tables import TableSource


def profile_tables(tables: TableSource) -> DataFrame:
    """Return the ordinal position, data type as read and null count of each column in the stored tables."""
    return union_all(
        _profile_table(table, tables.read(table)) for table in STORED_TABLES
    )


def store_integrity_audit(tables: TableSource) -> DataFrame:
    """Count violating rows per stored table and constraint type. A valid store has no violations.

    No constraint is assumed to hold, including uniqueness of parent ids. Nulls fail only ``not_null``.

    Duplicate keys and orphaned foreign keys are found first, using only the key columns. As long as there are
    few of them, the rows are then checked against them in one scan without a shuffle.
    """
    return union_all(
        map_concurrently(
            tables.spark, lambda table: _audit_table(tables, table), STORED_TABLES
        )
    )


def _profile_table(table: Table, df: DataFrame) -> DataFrame:
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(field.dataType.simpleString()).alias("data_type"),
            count("*").alias("row_count"),
            count_if(col(field.name).isNull()).alias("null_count"),
        )
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    return _aggregate_to_rows(table, df, column_stats)


def _audit_table(tables: TableSource, table: Table) -> DataFrame:
    df = tables.read(table)
    violation_conditions = {
        "not_null": [col(name).isNull() for name in table.required],
        "range": [
            ~is_within_limits(col(name), data_type)
            for name, data_type in table.columns.items()
            if data_type in LIMITS
        ],
        "unique": [],
        "foreign_key": [],
    }
    for index, (check, values) in enumerate(_find_violating_values(tables, table)):
        flag_col = f"offends_{index}"
        df = skew_safe_join(
            df,
            materialize(values).withColumn(flag_col, lit(True)),
            values.columns,
            "left",
        )
        violation_conditions[check].append(col(flag_col))

    results = [
        struct(
            lit(check).alias("check_name"),
            count("*").alias("rows_checked"),
            count_if(any_of(conditions)).alias("violations"),
        )
        for check, conditions in violation_conditions.items()
    ]
    return _aggregate_to_rows(table, df, results)


def _find_violating_values(
    tables: TableSource, table: Table
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the check name and distinct violating values for each unique and foreign key constraint."""
    df = tables.read(table)
    for key in filter(None, [("id",), table.key]):
        yield "unique", df.groupBy(*key).count().filter(col("count") > 1).drop("count")
    for fk in table.foreign_keys:
        child_keys = df.select(fk.column, lit(False).alias("stored")).dropna()
        parent_keys = get_parent_keys(tables, fk).withColumn("stored", lit(True))
        values = (
            child_keys.union(parent_keys)
            .groupBy(fk.column)
            .agg(bool_or("stored").alias("stored"))
        )
        yield "foreign_key", values.filter(~col("stored")).drop("stored")


def _aggregate_to_rows(
    table: Table, df: DataFrame, aggregates: Sequence[Column]
) -> DataFrame:
    """Compute structs of aggregates in a single pass and return one row per struct."""
    aggregated = df.agg(array(*aggregates).alias("results"))
    return aggregated.select(lit(table.name).alias("table_name"), inline("results"))
