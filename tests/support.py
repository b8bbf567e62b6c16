"""Test helpers for comparing DataFrames with reference SQL and inspecting results and query plans."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from decimal import Decimal

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.builders import ALL_TABLES

# Force large-table query plans on small test data: joins shuffle and partitions are not coalesced.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def run_sql(query: str, folder: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in ALL_TABLES:
            conn.read_parquet(f"{folder}/{table.name}.parquet").create_view(table.name)
        return conn.sql(query).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_matches_sql(df: DataFrame, query: str, folder: str) -> None:
    """Assert that ``df`` matches the query's schema and rows, in any row order. Doubles are compared approximately."""
    actual = df.toArrow()
    expected = run_sql(query, folder)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    actual_values, expected_values = (
        Counter(to_tuples(table.drop_columns(double_columns)))
        for table in (actual, expected)
    )
    assert (actual_values - expected_values, expected_values - actual_values) == (
        {},
        {},
    )
    sort_keys = [
        (name, "ascending")
        for name in actual.column_names
        if name not in double_columns
    ]
    for name in double_columns:
        actual_values, expected_values = (
            table.sort_by(sort_keys)[name].to_pylist() for table in (actual, expected)
        )
        assert actual_values == [
            None if value is None else pytest.approx(value, rel=1e-9)
            for value in expected_values
        ]


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples (scalars for a single column), converting dates and decimals to strings."""
    selected_df = df.select(*columns) if columns else df
    rows = [
        tuple(str(value) if type(value) in (date, Decimal) else value for value in row)
        for row in to_tuples(selected_df.orderBy(*selected_df.columns).toArrow())
    ]
    return [row[0] for row in rows] if len(selected_df.columns) == 1 else rows


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
