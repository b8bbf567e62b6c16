"""Table readers that enforce the declared schemas."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from urllib.parse import unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

from apportion.concurrency import map_concurrently
from apportion.errors import MissingTableError, SchemaMismatchError
from apportion.functions.choosing import any_of
from apportion.functions.dates import Months
from apportion.model import (
    CENTERS,
    COHORTS,
    ENTRIES,
    LEDGER,
    MONTHLY_LEDGER,
    RULES,
    Table,
)
from apportion.operators.joins import union_all, with_entry
from apportion.sources.csv_files import read_csv
from apportion.sources.files import SharedPath

# A sentinel for each data type, chosen to fall outside the min/max range of any typical file.
_SENTINEL_LITERALS = {
    "bigint": "-9223372036854775807L",
    "string": "'\U0010ffff'",
    "date": "DATE '+10000-01-01'",
    "timestamp": "TIMESTAMP '9999-12-30 00:00:00Z'",
    "decimal(12,2)": "-9999999999.98BD",
    "decimal(5,2)": "-999.98BD",
}


def require_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the declared columns, raising ``SchemaMismatchError`` if any is missing or has the wrong type."""
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {dtype.simpleString()}"
        for name, dtype in table.columns.items()
        if actual_types.get(name) != dtype.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table.name}: {'; '.join(mismatches)}")
    return df.select(*table.columns)


def read_table(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read Parquet files as ``table``.

    The schema is inferred from one file and validated, because reading with the declared schema would silently
    fill missing columns with nulls. Use :func:`require_schema_of_every_file` to validate all files.
    """
    return require_schema(spark.read.parquet(path), table)


def require_schema_of_every_file(spark: SparkSession, table: Table, path: str) -> None:
    """Raise ``SchemaMismatchError`` if any file is missing a declared column or stores it with the wrong type.

    Schema merging detects type conflicts but hides missing columns. To find those, each column gets a sentinel
    default value and the table is filtered for the sentinels. Complete files are skipped using footer statistics,
    while a file missing a column returns the default in every row. Both steps run on the executors.
    """
    try:
        require_schema(spark.read.parquet(path, mergeSchema=True), table)
    except Py4JJavaError as exc:
        if "CANNOT_MERGE" not in str(exc):
            raise
        raise SchemaMismatchError(
            f"{table.name}: its files differ in the type of a column"
        ) from exc

    sentinels = {
        name: _SENTINEL_LITERALS[dtype.simpleString()]
        for name, dtype in table.columns.items()
    }
    defaults = {name: {"EXISTS_DEFAULT": value} for name, value in sentinels.items()}
    fields = [
        StructField(name, dtype, metadata=defaults[name])
        for name, dtype in table.columns.items()
    ]
    df = spark.read.schema(StructType(fields)).parquet(path)
    # Timestamps often have no statistics, so check them separately to avoid scanning the other columns.
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    candidate_files_df = union_all(
        df.where(any_of(col(name) == expr(sentinels[name]) for name in names)).select(
            "_metadata.file_path"
        )
        for names in (timestamp_columns, sentinels.keys() - timestamp_columns)
    )
    for (file,) in candidate_files_df.distinct().toLocalIterator():
        read_table(spark, replace(table, name=unquote(file)), unquote(file))


def create_local_df(
    spark: SparkSession, columns: Mapping[str, DataType], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small local DataFrame, such as a job's reported counts, that needs no Spark tasks to evaluate."""
    schema = StructType([StructField(name, dtype) for name, dtype in columns.items()])
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


class TableSource(ABC):
    """Base class for sources that tables can be read from."""

    spark: SparkSession

    @abstractmethod
    def read(self, table: Table, months: Months = None) -> DataFrame:
        """Read the declared columns of ``table``, skipping files known to contain none of ``months``."""

    def monthly_ledger(self, months: Months = None) -> DataFrame:
        """Return ``read(LEDGER, months)`` with the ``month`` in which each row's entry was incurred."""
        return with_entry(self.read(LEDGER, months), self.entries, how="left").select(
            *MONTHLY_LEDGER.columns
        )

    @property
    def centers(self) -> DataFrame:
        return self.read(CENTERS)

    @property
    def cohorts(self) -> DataFrame:
        return self.read(COHORTS)

    @property
    def entries(self) -> DataFrame:
        return self.read(ENTRIES)

    @property
    def rules(self) -> DataFrame:
        return self.read(RULES)

    @property
    def ledger(self) -> DataFrame:
        return self.read(LEDGER)


class TableFolder(TableSource):
    """A folder with each table at ``<name>.parquet``, falling back to ``<name>.csv``, as a file or folder of files."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._opened: dict[Table, DataFrame] = {}

    def path(self, table: Table, file_format: str = "parquet") -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/{table.name}.{file_format}")

    def read(self, table: Table, months: Months = None) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self._opened[table]

    def verify(self, tables: Sequence[Table]) -> list[Table]:
        """Return the ``tables`` that exist here as Parquet, after validating the schema of every file."""
        existing_tables = [table for table in tables if self.path(table).exists()]

        def validate_schema(table: Table) -> None:
            if len(self.read(table).inputFiles()) > 1:
                require_schema_of_every_file(self.spark, table, str(self.path(table)))

        map_concurrently(self.spark, validate_schema, existing_tables)
        return existing_tables

    def _open(self, table: Table) -> DataFrame:
        if (parquet_path := self.path(table)).exists():
            return read_table(self.spark, table, str(parquet_path))
        if (csv_path := self.path(table, "csv")).exists():
            return read_csv(self.spark, table, str(csv_path))
        raise MissingTableError(
            f"{self.location} has neither {table.name}.parquet nor {table.name}.csv"
        )
