"""Lossless CSV reading and writing.

Files are UTF-8 with a header line. Quotes are doubled, as in RFC 4180. Nulls are written as empty fields and
empty strings as ``""``. Values may contain line breaks, so files are not splittable across tasks: provide many
files rather than one huge one. Lines are written with LF; in a file with CRLF line endings, a CRLF
inside a value is read as LF.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from apportion.errors import SchemaMismatchError
from apportion.model import Table

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}


def write_csv(
    rows: DataFrame,
    folder: str,
    folder_per: Sequence[str] = (),
    rows_per_file: int = 1_000_000,
) -> None:
    """Write ``rows`` to a new folder, partitioned by the ``folder_per`` columns."""
    writer = rows.write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=rows_per_file
    ).partitionBy(*folder_per)
    writer.csv(folder, lineSep="\n", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def read_csv(spark: SparkSession, table: Table, folder: str) -> DataFrame:
    """Read a folder of CSV files using the schema of ``table``.

    A malformed record fails the job, and so does a header that does not list exactly the declared columns in order.
    """
    # Spark's header check is case-insensitive. A line that differs from a header only in case could also be part of a
    # multiline value, so check the file's actual header.
    header_pattern = f'^\N{BYTE ORDER MARK}?("?({"|".join(table.columns)})"?(,|$))++$'
    has_case_mismatch = col("value").rlike(f"(?i){header_pattern}") & ~col(
        "value"
    ).rlike(header_pattern)
    for (file,) in (
        spark.read.text(folder)
        .filter(has_case_mismatch)
        .select("_metadata.file_path")
        .distinct()
        .toLocalIterator()
    ):
        header = (
            spark.read.options(**_CSV_OPTIONS)
            .csv(unquote(file), multiLine=True)
            .columns
        )
        if not table.columns.keys() >= set(header):
            raise SchemaMismatchError(
                f"{unquote(file)} has the header {','.join(header)}"
            )
    return read_trusted_csv(spark, table.schema, folder)


def read_trusted_csv(spark: SparkSession, schema: StructType, folder: str) -> DataFrame:
    """Read files written by :func:`write_csv`, skipping the extra header validation pass."""
    # Spark reads an unquoted empty field as nullValue, then converts every string equal to nullValue to
    # null. A random sentinel that occurs in no file keeps quoted empty strings and other values from becoming null.
    return spark.read.options(**_CSV_OPTIONS).csv(
        folder,
        schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=uuid.uuid4().hex,
    )
