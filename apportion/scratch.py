"""Scratch folders on shared storage, for intermediate results that must survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from apportion.errors import ApportionError
from apportion.session import defaults
from apportion.sources.files import SharedPath, write_parquet

# Without this setting, Spark keeps a finished job's shuffle files until its plan is garbage collected.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_folders: ContextVar[list[SharedPath]] = ContextVar("scoped_folders")


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise ApportionError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``. It lasts as long as the application or the scope."""
    folder = (
        SharedPath(spark, _get_scratch_root(spark))
        / f"apportion-{purpose}-{uuid.uuid4().hex}"
    )
    folder.make_temporary_folder()
    _scoped_folders.get([]).append(folder)
    return str(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this context on exit. Intended for long-running applications."""
    created_folders: list[SharedPath] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove_temporary_folder()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back with ``spark``, which defaults to the DataFrame's session.

    This truncates the lineage, freezes non-deterministic values, releases upstream shuffle files,
    and gives the optimizer accurate size statistics. The result survives executor loss.
    """
    spark = spark or rows.sparkSession
    path = f"{scratch_folder(spark, 'rows')}/table"
    with defaults(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(path)
