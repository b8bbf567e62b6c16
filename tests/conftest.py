from __future__ import annotations

import os
from collections.abc import Callable
from itertools import count

import pytest
from pyspark.sql import SparkSession

from apportion import Store, TableFolder, build_session
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Disable the C2 JIT compiler: it would compete for CPU with thousands of tiny jobs that don't benefit from it.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.driver.memory": "4g",
    }
    # Allow two attempts per task so tests can inject a task failure.
    session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_folder() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables_of(spark, tmp_path) -> Callable[..., TableFolder]:
    """Return a factory that writes rows, keyed by table name, to a new directory. Omitted tables are empty."""
    counter = count()
    return lambda **rows: TableFolder(
        spark, write_tables(tmp_path / f"tables-{next(counter)}", **rows)
    )


@pytest.fixture
def store_of(tables_of) -> Callable[..., Store]:
    """Return a factory that creates a store from rows keyed by table name."""

    def create_store(**rows) -> Store:
        tables = tables_of(**rows)
        return Store.adopt(tables, f"{tables.location}-store")

    return create_store
