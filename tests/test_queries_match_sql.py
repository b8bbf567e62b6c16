"""Test that each query matches its reference SQL and uses scalable physical plans."""

import re
import sys
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from apportion.queries import catalog
from tests.support import (
    LARGE_TABLE_CONF,
    assert_matches_sql,
    get_physical_plan,
    run_sql,
    settings,
    to_tuples,
)

QUERIES = catalog()
SQL = {
    name: getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
ORDERED_QUERIES = [
    "rule_coverage",
    "cohort_monthly",
    "cohort_category_monthly",
    "center_monthly",
    "center_allocation_balance",
    "center_allocation_variance",
]

# Spark session config for each dataset fixture.
CONF_BY_DATASET = {
    "small_folder": {},
    "awkward_folder": {
        **LARGE_TABLE_CONF,
        "spark.sql.session.timeZone": "America/Los_Angeles",
    },
    "empty_folder": {},
}


@pytest.fixture(scope="module")
def written():
    """Capture every DataFrame passed to a DataFrameWriter, grouped by Spark session."""
    dfs_by_session = defaultdict(list)
    original_init = DataFrameWriter.__init__

    def capture_and_init(writer, df):
        dfs_by_session[df.sparkSession].append(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", capture_and_init)
        yield dfs_by_session


@pytest.fixture(scope="module")
def checks(request, spark, written):
    """Run the selected cases concurrently in separate sessions, since queries on tiny tables are mostly idle."""
    folders = {dataset: request.getfixturevalue(dataset) for dataset in CONF_BY_DATASET}

    def check_query(name, tables):
        session = spark.newSession()
        with settings(session, CONF_BY_DATASET[tables]):
            result_df = QUERIES[name](session, folders[tables])
            if SQL[name]:
                assert_matches_sql(result_df, SQL[name], folders[tables])
            else:
                assert result_df.isEmpty() == (tables == "empty_folder")
            for df in (*written.pop(session, []), result_df):
                assert not re.search(
                    "CartesianProduct|NestedLoopJoin|BatchEvalPython",
                    get_physical_plan(df),
                )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(check_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", CONF_BY_DATASET)
@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name, tables):
    checks[name, tables].result()


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_reports_are_sorted_newest_first_then_by_code_point(
    spark, awkward_folder, name
):
    assert to_tuples(QUERIES[name](spark, awkward_folder).toArrow()) == to_tuples(
        run_sql(SQL[name], awkward_folder)
    )
