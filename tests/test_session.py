"""Test Spark session config defaults and concurrent job execution."""

import time

import pytest

from apportion.concurrency import map_concurrently
from apportion.session import defaults

CHOSEN = "spark.sql.shuffle.partitions"
OPEN = "spark.sql.files.maxRecordsPerFile"


def test_defaults_apply_only_to_unset_keys_and_revert_on_exit(spark):
    with defaults(spark, {CHOSEN: "3", OPEN: "7"}):
        assert (spark.conf.get(CHOSEN), spark.conf.get(OPEN)) == ("8", "7")
    assert (spark.conf.get(CHOSEN), spark.conf.get(OPEN, None)) == ("8", None)


def test_map_concurrently_preserves_input_order(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [10**7, 0, 5]
    ) == [10**7, 0, 5]


def test_map_concurrently_cancels_running_jobs_on_first_failure(spark):
    def run_job(item):
        if item == "endless":
            return (
                spark.range(0, 10**15, numPartitions=1)
                .selectExpr("max(xxhash64(id))")
                .first()
            )
        while not spark.sparkContext.statusTracker().getActiveJobsIds():
            time.sleep(0.05)
        raise LookupError(item)

    with pytest.raises(LookupError):
        map_concurrently(spark, run_job, ["endless", "failing"])
