"""Submit independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, as_completed, wait
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Map ``action`` over ``items`` in a thread pool. On the first failure, cancel the other jobs and re-raise."""
    sc = spark.sparkContext
    job_tag = f"apportion-{uuid.uuid4().hex}"

    def run_tagged(item: Item) -> Result:
        sc.addJobTag(job_tag)
        return action(item)

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_tagged), item
            )
            for item in items
        ]
        try:
            for future in as_completed(futures):
                future.result()
        except BaseException:
            pool.shutdown(wait=False, cancel_futures=True)
            # Retry the cancellation: an action between two jobs can only be cancelled once it submits the next.
            while running := [future for future in futures if not future.done()]:
                sc.cancelJobsWithTag(job_tag)
                wait(running, timeout=0.2)
            raise
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent ``actions`` with :func:`map_concurrently` and return their results."""
    return map_concurrently(spark, lambda action: action(), actions)
