"""Helpers for running independent Spark actions concurrently."""

import operator
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from linktime.settings import MAX_PARALLEL_JOBS

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")


def parallel_map(
    spark: SparkSession, action: Callable[[Item], Outcome], items: Iterable[Item]
) -> list[Outcome]:
    """Apply ``action`` to each item in a bounded thread pool to reduce cluster idle time."""
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS.of(spark)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently with ``parallel_map`` and return their results in order."""
    return parallel_map(spark, operator.call, actions)
