"""Submit independent Spark jobs concurrently so that short jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_parallel(
    spark: SparkSession,
    names: Iterable[str],
    job: Callable[[str], Result],
    max_workers: int = 6,
) -> dict[str, Result]:
    """Run `job` for each name in a thread pool and return results by name. Exceptions propagate."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}
