"""Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    items: Iterable[Item],
    action: Callable[[Item], Result],
    at_once: int = 5,
) -> list[Result]:
    """Run ``action`` on each item and return the results in order. A failure is raised after all actions finish."""
    with ThreadPoolExecutor(at_once) as pool:
        # Give each action its own copy of the job group and other local properties, since Spark mutates them.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
