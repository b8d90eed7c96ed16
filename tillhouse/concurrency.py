"""Helpers for submitting independent Spark jobs concurrently."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> dict[Item, Result]:
    """Run ``action`` on each item in a thread pool and return the results keyed by item.

    A load writes a few large tables and many small ones. Submitting them concurrently lets the
    small writes use otherwise idle cores. A failure cancels any actions that have not started.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        # Wrap once per item so that each thread gets its own copy of Spark's local properties.
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
        for future in as_completed(futures.values()):
            future.result()
        return {item: future.result() for item, future in futures.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in input order."""
    results = map_concurrently(
        spark, lambda index: actions[index](), range(len(actions))
    )
    return list(results.values())
