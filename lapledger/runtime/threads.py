"""Run independent Spark actions concurrently so that small jobs do not leave executors idle."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 10,
) -> dict[Item, Result]:
    """Run ``action`` on every item, under the caller's job group and scratch scope, and return the results by item."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def call_concurrently(
    spark: SparkSession, callables: Mapping[Item, Callable[[], Result]]
) -> dict[Item, Result]:
    """Run named callables concurrently and return their results keyed by name."""
    return map_concurrently(spark, lambda name: callables[name](), callables)
