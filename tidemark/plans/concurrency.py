"""Concurrent execution of a few independent Spark jobs, to use cores that would otherwise be idle."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")
logger = logging.getLogger(__name__)


def _submit_and_wait(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Future[Result]]:
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        return [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]


def run_all(spark: SparkSession, *actions: Callable[[], Result]) -> list[Result]:
    """Run the actions concurrently and return their results. If any fails, its error is raised after all finish."""
    return [future.result() for future in _submit_and_wait(spark, actions)]


def run_best_effort(
    spark: SparkSession,
    actions: Mapping[str, Callable[[], Result]],
    need_one: bool = False,
) -> dict[str, Result]:
    """Run the actions concurrently and return the successful results by name. Failures are logged and skipped.

    With ``need_one``, the first error is raised if all actions fail.
    """
    results = {}
    futures = _submit_and_wait(spark, list(actions.values()))
    for name, future in zip(actions, futures):
        if future.exception():
            logger.warning("%s failed and is left out: %s", name, future.exception())
        else:
            results[name] = future.result()
    if need_one and futures and not results:
        raise futures[0].exception()
    return results
