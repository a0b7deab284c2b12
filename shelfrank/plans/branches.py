"""Run independent branches of a job concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, *branches: Callable[[], Result]
) -> list[Result]:
    """Run the branches concurrently so that straggler tasks do not leave the cluster idle.

    Each branch inherits the caller's job group, tags and scratch scope. All branches finish before
    any exception is propagated.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(branch))
            for branch in branches
        ]
    return [future.result() for future in futures]


def run_for_each(
    spark: SparkSession, keys: Iterable[Key], branch: Callable[[Key], Result]
) -> dict[Key, Result]:
    """Run ``branch`` concurrently for each key and return the results by key."""
    keys = list(keys)
    return dict(
        zip(keys, run_concurrently(spark, *(partial(branch, key) for key in keys)))
    )
