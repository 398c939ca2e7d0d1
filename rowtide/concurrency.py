"""Helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def create_thread_pool(spark: SparkSession, max_workers: int) -> ThreadPoolExecutor:
    """Create a pool that inherits the caller's job group, so frequent short actions can reuse threads."""
    return ThreadPoolExecutor(
        max_workers, initializer=inheritable_thread_target(spark)(lambda: None)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results, or raise the first failure once all have finished.

    The threads inherit the caller's scratch scope and job group, so stopping a stream also cancels their jobs.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
