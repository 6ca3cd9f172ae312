"""Run independent Spark actions concurrently to reduce cluster idle time."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ratingflow.scaling.sizing import is_small


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run all actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def run_concurrently_if_small(df: DataFrame, *actions: Callable[[], Any]) -> list:
    """Run actions that each shuffle ``df``: concurrently if it is small, otherwise sequentially to limit disk usage."""
    return (
        run_concurrently(df.sparkSession, *actions)
        if is_small(df)
        else [action() for action in actions]
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Any], Any], arguments: Iterable
) -> list:
    return run_concurrently(
        spark, *(partial(action, argument) for argument in arguments)
    )
