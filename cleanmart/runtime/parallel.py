"""Run independent Spark actions concurrently to improve cluster utilization."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 16

Submit = Callable[[Callable], Future]


@contextmanager
def in_background(spark: SparkSession) -> Iterator[Submit]:
    """Yield a function that submits actions to a thread pool, and wait for all of them on exit.

    Actions inherit the caller's context, job group and tags. A failure is raised on exit.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:

        def submit(action: Callable) -> Future:
            future = pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            futures.append(future)
            return future

        yield submit
    for future in futures:
        future.result()


def run_concurrently[Result](
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the actions concurrently and return their results in order."""
    with in_background(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]


def map_concurrently[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `action` on all items concurrently and return the results in order."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
