"""Submit independent Spark actions concurrently, so that short jobs share the cluster."""

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from statistics import median_low
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 12

Item = TypeVar("Item")
Result = TypeVar("Result")


def submit(pool: ThreadPoolExecutor, func: Callable[[], Result]) -> Future[Result]:
    """Submit ``func`` to a thread that inherits the caller's job group and scheduler pool."""
    return pool.submit(inheritable_thread_target(SparkSession.active())(func))


def run_concurrently(*funcs: Callable[[], Any]) -> list[Any]:
    """Run ``funcs`` concurrently and return their results in argument order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [submit(pool, func) for func in funcs]
        return [future.result() for future in futures]


def map_concurrently(
    func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item using :func:`run_concurrently`."""
    return run_concurrently(*[partial(func, item) for item in items])


def get_cache_capacity_bytes(spark: SparkSession) -> int:
    """Estimate the total storage memory of the current executors, in bytes."""
    # PySpark does not expose this API. On a cluster, one entry is the driver, not an executor.
    memory_status = (
        spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().toList()
    )
    capacities = [
        memory_status.apply(index)._1() for index in range(memory_status.size())
    ]
    return median_low(capacities) * max(len(capacities) - 1, 1)


class WeightedSemaphore:
    """Limits the total weight of concurrent reservations. An oversized reservation runs alone."""

    def __init__(self) -> None:
        self._changed = threading.Condition()
        self._taken = 0

    @contextmanager
    def reserve(self, weight: int, capacity: float) -> Iterator[None]:
        """Block until ``weight`` fits in ``capacity`` or nothing is reserved; release on exit."""
        with self._changed:
            self._changed.wait_for(
                lambda: not self._taken or self._taken + weight <= capacity
            )
            self._taken += weight
        try:
            yield
        finally:
            with self._changed:
                self._taken -= weight
                self._changed.notify_all()
