"""Spark session setup and concurrent execution of independent Spark actions."""

import math
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

# Number of narrow rows that one task can sort or aggregate in memory.
ROWS_PER_TASK = 500_000

SETTINGS = {
    # Capturing the Python call site costs about a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A study compiles several hundred classes and reuses them across fits and iterations.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Per (session ID, config key): the original value, followed by the override from each active ``settings`` block.
_conf_overrides: dict[tuple[str, str], dict[object, str | None]] = {}
_conf_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended config. Results do not depend on this config or on the time zone."""
    builder = SparkSession.builder.appName("starsift").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session config values for the duration of the block.

    Blocks in different threads may overlap in any order. The most recently entered active block takes precedence,
    and the last one to exit restores the original value.
    """
    session_id = spark._jsparkSession.sessionUUID()
    token = object()

    def apply_latest_value(key: str) -> None:
        value = next(reversed(_conf_overrides[session_id, key].values()))
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

    with _conf_overrides_lock:
        for key, value in values.items():
            _conf_overrides.setdefault(
                (session_id, key), {None: spark.conf.get(key, None)}
            )[token] = value
    try:
        with _conf_overrides_lock:
            for key in values:
                apply_latest_value(key)
        yield
    finally:
        with _conf_overrides_lock:
            for key in values:
                del _conf_overrides[session_id, key][token]
                apply_latest_value(key)
                if len(_conf_overrides[session_id, key]) == 1:
                    del _conf_overrides[session_id, key]


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_task_count(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Return the task count for ``n_rows``: at least one per core, capped at ``get_shuffle_parallelism``."""
    return min(
        max(math.ceil(n_rows / rows_per_task), spark.sparkContext.defaultParallelism),
        get_shuffle_parallelism(spark),
    )


def get_uncapped_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count that limits each task to about ``ROWS_PER_TASK`` rows, with at least one task per core."""
    return max(math.ceil(n_rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently to keep the cluster busy during their small stages.

    Results are returned in the order of ``actions``. Each action inherits the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
