"""Helpers for creating a Spark session and running independent steps concurrently."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# These settings do not affect results; all functions also work with an externally created session.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    MAX_FILE_WRITERS_SETTING: "4",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_STEPS = 12

# Maps (session, setting name) to (reference count, original value).
_active_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_overrides_lock = threading.Lock()


def create_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for a job. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Apply a default to an unset session setting until the last context using it exits."""
    with _overrides_lock:
        ref_count, original_value = _active_overrides.get((spark, name)) or (
            0,
            spark.conf.get(name, None),
        )
        if original_value is None:
            spark.conf.set(name, value)
        _active_overrides[spark, name] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _overrides_lock:
            ref_count, original_value = _active_overrides.pop((spark, name))
            if ref_count > 1:
                _active_overrides[spark, name] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(name)


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run steps in a thread pool so that small Spark jobs don't leave the cluster idle.

    Results are returned in input order. Jobs inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
