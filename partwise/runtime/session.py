"""Helpers to create a Spark session and share it safely between threads."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_CATALOG_SETTINGS = ("spark.sql.catalog", "spark.sql.defaultCatalog")

_settings_lock = threading.RLock()


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("partwise").config(map=dict(settings or {}))
    return (builder.master(master) if master else builder).getOrCreate()


def with_isolated_catalog(spark: SparkSession) -> SparkSession:
    """Create a session with the same SparkContext and settings, but an empty in-memory catalog."""
    builder = getattr(spark._jvm, "org.apache.spark.sql.classic.SparkSession").builder()
    jvm_session = builder.config(
        "spark.sql.catalogImplementation", "in-memory"
    ).create()
    session = SparkSession(spark.sparkContext, jvm_session)
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) and not key.startswith(_CATALOG_SETTINGS):
            session.conf.set(key, value)
    return session


def local_settings(cores: int) -> dict[str, str]:
    """Return settings for local mode, where Spark's cluster defaults only add overhead."""
    return {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        # Listing local folders on the driver is faster than starting a Spark job to do it.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, running all tasks in one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block.

    Settings are session-wide, so a lock serialises the blocks that override any.
    """
    if not settings:
        yield
        return
    with _settings_lock:
        previous = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, str(value))
            yield
        finally:
            for key, value in previous.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so straggler tasks don't leave the cluster idle.

    All jobs finish before the first failure is raised, so no writes are left in progress.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument callables with ``map_concurrently``."""
    return map_concurrently(spark, lambda action: action(), actions)
