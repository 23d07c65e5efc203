"""SparkSession setup and helpers for caching, concurrent actions and shipping code to Python workers."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import StorageLevel, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Performance tuning only. These values do not affect job results.
TUNING_CONF = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Input files are small and sales tables compress well, so by default tasks get too few or too many rows.
    "spark.sql.files.openCostInBytes": "512k",
    # Folds and micro-batches repeat the same plans; these two settings let them reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Each fit checkpoints its training data; without cleanup, checkpoints accumulate in a long-running job.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every column operation makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "shelfcast") -> SparkSession.Builder:
    """Return a session builder with :data:`TUNING_CONF` applied. The caller sets master, memory and partitions."""
    return SparkSession.builder.appName(app_name).config(map=TUNING_CONF)


def derive_session(spark: SparkSession, defaults: Mapping[str, str]) -> SparkSession:
    """Create a session that inherits the config of ``spark`` and uses ``defaults`` for any unset keys."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**defaults, **spark.conf.getAll}.items():
        is_static = key.startswith("spark.") and not new_session.conf.isModifiable(key)
        if inherited_conf.get(key) != value and not is_static:
            new_session.conf.set(key, value)
    return new_session


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session config for actions run inside the context, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], parallelism: int = 4
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    The threads inherit the caller's job group, so cancelling the group cancels all of their jobs.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
