"""SparkSession setup for the CLI, and a helper to run independent jobs concurrently."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only, including skew join handling. These settings do not affect results.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# For jobs filtered by customer state. Spark builds a 16 MB Bloom filter from the selected customers and applies it
# to both fact tables before the shuffle. By default it only does so when the customers are small enough to broadcast.
SLICE_SETTINGS = {
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "2g",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": str(1 << 24),
    "spark.sql.optimizer.runtime.bloomFilter.maxNumItems": str(1 << 24),
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(1 << 27),
    "spark.sql.optimizer.runtime.bloomFilter.maxNumBits": str(1 << 27),
}

SMALL_BROADCAST_BYTES = 256 << 10
_BROADCAST_LIMITS = (
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.sql.adaptive.autoBroadcastJoinThreshold",
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one set by ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("orderlens").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit automatic broadcasts to very small tables. Explicit broadcast hints still apply.

    Every broadcast goes through the driver and Spark's threshold is per table, so memory use adds up in a job
    that joins the same rows dozens of times. Thresholds that are already lower are left unchanged.
    """
    thresholds = {key: spark.conf.get(key) for key in _BROADCAST_LIMITS}
    keys_to_lower = [
        key
        for key, value in thresholds.items()
        if value and _parse_bytes(value) > SMALL_BROADCAST_BYTES
    ]
    with using_settings(
        spark, dict.fromkeys(keys_to_lower, str(SMALL_BROADCAST_BYTES))
    ):
        yield


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Run ``job`` on each item concurrently, so executors left idle by one job can be used by the others.

    Waits for all jobs to finish before raising the first failure, so no write is left in progress.
    """
    if len(items) < 2:
        return [job(item) for item in items]
    with ThreadPoolExecutor(max_workers=16) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
