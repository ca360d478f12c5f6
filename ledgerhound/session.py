"""Spark session configuration and helpers. The settings tune performance and do not affect job results."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Payments can be heavily skewed by customer or device, so splitting skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Loading ICU case mappings stalls each new JVM for seconds on its first lower(). Java's mappings are sufficient.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording a Python call site for every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("ledgerhound").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run one Spark action per item concurrently, so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
