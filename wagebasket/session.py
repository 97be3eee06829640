"""SparkSession setup, tuning and concurrency helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings only reduce run time or memory usage; they do not affect results.
SPARK_TUNING_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Keep one sketch per year and region in memory to avoid sort-based aggregation of raw rows.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Streaming state grows with the number of industries, so keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Jobs have most stages in common, so reuse compiled code through the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the call site of every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Master, memory and parallelism come from ``spark-submit``."""
    settings = {**SPARK_TUNING_CONF, **(config or {})}
    return SparkSession.builder.appName("wagebasket").config(map=settings).getOrCreate()


@contextmanager
def tuned(spark: SparkSession, setting: str, value: int) -> Iterator[None]:
    """Temporarily override a Spark setting.

    The override is visible to other threads, so results must not depend on it.
    """
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs can use idle cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
