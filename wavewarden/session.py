"""Spark session configuration and parallelism helpers."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

TASK_ROWS_SETTING = "spark.wavewarden.taskRows"

_DEFAULT_TASK_ROWS = 500_000
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs build many small plans, so skip call-site capture and cache more generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Keep streaming state on disk so it can exceed the heap, and checkpoint only its changelog.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Create a session for jobs; master, memory and partition counts come from spark-submit."""
    builder = SparkSession.builder.appName("wavewarden").config(
        map=_SETTINGS | (settings or {})
    )
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC and apply state store and shuffle defaults.

    The state store defaults to RocksDB. In local mode, shuffles default to one partition per core,
    since streams keep a state store per partition (200 by default) and never coalesce them.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for name, value in _STATE_STORE_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    if spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is None and is_local(spark):
        spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
        )
    return spark


@contextmanager
def overriding(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings for work started inside a `with` block."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def task_count(spark: SparkSession) -> int:
    """Return the partition count for stages with a high per-row cost.

    Spark sizes partitions by bytes, which would give these stages too little parallelism.
    """
    return max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)),
        spark.sparkContext.defaultParallelism,
    )


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to sort or group in memory."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def compute_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that scales with `n_rows` to bound the rows buffered per task."""
    return max(task_count(spark), math.ceil(n_rows / get_rows_per_task(spark)))


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps in parallel threads to make use of idle cores."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
