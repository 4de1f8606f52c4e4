"""Helpers for building a Spark session and running a job's independent steps concurrently."""

import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
Counts = dict[str, int]

log = logging.getLogger("ardoise")

MAX_ARROW_BATCH_BYTES = 6 * 2**20

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# None of these settings affect results. The first is a static config and must be set at startup.
STARTUP_SETTINGS = {
    # Daily loads and micro-batches reuse more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join over sort-merge join when the partitions are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Send long text to Python in small Arrow batches, since batch size drives worker memory usage.
    _ARROW_BATCH_SETTING: str(MAX_ARROW_BATCH_BYTES),
    # Streams never drop late data, so their state must not be limited by the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings as defaults. If `master` is omitted, Spark chooses one."""
    builder = SparkSession.builder.appName("ardoise").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    local_settings = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism
    }
    for name, value in (
        RECOMMENDED_SETTINGS | (local_settings if is_single_machine(spark) else {})
    ).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `MAX_ARROW_BATCH_BYTES`, unless the session already sets a limit.

    Several copies of a batch are held in memory during transfer. A row over the limit is still sent whole,
    and the limit does not affect results.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, MAX_ARROW_BATCH_BYTES)


def with_settings(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> SparkSession:
    """Return a new session with the config of `spark` overridden by `settings`. `spark` is not modified."""
    session = spark.newSession()
    inherited = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for name, value in {**inherited, **settings}.items():
        session.conf.set(name, value)
    return session


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which is also the maximum useful number of splits for a skewed key."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, waiting for all to finish before raising any exception."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def log_metrics(job: str, metrics: dict) -> dict:
    """Log a job's metrics and return them unchanged."""
    log.info(
        "%s: %s", job, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )
    return metrics
