"""Helpers for creating a Spark session and sharing it between jobs. The library itself works in any session."""

from __future__ import annotations

import contextvars
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keeps the state of streaming aggregations, one row per order, on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A load generates more classes than the default cache size of 100, so every micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_OPEN_FILES = 64


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("dinertrail").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind a batch or streaming DataFrame to an isolated session so these SQL settings do not affect other jobs."""
    spark = df.sparkSession
    view_name = f"moving_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | dict(settings)
    ).items() - isolated_session.conf.getAll.items():
        if isolated_session.conf.isModifiable(key):
            isolated_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def with_concurrent_writers(df: DataFrame) -> DataFrame:
    """Configure a batch or streaming DataFrame so each write task keeps one file open per output partition.

    Otherwise Spark sorts the task's rows by partition, and a single input split of wide rows can make that sort
    spill. A task that reaches ``MAX_OPEN_FILES`` partitions falls back to sorting its remaining rows.
    """
    return with_settings(
        df, {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
    )


def run_concurrently(spark: SparkSession, job: Callable, arguments: Iterable) -> list:
    """Call ``job`` on each argument concurrently, so that small Spark jobs share the cluster instead of queueing."""
    arguments = list(arguments)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(job),
                argument,
            )
            for argument in arguments[1:]
        ]
        return [*map(job, arguments[:1]), *(future.result() for future in futures)]
