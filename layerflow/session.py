"""Spark session setup and helpers for scratch storage, caching and concurrent execution."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from layerflow.filesystem import TemporaryFolder

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Text scoring and writing one file per day are expensive even for small partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Listing a few months of daily partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Concurrent writers avoid a sort when a task writes to only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # A run has more distinct stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each AQE update sends listeners the full plan description, including every flag and literal.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}

_COALESCE_CACHED_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

_cache_lock = Lock()
_scoped_temp_dirs: ContextVar[list[TemporaryFolder]] = ContextVar("scoped_folders")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library's results do not depend on these settings."""
    builder = SparkSession.builder.appName("layerflow")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory shared by all executors that lasts until the application ends.

    It is created under ``spark.checkpoint.dir``, which is required except in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="layerflow-"))
        checkpoint_dir = sc.getCheckpointDir()
    temp_dir = TemporaryFolder(spark, checkpoint_dir)
    _scoped_temp_dirs.get([]).append(temp_dir)
    return temp_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete scratch directories created in the block. Long-running streams need this."""
    temp_dirs: list[TemporaryFolder] = []
    token = _scoped_temp_dirs.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_temp_dirs.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so executor loss cannot change its rows."""
    path = f"{create_scratch_dir(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block. Lost partitions are recomputed.

    The cache is populated eagerly so that concurrent actions do not each compute ``df``.
    """
    conf = df.sparkSession.conf
    with _cache_lock:
        # Let AQE coalesce cached partitions, or writes produce one file per shuffle partition.
        previous_value = conf.get(_COALESCE_CACHED_CONF)
        conf.set(_COALESCE_CACHED_CONF, "true")
        try:
            df.persist()
        finally:
            conf.set(_COALESCE_CACHED_CONF, previous_value)
    try:
        df.count()
        yield df
    finally:
        df.unpersist()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        make_inheritable = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, make_inheritable(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it can eliminate joins."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
