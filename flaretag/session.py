"""Helpers for session configuration, the shared checkpoint directory and concurrent Spark jobs."""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_BYTES_KEY = "spark.flaretag.broadcastBytes"
SMALL_INPUT_BYTES_KEY = "spark.flaretag.smallInputBytes"
_DEFAULT_LIMITS = {BROADCAST_BYTES_KEY: 64 << 20, SMALL_INPUT_BYTES_KEY: 16 << 20}

MAX_CONCURRENT_JOBS = 8

_CHECKPOINT_DIR_LOCK = threading.Lock()

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The library also works with any caller-provided session."""
    options = {**_SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("flaretag").config(map=options).getOrCreate()


def get_byte_limit(spark: SparkSession, config_key: str) -> int:
    """Return the session's limit for ``BROADCAST_BYTES_KEY`` or ``SMALL_INPUT_BYTES_KEY``."""
    return int(spark.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``, which must be accessible from every node.

    The setting is optional only in local mode, where it defaults to a subdirectory of the warehouse directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/flaretag-work"
    with _CHECKPOINT_DIR_LOCK:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint directory so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def clean_shuffle_files(df: DataFrame) -> None:
    """Remove the shuffle files of ``df`` after it has been checkpointed.

    Otherwise they stay on the executors' disks until garbage collection runs on the driver.
    """
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, then remove its upstream shuffle files to free disk space."""
    checkpointed_df = checkpoint(df)
    clean_shuffle_files(df)
    return checkpointed_df


def checkpoint_with_sum(df: DataFrame, value: Column) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and sum the integer expression ``value`` in the same pass.

    Uses a named metric because an ``Observation`` object would make a Spark 4.1 session unserializable,
    breaking prediction for every MLlib model subsequently fitted in that session.
    """
    observed_df = df.observe("sum", F.sum(value))
    checkpointed_df = checkpoint(observed_df)
    metrics = observed_df._jdf.queryExecution().observedMetrics()
    return checkpointed_df, (
        (metrics.apply("sum").get(0) or 0) if metrics.contains("sum") else 0
    )


def write_scratch(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` like ``checkpoint``, but as Parquet, which provides size statistics and column pruning."""
    path = new_folder(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that reading it requires no Python task."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark jobs by calling ``func`` on each item in a thread pool. Results keep the input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap per item so that each thread gets its own copy of the job's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
