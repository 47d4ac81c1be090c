"""SparkSession setup and concurrent job execution. All jobs also work with a caller-provided session."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_PARALLEL_STEPS = 8
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Parquet data is several times larger in memory; this size still fits a typical task's memory budget.
_PARQUET_BYTES_PER_PARTITION = 256 * 2**20

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # IDs compress so well that the default threshold would leave about 10 million rows of a skewed key in one task.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let loops and micro-batches reuse generated code from earlier iterations.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def _local_settings(cores: int) -> dict[str, str]:
    """Return settings for local mode, where inputs are small and per-stage code compilation dominates runtime."""
    return {
        "spark.master": f"local[{cores}]",
        _SHUFFLE_PARTITIONS_KEY: str(cores),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the spark-submit master, or in local mode if ``local_cores`` is set."""
    config = {
        **SETTINGS,
        **(_local_settings(local_cores) if local_cores else {}),
        **(settings or {}),
    }
    return SparkSession.builder.appName("reeltrack").config(map=config).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Increase the shuffle partition count to match the input size and cluster parallelism.

    Adaptive query execution coalesces small partitions, but never splits those of an aggregation or sort.
    """
    target_partitions = max(
        input_bytes // _PARQUET_BYTES_PER_PARTITION,
        spark.sparkContext.defaultParallelism,
    )
    if target_partitions > int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)):
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, target_partitions)


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently so that small ones don't leave the cluster idle.

    Waits for all steps to finish before returning or propagating an exception.
    """
    with ThreadPoolExecutor(_MAX_PARALLEL_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
