"""Spark session setup and configuration tuned for these jobs."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Exploding text into words multiplies its size, so even small stages benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Scoring a batch of texts takes about twenty times its size in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state has one entry per word pair or request id, which outgrows the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. These settings affect performance, not results."""
    builder = SparkSession.builder.appName("placelex")
    spark = builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
    spark.conf.set(SHUFFLE_PARTITIONS, shuffle_partitions(spark))
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, defaulting to one per core in local mode."""
    sc = spark.sparkContext
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and sc.master.startswith(
        "local"
    ):
        return sc.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, int | str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
