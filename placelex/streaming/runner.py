"""Run streaming queries until all available data has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from placelex.session import SHUFFLE_PARTITIONS, default_settings, shuffle_partitions

# By default Spark starts a task for each file of a batch just to look up its size.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> None:
    parallelism_settings = {
        _LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism,
        SHUFFLE_PARTITIONS: shuffle_partitions(spark),
    }
    with default_settings(spark, parallelism_settings):
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def apply_batches(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None], output: str
) -> None:
    """Call ``process_batch`` with each new batch and its ID. Failed batches replay on restart."""
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    _run_available_now(stream.sparkSession, writer, f"{output}/progress")


def append_to_table(
    stream: DataFrame, output: str, name: str, *partition_cols: str
) -> DataFrame:
    """Append new rows to a Parquet table exactly once, and return the table."""
    path = f"{output}/{name}"
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_cols)
    )
    _run_available_now(stream.sparkSession, writer, f"{output}/{name}_progress")
    return stream.sparkSession.read.schema(stream.schema).parquet(path)
