"""Replay a stored table as a stream of micro-batches.

Replays are incremental: reusing an output folder delivers only rows added since the last run.
"""

import hashlib
import math
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from placelex import files
from placelex.sources.tables import Tables

NUM_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
_COMPLETE = "_COMPLETE"


def limit_files_per_trigger(
    reader: DataStreamReader, file_count: int
) -> DataStreamReader:
    files_per_batch = min(
        max(math.ceil(file_count / NUM_BATCHES), 1), MAX_FILES_PER_BATCH
    )
    return reader.option("maxFilesPerTrigger", files_per_batch)


def _write_once(df: DataFrame, path: str) -> None:
    if not files.exists(df.sparkSession, f"{path}/{_COMPLETE}"):
        df.write.mode("overwrite").parquet(path)
        files.create_marker(df.sparkSession, f"{path}/{_COMPLETE}")


def read_table_stream(
    tables: Tables, name: str, output: str, *columns: str
) -> DataFrame:
    """Read the given columns of a table as a stream, with no ordering guarantee.

    A table with enough files is streamed in place. If it initially has fewer files than batches,
    each file is first repartitioned into several files in the landing folder.
    """
    spark = tables.spark
    landing_dir = f"{output}/landing"
    df = tables.read(name).select(*columns)
    input_files = df.inputFiles()
    reader = spark.readStream.schema(df.schema)
    if not 0 < len(input_files) < NUM_BATCHES and not files.exists(spark, landing_dir):
        return limit_files_per_trigger(reader, len(input_files)).parquet(
            tables.path(name)
        )

    splits_per_file = NUM_BATCHES * math.ceil(
        df.rdd.getNumPartitions() / len(input_files)
    )
    for uri in input_files:
        repartitioned = (
            spark.read.schema(df.schema)
            .parquet(unquote(uri))
            .repartition(splits_per_file)
        )
        _write_once(
            repartitioned, f"{landing_dir}/{hashlib.sha256(uri.encode()).hexdigest()}"
        )
    return limit_files_per_trigger(reader, splits_per_file * len(input_files)).parquet(
        landing_dir, recursiveFileLookup=True
    )


def replay_in_order(df: DataFrame, order_col: str, output: str) -> Iterator[DataFrame]:
    """Land ``df`` in ascending ranges of the integer ``order_col``; yield the stream after each.

    A file source does not guarantee the order of existing files, so the caller must let its job
    catch up before requesting the next range. Each range's folder is named after its upper bound.
    The last range of a previous run is yielded again in case that run was interrupted. Raises
    ``ValueError`` if rows were added to a range that has already been delivered.
    """
    spark = df.sparkSession
    landing_dir = f"{output}/landing"
    sort_key = F.col(order_col)
    range_ends = sorted(map(int, files.list_directory(spark, landing_dir)))
    resume_index = max(len(range_ends) - 1, 0)
    if landed_ends := [
        end
        for end in range_ends
        if files.exists(spark, f"{landing_dir}/{end}/{_COMPLETE}")
    ]:
        delivered = spark.read.schema(df.schema).parquet(
            *(f"{landing_dir}/{end}" for end in landed_ends)
        )
        if df.filter(sort_key <= landed_ends[-1]).count() > delivered.count():
            raise ValueError(f"rows arrived out of {order_col} order")
    pending = df.filter(sort_key > range_ends[-1]) if range_ends else df
    min_key, max_key = pending.agg(F.min(sort_key), F.max(sort_key)).first()
    if min_key is not None:
        range_ends += sorted(
            {
                min_key + (max_key - min_key) * (n + 1) // NUM_BATCHES
                for n in range(NUM_BATCHES)
            }
        )

    for i in range(resume_index, len(range_ends)):
        remaining = df.filter(sort_key > range_ends[i - 1]) if i else df
        _write_once(
            remaining.filter(sort_key <= range_ends[i]),
            f"{landing_dir}/{range_ends[i]}",
        )
        yield spark.readStream.schema(df.schema).parquet(
            landing_dir, recursiveFileLookup=True
        )
