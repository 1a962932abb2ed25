"""Deduplicate redelivered records in a stream."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT_BUCKETS = 64


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``, however late duplicates arrive; the state holds only the keys.

    Streaming deduplication has no map-side combine, so rows are first deduplicated on a salted
    key. At most ``SALT_BUCKETS`` duplicates of a hot key then reach the same task.
    """
    salted = stream.withColumn("_salt", F.spark_partition_id() % SALT_BUCKETS)
    return salted.dropDuplicates([key, "_salt"]).drop("_salt").dropDuplicates([key])


def deduplicate_within_batches(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[tuple[str, str]]
) -> DataFrame:
    """Keep the first row per key in each Arrow batch, sorted by ``order_by``, without state.

    Custom stateful operators have no map-side combine either, so this limits skew from hot keys.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by(order_by)
            indexed = pa.table(sorted_batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield sorted_batch.take(first_indices["row_min"].to_numpy())

    return stream.mapInArrow(keep_first_per_key, stream.schema)
