"""Read and write a corpus as a single stream of token ids, packed with Simple-8b.

``OUTPUT/tokens`` is a Parquet table sorted by ``doc_id`` across and within files:

- ``doc_id``, ``n_tokens``: the document id and its token count, including the EOS token;
- ``part``, ``offset``: the file's partition id, and the document's token offset in that file;
- ``words``: the Simple-8b encoded ids, as little-endian 64-bit words;
- ``blocks``: the word offset of each block of ``BLOCK_IDS`` ids, then the total word count.

``OUTPUT/parts`` is written last and gives each file's ``start`` in the stream. Parquet serves only
as the container, so that Spark commits the files and retries lost tasks on any file system.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelex.llm import simple8b
from placelex.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from placelex.llm.corpus import sanitize_text
from placelex.llm.tokenizing import broadcast_tokenizer
from placelex.operators.joins import join_narrow, get_shuffle_partitions

BLOCK_IDS = 256
END_ID = 2
_TOKEN_FILE_SCHEMA = (
    "doc_id long, n_tokens long, part int, offset long, words binary, blocks array<int>"
)


def _pack_token_ids(token_ids: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Build the ``words`` and ``blocks`` columns for the documents delimited by ``offsets``."""
    block_counts = -(-np.diff(offsets) // BLOCK_IDS)
    block_starts = np.repeat(offsets[:-1], block_counts) + BLOCK_IDS * concat_ranges(
        np.zeros_like(block_counts), block_counts
    )
    words, block_word_offsets = simple8b.encode(
        token_ids, np.append(block_starts, len(token_ids))
    )
    first_block = lengths_to_offsets(block_counts)
    first_word = block_word_offsets[first_block]
    boundaries = block_word_offsets[concat_ranges(first_block[:-1], block_counts + 1)]
    boundaries -= np.repeat(first_word[:-1], block_counts + 1)
    return {
        "words": to_binary_array(words.astype("<u8"), first_word),
        "blocks": to_list_array(
            boundaries.astype(np.int32), lengths_to_offsets(block_counts + 1)
        ),
    }


def write_token_files(
    documents_df: DataFrame,
    output_dir: str,
    tokenizer_file: str | None = None,
    eos_id: int = END_ID,
) -> None:
    """Tokenize each row's ``text``, append ``eos_id`` and write the ids in ``doc_id`` order.

    Null or empty text produces only the EOS token. Rows are not deduplicated, so a document that a
    data mix repeats is repeated in the stream. Ties on ``doc_id`` are broken by text hash, and null
    ids sort last. Other columns are ignored, and empty input produces an empty stream.
    """
    spark = documents_df.sparkSession
    create_encoder = broadcast_tokenizer(spark, tokenizer_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens_written = create_encoder(), 0
        for batch in slice_batches(batches):
            token_ids, offsets = encoder.encode(batch["text"])
            token_ids = np.insert(token_ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            index_columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "part": np.full(len(batch), TaskContext.get().partitionId(), np.int32),
                "offset": tokens_written + offsets[:-1],
            }
            yield pa.record_batch(index_columns | _pack_token_ids(token_ids, offsets))
            tokens_written += len(token_ids)

    # Identical rows can go in any order, so salt with the input partition id to avoid skew.
    rows_df = documents_df.select(
        F.col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        F.spark_partition_id().alias("split"),
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text"), "split"]
    sorted_df = rows_df.repartitionByRange(
        get_shuffle_partitions(rows_df), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    sorted_df.mapInArrow(encode_batches, _TOKEN_FILE_SCHEMA).write.parquet(
        f"{output_dir}/tokens", compression="none"
    )

    tokens_df = spark.read.schema(_TOKEN_FILE_SCHEMA).parquet(f"{output_dir}/tokens")
    parts_df = tokens_df.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    start_offset = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    parts_df.withColumn("start", start_offset).write.parquet(f"{output_dir}/parts")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)``, where ``start`` is the token offset in the stream.

    ``ids`` holds little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "words"):
            token_ids = simple8b.decode(flatten_bytes(batch["words"])[0].view("<u8"))
            ids_column = to_binary_array(
                token_ids.astype("<u4"),
                lengths_to_offsets(batch["n_tokens"].to_numpy()),
            )
            yield batch.drop_columns("words").append_column("ids", ids_column)

    parts_df = spark.read.parquet(f"{input_dir}/parts").select("part", "start")
    tokens_df = join_narrow(
        spark.read.schema(_TOKEN_FILE_SCHEMA).parquet(f"{input_dir}/tokens"),
        parts_df,
        "part",
    )
    packed_df = tokens_df.selectExpr(
        "doc_id", "start + offset AS start", "n_tokens", "words"
    )
    return packed_df.mapInArrow(
        decode_batches, "doc_id long, start long, n_tokens long, ids binary"
    )


def decode_token_range(
    words: bytes, blocks: list[int], start: int, end: int
) -> np.ndarray:
    """Return one stored row's token ids in ``[start, end)``, decoding only the blocks needed."""
    start_block, end_block = np.minimum(
        [start // BLOCK_IDS, -(-end // BLOCK_IDS)], len(blocks) - 1
    )
    token_ids = simple8b.decode(
        np.frombuffer(words, "<u8")[blocks[start_block] : blocks[end_block]]
    )
    return token_ids[start - start_block * BLOCK_IDS : end - start_block * BLOCK_IDS]
