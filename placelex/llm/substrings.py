"""Exact substring deduplication across documents, using prefix-partitioned suffix trees.

Each shuffled suffix carries its words, so shuffling all of them would move the corpus many times
over. A prefilter therefore skips text that cannot be a duplicate: spans whose minimizer (a sampled
seed, half a window long) is sampled nowhere else. The remaining suffixes are partitioned by prefix.
In each group's subtree, the leaves under a deep internal node are occurrences of a repeated
substring, and those that are consecutive in a document merge into a maximal repeated passage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelex.llm.arrays import (
    to_binary_array,
    combine_hashes,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
    splitmix64,
    slice_batches,
)
from placelex.llm.corpus import get_document_texts
from placelex.llm.suffix_trees import PrefixPartition, find_repeated_leaves
from placelex.llm.words import Words
from placelex.sources.tables import repartition_small_scan
from placelex.workspace import materialize_as_table

MIN_WORDS = 13
SUFFIXES_PER_GROUP = 50_000
_MAX_CACHED_SEEDS = 1 << 20
# A run is ``suffixes`` consecutive suffixes of a document, beginning at word index ``start``.
_RUN_SCHEMA = "doc_id long, start int, suffixes int"


def _build_run_columns(
    doc_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        "doc_id": doc_ids,
        "start": starts.astype(np.int32),
        "suffixes": lengths.astype(np.int32),
    }


def _with_runs(texts_df: DataFrame, runs_df: DataFrame, how: str) -> DataFrame:
    doc_runs_df = runs_df.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "suffixes")).alias("runs")
    )
    return texts_df.join(materialize_as_table(doc_runs_df), "doc_id", how)


def _merge_runs(
    words: Words, runs: pa.Array, extend_by: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend runs by ``extend_by`` and merge them; return text indices, start words and lengths."""
    text_idx = segment_ids(runs.value_lengths().fill_null(0).to_numpy())
    starts, lengths = (column.to_numpy() for column in runs.flatten().flatten())
    order = np.argsort(words.first[text_idx] + starts)
    starts = words.first[text_idx] + starts[order]
    ends = np.maximum.accumulate(starts + lengths[order] + extend_by)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = (starts[1:] > ends[:-1]) | (text_idx[1:] != text_idx[:-1])
    return (
        text_idx[is_start],
        starts[is_start],
        ends[np.roll(is_start, -1)] - starts[is_start],
    )


def _compute_minimizers(words: Words, leaves: np.ndarray, depth: int) -> np.ndarray:
    """Return the minimum half-window n-gram hash in the first ``depth`` words of each suffix."""
    ngram_size = depth // 2 + 1
    word_hashes = words.hashes()
    ngram_hashes = combine_hashes(
        np.roll(word_hashes, -offset) for offset in range(ngram_size)
    )
    minimizers = ngram_hashes[leaves]
    for offset in range(1, depth - ngram_size + 1):
        np.minimum(minimizers, ngram_hashes[offset:][leaves], out=minimizers)
    return minimizers


def _find_candidate_runs(texts_df: DataFrame, depth: int) -> DataFrame:
    """Split suffixes into runs by seed and return the runs whose seed occurs in another run.

    To avoid skew, once a task has seen a seed repeat it salts the key of further runs with that
    seed. A passage found in most documents thus sends about one row per task to the same partition.
    """

    def sample_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed_cache = np.zeros(_MAX_CACHED_SEEDS, np.uint64)
        for batch in slice_batches(batches):
            words = Words.of(batch["text"])
            leaves, counts = words.windows(depth)
            seeds = _compute_minimizers(words, leaves, depth)
            text_idx = segment_ids(counts)
            run_offsets = run_starts(seeds, text_idx)
            seeds = seeds[run_offsets]
            doc_ids = batch["doc_id"].to_numpy()[text_idx[run_offsets]]
            starts = leaves[run_offsets] - words.first[text_idx[run_offsets]]

            _, first_idx, inverse, seed_counts = np.unique_all(seeds)
            is_cached = seed_cache[seeds % len(seed_cache)] == seeds
            is_shared = is_cached | (seed_counts[inverse] > 1)
            seed_cache[seeds[is_shared] % len(seed_cache)] = seeds[is_shared]
            is_first = (first_idx[inverse] == np.arange(len(seeds))) & ~is_cached
            seeds = np.where(
                is_first, seeds, splitmix64(doc_ids) + splitmix64(starts + 1) * seeds
            )
            columns = _build_run_columns(
                doc_ids, starts, np.diff(run_offsets, append=len(leaves))
            )
            yield pa.record_batch(
                columns | {"seed": seeds.view(np.int64), "is_shared": is_shared}
            )

    runs_df = repartition_small_scan(texts_df).mapInArrow(
        sample_seeds, f"{_RUN_SCHEMA}, seed long, is_shared boolean"
    )
    counted_df = runs_df.withColumn("n", F.count("*").over(Window.partitionBy("seed")))
    return counted_df.filter("is_shared OR n > 1")


def _extract_passages(texts_df: DataFrame, runs_df: DataFrame, depth: int) -> DataFrame:
    """Merge adjacent runs and attach the ``text`` covering their suffixes up to ``depth`` words.

    Passages are sorted by minimum seed so that overlapping ones land in the same batch.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.of(batch["text"])
            text_idx, starts, lengths = _merge_runs(words, batch["runs"], 0)
            seeds = _compute_minimizers(words, concat_ranges(starts, lengths), depth)
            columns = _build_run_columns(
                batch["doc_id"].to_numpy()[text_idx],
                starts - words.first[text_idx],
                lengths,
            )
            columns["text"] = words.passages(starts, lengths + depth - 1)
            columns["seed"] = np.minimum.reduceat(
                seeds, lengths_to_offsets(lengths)[:-1]
            ).view(np.int64)
            yield pa.record_batch(columns)

    passages_df = _with_runs(texts_df, runs_df, "inner").mapInArrow(
        extract_batches, f"{_RUN_SCHEMA}, text binary, seed long"
    )
    return (
        passages_df.hint("rebalance", "seed").sortWithinPartitions("seed").drop("seed")
    )


def _partition_suffixes(
    passages_df: DataFrame, partitioner: PrefixPartition
) -> DataFrame:
    """Assign each suffix a ``group``, with its words as ``label`` (null for known duplicates).

    Each batch is first deduplicated with a local suffix tree, so a suffix shared by many documents
    is shuffled only once per batch.
    """
    depth = partitioner.depth

    def assign_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.of(batch["text"])
            leaves, counts = words.windows(depth)
            passage_idx = segment_ids(counts)
            doc_ids = batch["doc_id"].to_numpy()[passage_idx]
            starts = (
                batch["start"].to_numpy()[passage_idx]
                + leaves
                - words.first[passage_idx]
            )
            is_duplicate = find_repeated_leaves(words, leaves, doc_ids, depth)

            run_offsets = run_starts(is_duplicate, passage_idx)
            run_offsets, lengths = np.array(
                [run_offsets, np.diff(run_offsets, append=len(doc_ids))]
            )[:, is_duplicate[run_offsets]]
            hash_groups = (
                splitmix64(doc_ids[run_offsets]) % partitioner.groups
            ).astype(np.int64)
            duplicate_columns = {
                "group": hash_groups,
                "label": pa.nulls(len(run_offsets), pa.binary()),
            }
            yield pa.record_batch(
                _build_run_columns(doc_ids[run_offsets], starts[run_offsets], lengths)
                | duplicate_columns
            )

            doc_ids = doc_ids[~is_duplicate]
            starts = starts[~is_duplicate]
            leaves = leaves[~is_duplicate]
            groups = partitioner.groups_of(words, leaves)
            labels = words.passages(leaves, depth)
            suffix_columns = _build_run_columns(doc_ids, starts, np.ones(len(doc_ids)))
            yield pa.record_batch(suffix_columns | {"group": groups, "label": labels})

    return passages_df.mapInArrow(
        assign_groups, f"{_RUN_SCHEMA}, group long, label binary"
    )


def _find_repeated_runs(
    suffixes_df: DataFrame, depth: int, group_size: int
) -> DataFrame:
    """Return the runs of suffixes whose first ``depth`` words also occur in an earlier document."""
    run_columns = ["doc_id", "start", "suffixes"]

    def split_duplicates(
        buffer: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        leaves = pa.concat_batches(buffer)
        words = Words.of(leaves["label"])
        is_duplicate = find_repeated_leaves(
            words, words.first[:-1], leaves["doc_id"].to_numpy(), depth
        )
        return leaves.filter(~is_duplicate), leaves.select(run_columns).filter(
            is_duplicate
        )

    def build_subtree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Identical suffixes cannot be split by prefix, so flush duplicates when the buffer fills.
        buffer, capacity = [], 2 * group_size
        for batch in batches:
            yield batch.select(run_columns).filter(batch["label"].is_null())
            buffer.append(batch.filter(batch["label"].is_valid()))
            if sum(map(len, buffer)) > capacity:
                originals, duplicates = split_duplicates(buffer)
                buffer = [originals]
                capacity = max(capacity, 2 * len(originals))
                yield duplicates
        yield split_duplicates(buffer)[1]

    return suffixes_df.groupBy("group").applyInArrow(build_subtree, _RUN_SCHEMA)


def _remove_runs(batch: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    words = Words.of(batch["text"])
    text_idx, first_words, lengths = _merge_runs(words, batch["runs"], depth - 1)
    padding_idx = words.offsets[1:] - 1
    end_bytes = np.minimum(
        np.append(words.starts, len(words.data))[first_words + lengths],
        padding_idx[text_idx],
    )
    boundaries = np.column_stack([words.starts[first_words], end_bytes]).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(words.data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    keep_mask[padding_idx] = False

    span_offsets = np.searchsorted(text_idx, np.arange(len(batch) + 1))
    text_offsets = (
        words.offsets
        - np.arange(len(batch) + 1)
        - lengths_to_offsets(segment_lengths[1::2])[span_offsets]
    )
    starts = first_words - words.first[text_idx]
    removed_spans = pa.StructArray.from_arrays(
        [starts, starts + lengths], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": np.diff(lengths_to_offsets(lengths)[span_offsets]),
            "repeats": to_list_array(removed_spans, span_offsets),
            "text": to_binary_array(words.data[keep_mask], text_offsets).view(
                pa.string()
            ),
        }
    )


def remove_repeated_substrings(
    documents_df: DataFrame,
    min_words: int = MIN_WORDS,
    group_size: int = SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Remove duplicate passages and return ``(doc_id, n_words, n_removed, repeats, text)``.

    A word and its trailing whitespace are removed if the word lies within ``min_words`` consecutive
    words that also occur in a document with a smaller id. Words are split on ASCII whitespace and
    compared exactly. ``repeats`` lists the maximal removed passages as zero-based, end-exclusive
    word ranges. Each subtree has about ``group_size`` leaves, which bounds memory use without
    affecting the result.

    Passages repeated only within one document are kept. Null text is treated as empty. Null and
    duplicate ids are handled as in ``deduplicate_by_doc_id``. Other columns are ignored, and empty
    input produces no rows.
    """

    def remove_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_remove_runs(batch, min_words) for batch in slice_batches(batches))

    texts_df = get_document_texts(documents_df)
    passages_df = materialize_as_table(
        _extract_passages(
            texts_df, _find_candidate_runs(texts_df, min_words), min_words
        )
    )
    suffixes_df = _partition_suffixes(
        passages_df, PrefixPartition.of(passages_df, min_words, group_size)
    )
    duplicates_df = _find_repeated_runs(suffixes_df, min_words, group_size)
    schema = """doc_id long, n_words long, n_removed long,
        repeats array<struct<start: long, end: long>>, text string"""
    return _with_runs(texts_df, duplicates_df, "left").mapInArrow(
        remove_duplicates, schema
    )
