"""Word-level suffix trees partitioned by variable-length prefixes.

Suffixes with the same prefix lie in the same subtree, so each subtree can be built independently.
A prefix with too many suffixes for one task's memory is split into longer prefixes, as in ERa
(Mansour et al., 2011). Tree depth is limited to the minimum length of a repeat.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelex.llm.arrays import dense_ids, combine_hashes, slice_batches
from placelex.llm.words import Words

MAX_COUNTERS = 1 << 18
_PREFIXES_PER_GROUP = 4


def find_nodes_at_depth(
    words: Words, leaves: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix tree top-down from the suffixes starting at the word indices in ``leaves``.

    Each node's leaves are split among its children by their next word, and children with a single
    leaf are pruned. Returns the indices of the leaves still under an internal node at ``depth``,
    and their node ids. Words are compared exactly rather than by hash.
    """
    word_ids = words.ids()
    active_idx = np.arange(len(leaves))
    node_ids = np.zeros(len(leaves), np.int64)
    for level in range(depth):
        node_ids = dense_ids(
            node_ids * len(word_ids) + word_ids[leaves[active_idx] + level]
        )
        is_internal = np.bincount(node_ids)[node_ids] > 1
        active_idx = active_idx[is_internal]
        node_ids = node_ids[is_internal]
    return active_idx, node_ids


def find_repeated_leaves(
    words: Words, leaves: np.ndarray, doc_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Flag the leaves that share a node at ``depth`` with a leaf that has a smaller document id."""
    leaf_idx, node_ids = find_nodes_at_depth(words, leaves, depth)
    min_doc_ids = np.full(len(leaves), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, node_ids, doc_ids[leaf_idx])
    is_duplicate = np.zeros(len(leaves), bool)
    is_duplicate[leaf_idx] = doc_ids[leaf_idx] > min_doc_ids[node_ids]
    return is_duplicate


def _prefix_hashes(words: Words, leaves: np.ndarray, depth: int) -> list[np.ndarray]:
    """Hash each suffix's prefixes of 1, 2, 4, ... and finally ``depth`` words."""
    word_hashes, prefix_hashes, prev_length = words.hashes(), [], 0
    while prev_length < depth:
        length = min(max(2 * prev_length, 1), depth)
        new_hashes = (
            word_hashes[leaves + offset] for offset in range(prev_length, length)
        )
        prefix_hashes.append(combine_hashes([*prefix_hashes[-1:], *new_hashes]))
        prev_length = length
    return prefix_hashes


@dataclass(frozen=True)
class PrefixPartition:
    """Partitioner that assigns a suffix to one of ``groups`` by its shortest infrequent prefix.

    ``is_common`` has one row per prefix length, with prefixes hashed into at most ``MAX_COUNTERS``
    counters. Collisions are harmless: they can only make a prefix longer than necessary.
    """

    depth: int
    groups: int
    is_common: np.ndarray

    @classmethod
    def of(
        cls, passages_df: DataFrame, depth: int, group_size: int
    ) -> "PrefixPartition":
        """Build a partitioner by counting the prefixes of all suffixes in ``text`` in one pass."""
        n_groups = (
            passages_df.agg(F.sum("suffixes")).first()[0] or 0
        ) // group_size + 1
        shape = (depth - 1).bit_length(), min(
            4 * _PREFIXES_PER_GROUP * n_groups, MAX_COUNTERS
        )

        def count_prefixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(shape, np.int64)
            for batch in slice_batches(batches):
                words = Words.of(batch["text"])
                leaves, _ = words.windows(depth)
                for row, hashes in zip(counts, _prefix_hashes(words, leaves, depth)):
                    row += np.bincount(
                        (hashes % len(row)).astype(np.int64), minlength=len(row)
                    )
            nonzero_idx = np.flatnonzero(counts)
            yield pa.record_batch(
                {"counter": nonzero_idx, "n": counts.ravel()[nonzero_idx]}
            )

        counts_df = passages_df.select("text").mapInArrow(
            count_prefixes, "counter long, n long"
        )
        totals_df = counts_df.groupBy("counter").agg(F.sum("n").alias("n"))
        common_df = totals_df.filter(
            F.col("n") * _PREFIXES_PER_GROUP > group_size
        ).select("counter")
        is_common = np.zeros(shape, bool)
        is_common.flat[common_df.toArrow()["counter"].to_numpy()] = True
        return cls(depth, n_groups, is_common)

    def groups_of(self, words: Words, leaves: np.ndarray) -> np.ndarray:
        *shorter_hashes, partition_keys = _prefix_hashes(words, leaves, self.depth)
        for hashes, is_common in zip(reversed(shorter_hashes), self.is_common[::-1]):
            partition_keys = np.where(
                is_common[hashes % len(is_common)], partition_keys, hashes
            )
        return ((partition_keys >> 24) % self.groups).astype(np.int64)
