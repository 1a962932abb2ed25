"""Near-duplicate detection by Jaccard similarity of word shingles, using circulant MinHash.

Classic MinHash needs one permutation per signature coordinate. C-MinHash (Li and Li, 2022) needs
only two: the first shuffles the shingles, and coordinate ``k`` is the minimum under the second,
circularly shifted by ``k``. A shingle's values are therefore a contiguous slice of one lookup table.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from placelex.llm.arrays import (
    dense_ids,
    combine_hashes,
    lengths_to_offsets,
    segment_ids,
    run_starts,
)
from placelex.llm.corpus import deduplicate_by_doc_id
from placelex.llm.linking import (
    CELL_DOCUMENTS,
    min_matching_coordinates,
    link_documents,
)
from placelex.llm.words import Words
from placelex.operators.joins import join_narrow
from placelex.workspace import materialize_as_table

SLOTS = 1 << 20
_SHINGLE_BATCH_SIZE = 2048
_ENTRY_BATCH_SIZE = 1 << 19


def _count_shared_shingles(
    text_ids: np.ndarray, shingle_ids: np.ndarray, num_targets: int, num_texts: int
) -> np.ndarray:
    """Count shared shingles per (target, probe) pair. Inputs must be sorted by shingle, then text."""
    starts = run_starts(shingle_ids)
    doc_freqs = np.diff(starts, append=len(shingle_ids))
    is_shared = (text_ids[starts] < num_targets) & (
        text_ids[starts + doc_freqs - 1] >= num_targets
    )
    text_ids = text_ids[np.repeat(is_shared, doc_freqs)]
    columns = segment_ids(doc_freqs[is_shared])
    counts = np.zeros((num_targets, num_texts - num_targets), np.int32)
    batch_width = _ENTRY_BATCH_SIZE // num_texts + 1
    for start, end in pairwise([*run_starts(columns // batch_width), len(columns)]):
        incidence = np.zeros(
            (num_texts, columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[text_ids[start:end], columns[start:end] - columns[start]] = 1
        np.add(
            counts,
            incidence[:num_targets] @ incidence[num_targets:].T,
            out=counts,
            casting="unsafe",
        )
    return counts


@dataclass(frozen=True)
class ShingleSimilarity:
    """Match texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A pair shares no LSH bucket with probability ``(1 - similarity ** rows) ** bands``: with the
    defaults, one in eight million exactly at the threshold. A lower threshold needs fewer ``rows``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    rows: int = 5
    seed: int = 0

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The initial permutation, and each slot's values under all shifts of the circulant one."""
        rng = np.random.default_rng(self.seed)
        initial_perm, circulant_perm = (
            rng.permutation(SLOTS).astype(np.uint32) for _ in range(2)
        )
        num_shifts = self.bands * self.rows
        return initial_perm, sliding_window_view(
            np.append(circulant_perm, circulant_perm[: num_shifts - 1]), num_shifts
        )

    @cached_property
    def _least_agreement(self) -> int:
        return min_matching_coordinates(self.bands * self.rows, self.threshold)

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    def _reaches_threshold(
        self, intersection: np.ndarray, union: np.ndarray
    ) -> np.ndarray:
        numerator, denominator = self._ratio
        return intersection * denominator >= union * numerator

    def sign(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        initial_perm, shift_table = self._permutations
        words = Words.of(texts, lower=True)
        columns, counts = words.shingles(words.hashes(), self.shingle_words)
        hashes = combine_hashes(columns)
        slots = initial_perm[hashes % SLOTS]
        sizes = np.zeros(len(texts), np.int64)
        signatures = np.full((len(texts), shift_table.shape[1]), SLOTS, np.uint32)
        for text_id, (start, end) in enumerate(
            pairwise(lengths_to_offsets(counts).tolist())
        ):
            sizes[text_id] = np.count_nonzero(np.diff(np.sort(hashes[start:end]))) + (
                start < end
            )
            for batch_start in range(start, end, _SHINGLE_BATCH_SIZE):
                values = shift_table[
                    slots[batch_start : min(batch_start + _SHINGLE_BATCH_SIZE, end)]
                ]
                np.minimum(
                    signatures[text_id], values.min(axis=0), out=signatures[text_id]
                )
        return sizes, signatures

    def may_match(
        self, size: int, candidate_sizes: np.ndarray, match_counts: np.ndarray
    ) -> np.ndarray:
        passes_size_filter = self._reaches_threshold(
            np.minimum(size, candidate_sizes), np.maximum(size, candidate_sizes)
        )
        return passes_size_filter & (match_counts >= self._least_agreement)

    def _held(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (shingle ID, text index) pairs as two parallel arrays."""
        words = Words.of(texts, lower=True)
        columns, counts = words.shingles(
            words.ids().astype(np.int32) + 1, self.shingle_words
        )
        shingle_ids = columns.pop().astype(np.int64)
        while columns:
            shingle_ids = dense_ids(shingle_ids << 32 | columns.pop())
        postings = np.sort(shingle_ids << 32 | segment_ids(counts))
        return np.divmod(postings[run_starts(postings)], 1 << 32)

    def matches(self, texts: pa.Array, num_targets: int) -> np.ndarray:
        """Match targets to probes by exact Jaccard similarity, using word IDs rather than hashes."""
        shingle_ids, text_ids = self._held(texts)
        sizes = np.bincount(text_ids, minlength=len(texts))
        is_match = np.empty((num_targets, len(texts) - num_targets), bool)
        for row, intersection in enumerate(
            _count_shared_shingles(text_ids, shingle_ids, num_targets, len(texts))
        ):
            is_match[row] = self._reaches_threshold(
                intersection, sizes[row] + sizes[num_targets:] - intersection
            )
        return is_match


def find_near_duplicates(
    documents: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    documents_per_cell: int = CELL_DOCUMENTS,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)``, keeping each component's lowest ID.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than the shingle
    length forms a single shingle. Null or blank texts have no shingles and match nothing, not even
    each other. Null and duplicate IDs are handled by ``deduplicate_by_doc_id``. Other columns are
    ignored, and empty input returns no rows.
    """
    return link_documents(documents, similarity, documents_per_cell).selectExpr(
        "doc_id", "size AS n_shingles", "component_id", "doc_id = component_id AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` marks as kept, preserving all columns."""
    duplicate_ids = (
        find_near_duplicates(documents, similarity).filter("NOT kept").select("doc_id")
    )
    return join_narrow(
        deduplicate_by_doc_id(documents),
        materialize_as_table(duplicate_ids),
        "doc_id",
        "anti",
    )
