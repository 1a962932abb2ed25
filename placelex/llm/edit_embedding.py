"""Text fingerprints that embed edit distance into Hamming distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a left-to-right random walk over a
text. Each step emits the current character, and a random bit that depends only on the step and that
character decides whether to advance. All texts share the same bits, so two walks misaligned by an
insertion drift until they realign, then stay aligned. A fingerprint samples fixed steps of the walk.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelex.llm.arrays import (
    lengths_to_offsets,
    row_binaries,
    splitmix64,
    slice_batches,
)
from placelex.llm.corpus import sanitize_text
from placelex.llm.linking import CELL_DOCUMENTS, link_documents

FINGERPRINT_DIMENSIONS = 128
_RANDOM_TABLE_SIZE = 1 << 16
_RECORDS = 64
_MIN_VECTORIZED_WALKS = 24
_COMPARISON_BATCH_SIZE = 512


@dataclass(frozen=True)
class EditEmbedding:
    """A seeded CGK embedding. Only fingerprints from the same embedding are comparable."""

    coordinates: int = FINGERPRINT_DIMENSIONS
    seed: int = 0

    @cached_property
    def _stays(self) -> np.ndarray:
        """Lookup table of the steps until the walk next advances, stored twice to avoid a modulo.

        All characters share one circular buffer of random bits, each reading from its own offset.
        """
        bits = np.random.default_rng([self.seed, 0]).integers(
            2, size=_RANDOM_TABLE_SIZE
        )
        advances = np.flatnonzero(np.tile(bits, 3))
        positions = np.arange(2 * _RANDOM_TABLE_SIZE)
        return (advances[np.searchsorted(advances, positions)] - positions + 1).astype(
            np.uint8
        )

    @cached_property
    def _records(self) -> np.ndarray:
        """For each coordinate, the steps at which a random priority reaches a new maximum.

        As in reservoir sampling, a walk is sampled at its last such step. That step is uniformly
        distributed for any walk length, and walks of nearly equal length almost always share it.
        """
        draws = 1 - np.random.default_rng([self.seed, 1]).random(
            (_RECORDS, self.coordinates)
        )
        steps = np.zeros_like(draws)
        for i in range(1, _RECORDS):
            steps[i] = np.floor((steps[i - 1] + 1) / draws[i])
        return np.minimum(steps.T, 2**62).astype(np.int64)

    def _walk(self, characters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each character's dwell time: the number of steps its text's walk spends on it.

        Walks are vectorized while enough remain active; the longest are finished one at a time.
        """
        char_hashes = ((characters * np.uint32(0x9E3779B1)) >> 16).astype(np.uint16)
        dwell_times = np.empty(len(characters), np.uint8)
        order = np.argsort(-np.diff(offsets))
        positions = offsets[order]
        ends = offsets[order + 1]
        steps = np.zeros(len(order), np.int64)
        for num_active in range(len(order), _MIN_VECTORIZED_WALKS, -1):
            cursors = positions[:num_active]
            active_steps = steps[:num_active]
            for _ in range(ends[num_active - 1] - cursors[-1]):
                dwell_times[cursors] = dwell = self._stays[
                    (active_steps & (_RANDOM_TABLE_SIZE - 1)) + char_hashes[cursors]
                ]
                active_steps += dwell
                cursors += 1
        dwell_table = self._stays.tobytes()
        for start, end, step in zip(
            positions[:_MIN_VECTORIZED_WALKS], ends, steps.tolist()
        ):
            tail_dwell_times = bytearray()
            for char_hash in char_hashes[start:end].data:
                dwell = dwell_table[step % _RANDOM_TABLE_SIZE + char_hash]
                tail_dwell_times.append(dwell)
                step += dwell
            dwell_times[start:end] = np.frombuffer(tail_dwell_times, np.uint8)
        return dwell_times

    def fingerprints(self, texts: list[str]) -> np.ndarray:
        """Return one byte per text and coordinate: a hash of the sampled step and its character."""
        offsets = lengths_to_offsets([len(text) for text in texts])
        characters = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        dwell_times = self._walk(characters, offsets)
        samples = np.zeros((len(texts), self.coordinates), np.int64)
        coordinates = np.arange(self.coordinates)
        for i in np.flatnonzero(np.diff(offsets)):
            end_steps = np.cumsum(
                dwell_times[offsets[i] : offsets[i + 1]], dtype=np.int64
            )
            steps = self._records[
                coordinates, (self._records < end_steps[-1]).argmin(axis=1) - 1
            ]
            sampled_chars = characters[
                offsets[i] + np.searchsorted(end_steps, steps, side="right")
            ]
            samples[i] = (steps + 1) << 21 | sampled_chars
        return splitmix64(samples * self.coordinates + coordinates).astype(np.uint8)


def with_fingerprints(
    df: DataFrame,
    columns: Mapping[str, str] | None = None,
    embedding: EditEmbedding = EditEmbedding(),
) -> DataFrame:
    """Add binary fingerprint columns computed from text columns.

    ``columns`` maps output names to input columns and defaults to ``{"fingerprint": "text"}``.
    Equal texts have equal fingerprints, and null is treated as empty. Each row is fingerprinted
    independently of its ID. Existing columns are kept unless an output column has the same name.
    """
    columns = columns or {"fingerprint": "text"}
    names = list(columns)

    @F.arrow_udf(f"struct<{', '.join(f'`{name}`: binary' for name in names)}>")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            results = []
            for sub_batch in slice_batches(
                [pa.RecordBatch.from_struct_array(batch)], names[0], 3 << 20
            ):
                texts = pa.concat_arrays(sub_batch.columns).dictionary_encode()
                distinct_fingerprints = embedding.fingerprints(
                    texts.dictionary.to_pylist()
                )
                by_column = np.split(
                    distinct_fingerprints[texts.indices.to_numpy()], len(names)
                )
                results.append(
                    pa.StructArray.from_arrays([*map(row_binaries, by_column)], names)
                )
            yield pa.concat_arrays(results)

    fingerprints = fingerprint(
        F.struct(*(sanitize_text(text).alias(name) for name, text in columns.items()))
    )
    return df.withColumns({name: fingerprints[name] for name in names})


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching coordinates (1 minus the normalized Hamming distance)."""
    matching_positions = F.filter(
        F.sequence(F.lit(1), F.length(left)),
        lambda pos: F.substring(left, pos, 1) == F.substring(right, pos, 1),
    )
    return F.size(matching_positions) / F.length(left)


def _find_first_mismatch(left: str, right: str, pos: int, shift: int) -> int:
    """Return the first index from ``pos`` where ``left`` and ``right`` (offset by ``shift``) differ."""
    while True:
        left_chunk = left[pos : pos + _COMPARISON_BATCH_SIZE]
        right_chunk = right[pos + shift : pos + shift + _COMPARISON_BATCH_SIZE]
        if left_chunk != right_chunk or not left_chunk:
            return pos + len(commonprefix([left_chunk, right_chunk]))
        pos += len(left_chunk)


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Check whether the Levenshtein distance is at most ``max_edits`` (Ukkonen's algorithm)."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    frontier = {0: _find_first_mismatch(left, right, 0, 0)}
    for edits in range(1, max_edits + 1):
        if frontier.get(len(right) - len(left)) == len(left):
            break
        previous, frontier = frontier, {}
        for diagonal in range(-min(edits, len(left)), min(edits, len(right)) + 1):
            transitions = ((diagonal, 1), (diagonal + 1, 1), (diagonal - 1, 0))
            pos = max(
                previous[source] + delta
                for source, delta in transitions
                if source in previous
            )
            frontier[diagonal] = _find_first_mismatch(
                left, right, min(pos, len(left), len(right) - diagonal), diagonal
            )
    return frontier.get(len(right) - len(left)) == len(left)


@dataclass(frozen=True)
class EditSimilarity:
    """Matches texts that differ by at most ``max_edits`` insertions, deletions and substitutions.

    Two walks can be slow to realign, so each band is sampled from one of several ``walks``.
    """

    max_edits: int = 8
    walks: int = 8
    bands: int = 48
    rows: int = 6

    @cached_property
    def _embeddings(self) -> list[EditEmbedding]:
        bands_per_walk = map(len, np.array_split(range(self.bands), self.walks))
        return [
            EditEmbedding(count * self.rows, seed)
            for seed, count in enumerate(bands_per_walk)
        ]

    def sign(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.to_pylist()
        signatures = np.hstack(
            [embedding.fingerprints(strings) for embedding in self._embeddings]
        )
        return np.array([len(text) for text in strings], np.int64), signatures

    def may_match(
        self, size: int, candidate_sizes: np.ndarray, match_counts: np.ndarray
    ) -> np.ndarray:
        return np.abs(candidate_sizes - size) <= self.max_edits

    def matches(self, texts: pa.Array, num_targets: int) -> np.ndarray:
        compare = np.frompyfunc(
            lambda left, right: is_within_edit_distance(left, right, self.max_edits),
            2,
            1,
        )
        strings = texts.to_numpy(zero_copy_only=False)
        return compare.outer(strings[:num_targets], strings[num_targets:]).astype(bool)


def find_edited_copies(
    documents: DataFrame,
    similarity: EditSimilarity = EditSimilarity(),
    cell_size: int = CELL_DOCUMENTS // 10,
) -> DataFrame:
    """Cluster near-duplicates by edit distance, returning ``(doc_id, n_chars, component_id, kept)``.

    ``kept`` marks the smallest ID in each component. Candidates come from LSH banding and are
    verified by exact edit distance, so there are no false positives. False negatives are possible,
    mostly when edits exceed 5% of the text. Null and empty texts match nothing. Null and duplicate
    IDs are handled by ``deduplicate_by_doc_id``. Other columns are ignored, and empty input
    produces empty output.
    """
    return link_documents(documents, similarity, cell_size).selectExpr(
        "doc_id", "size AS n_chars", "component_id", "doc_id = component_id AS kept"
    )
