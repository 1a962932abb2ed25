"""Whitespace tokenization of a batch of texts, backed by flat arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from placelex.llm.arrays import (
    to_binary_array,
    dense_ids,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

_SPACE, _TAB, _RETURN = 0x20, 0x09, 0x0D


@dataclass(frozen=True)
class Words:
    """Words split on ASCII whitespace and indexed consecutively across a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` spans the words from ``first[t]`` to
    ``first[t + 1]`` and the bytes from ``offsets[t]`` to ``offsets[t + 1]``. The last byte of each
    text is an appended space.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Tokenize non-null texts. ``lower`` lowercases ASCII letters only."""
        data, offsets = flatten_bytes(texts)
        data = np.insert(data, offsets[1:], _SPACE)
        offsets = offsets + np.arange(len(offsets))
        if lower:
            data |= ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) * np.uint8(
                0x20
            )
        is_word_byte = (data != _SPACE) & ((data < _TAB) | (data > _RETURN))
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def strings(self) -> pa.Array:
        """Return the words as a binary array."""
        return self.passages(np.arange(len(self.starts)), 1)

    def ids(self) -> np.ndarray:
        """Return a batch-local ID per word. Two words share an ID exactly when they are equal."""
        return dense_ids(self.strings())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word that is stable across batches."""
        encoded = self.strings().dictionary_encode()
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64)[encoded.indices.to_numpy()]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``length``-word sliding window and the count per text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.first[:-1], counts), counts

    def shingles(
        self, values: np.ndarray, length: int
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return shingles of per-word ``values`` as ``length`` columns, and the count per text.

        A text with at least one word but fewer than ``length`` yields one zero-padded shingle.
        """
        padded_offsets = lengths_to_offsets(np.maximum(self.counts, length))
        padded = np.zeros(padded_offsets[-1], values.dtype)
        padded[concat_ranges(padded_offsets[:-1], self.counts)] = values
        counts = np.maximum(self.counts - length + 1, self.counts > 0)
        starts = concat_ranges(padded_offsets[:-1], counts)
        return [padded[shift:][starts] for shift in range(length)], counts

    def passages(self, start_indices: np.ndarray, length: np.ndarray | int) -> pa.Array:
        """Return the bytes of ``length`` words from each start word, including inner whitespace."""
        starts = self.starts[start_indices]
        sizes = self.ends[start_indices + length - 1] - starts
        offsets = lengths_to_offsets(sizes)
        if np.all(starts[1:] >= (starts + sizes)[:-1]):
            boundaries = np.append(
                np.column_stack([starts, starts + sizes]), len(self.data)
            )
            return to_binary_array(self.data, boundaries).take(
                np.arange(0, 2 * len(starts), 2)
            )
        views = pa.LargeListViewArray.from_arrays(starts, sizes, self.data)
        return to_binary_array(views.flatten().to_numpy(), offsets)
