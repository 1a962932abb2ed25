"""Vectorised building blocks for the rows that a task holds in Arrow batches."""

import ctypes
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Work on text takes some tens of times its size in memory, so it is done this much at a time.
SLICE_BYTES = 1 << 20
_ROW_BYTES = 256


def release_memory() -> None:
    """Give freed memory back to the system; a Python worker keeps it for life otherwise."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.pythonapi, "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in runs of about ``limit`` bytes, which ``column`` holds or counts."""
    for batch in batches:
        values = batch[column]
        sizes = values if pa.types.is_integer(values.type) else pc.binary_length(values)
        offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy() + _ROW_BYTES)
        for start, end in pairwise([*run_starts(offsets[:-1] // limit), len(batch)]):
            yield batch.slice(start, end - start)
    release_memory()


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where each of consecutive pieces begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive pieces, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers from each start on, as many as its length says, in one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """The first position of every run in which none of ``keys`` changes."""
    changes = np.ones(len(keys[0]), bool)
    changes[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changes)


def dense_ids(values: np.ndarray | pa.Array) -> np.ndarray:
    """Numbers from 0 that are equal exactly where the values are."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers; the constants are those of SplitMix64."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    return mixed ^ (mixed >> 31)


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One hash per position from equally long columns of hashes, whose order matters."""
    first, *others = columns
    combined = first.astype(np.uint64)
    for column in others:
        combined *= 0x9E3779B97F4A7C15
        combined += column
    return splitmix64(combined)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries without nulls, end to end, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The elements of ``data`` between each two ``offsets`` as one binary value."""
    ends = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    buffers = [None, ends, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def row_binaries(matrix: np.ndarray) -> pa.Array:
    """Each row of ``matrix`` as one binary value."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The ``values`` between each two ``offsets`` as one list."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
