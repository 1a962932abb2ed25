"""In-memory set similarity search over one cell: a group of whole buckets handled by one task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placelex.session import register_module_by_value

register_module_by_value(__name__)

_BATCH_SIZE = 1 << 17
_BITMAP_LONGS = 4


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts + lengths - np.cumsum(lengths), lengths
    )


def _batch_by_cost(costs: np.ndarray) -> list[np.ndarray]:
    """Split the indices of ``costs`` into contiguous batches costing about ``_BATCH_SIZE`` each."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(costs) // _BATCH_SIZE)) + 1
    return np.split(np.arange(len(costs)), boundaries) if len(costs) else []


def _hash_values(values: np.ndarray) -> np.ndarray:
    hashes = values * np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> 31
    hashes *= np.uint64(0x94D049BB133111EB)
    return hashes


class _Sets:
    """Zero-indexed sets built from rows sorted by id; ``of_row`` maps each row to its set index."""

    def __init__(self, rows: pa.Table) -> None:
        ids = rows["id"].combine_chunks().dictionary_encode()
        items = rows["items"].combine_chunks()
        self.ids = ids.dictionary
        self.of_row = ids.indices.to_numpy().astype(np.int64)
        self.first_rows = np.unique(self.of_row, return_index=True)[1]
        self.seeks = rows["seeks"].to_numpy()[self.first_rows]
        sketches = pc.list_flatten(rows["sketch"]).to_numpy().view(np.uint64)
        self.sketches = sketches.reshape(len(rows), -1)[self.first_rows]

        encoded = items.flatten().dictionary_encode()
        item_ids = (
            pc.rank(encoded.dictionary)
            .to_numpy()
            .astype(np.int64)[encoded.indices.to_numpy()]
        )
        self.entries = np.sort(
            self.of_row[pc.list_parent_indices(items).to_numpy()] << 32 | item_ids
        )
        set_indices, item_ids = np.divmod(self.entries, 1 << 32)
        self.sizes = np.bincount(set_indices)
        self.codes = _hash_values(item_ids.astype(np.uint64) + 1)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bitmaps = np.zeros((_BITMAP_LONGS, len(self.ids)), np.uint64)
        np.bitwise_xor.at(
            self.bitmaps,
            (item_ids % _BITMAP_LONGS, set_indices),
            1 << (self.codes >> 58),
        )

    def minima(self, set_indices: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Return the MinHash of each set in ``set_indices``, using its corresponding seed."""
        minhashes = np.empty(len(set_indices), np.uint64)
        for batch in _batch_by_cost(self.sizes[set_indices]):
            starts = self.starts[set_indices[batch]]
            sizes = self.sizes[set_indices[batch]]
            hashes = _hash_values(
                self.codes[_concat_ranges(starts, sizes)]
                ^ np.repeat(seeds[batch], sizes)
            )
            minhashes[batch] = np.minimum.reduceat(hashes, np.cumsum(sizes) - sizes)
        return minhashes

    def most_shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return an upper bound on overlap: each differing bitmap bit implies an unshared item."""
        doubled_bound = self.sizes[a] + self.sizes[b]
        for bits in self.bitmaps:
            doubled_bound -= np.bitwise_count(bits[a] ^ bits[b])
        return doubled_bound >> 1

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        counts = np.empty(len(a), np.int64)
        for batch in _batch_by_cost(self.sizes[b]):
            starts = self.starts[b[batch]]
            sizes = self.sizes[b[batch]]
            lookup_keys = self.entries[_concat_ranges(starts, sizes)]
            lookup_keys += np.repeat((a[batch] - b[batch]) << 32, sizes)
            is_shared = (
                self.entries.take(
                    np.searchsorted(self.entries, lookup_keys), mode="clip"
                )
                == lookup_keys
            )
            counts[batch] = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes)
        return counts

    def jaccard(self, a: np.ndarray, b: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        return overlap / (self.sizes[a] + self.sizes[b] - overlap)


@dataclass(frozen=True)
class CellSearch:
    """Top-k Jaccard similarity search within a cell.

    A bucket with more than ``most_seekers`` query sets is split recursively, with branching factor
    ``ways`` and maximum depth ``deepest``.
    """

    threshold: float
    k: int
    ways: int
    most_seekers: int
    deepest: int
    most_differing_bits: float

    def _pairs(
        self, sets: _Sets, members: np.ndarray, buckets: np.ndarray, depth: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each bucket's (query, member) pairs, splitting oversized buckets first."""
        order = np.argsort(buckets)
        members, buckets = members[order], buckets[order]
        starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
        sizes, is_query = np.diff(starts, append=len(members)), sets.seeks[members]
        needs_split = (np.add.reduceat(is_query, starts) > self.most_seekers) & (
            depth < self.deepest
        )
        starts, needs_split, sizes = (
            np.repeat(column, sizes) for column in (starts, needs_split, sizes)
        )
        query_indices = np.flatnonzero(is_query & ~needs_split & (sizes > 1))
        for batch in map(query_indices.take, _batch_by_cost(sizes[query_indices])):
            yield np.repeat(members[batch], sizes[batch]), members[
                _concat_ranges(starts[batch], sizes[batch])
            ]

        members, buckets = members[needs_split], buckets[needs_split]
        if len(members):
            seeds = (_hash_values(buckets + branch) for branch in range(self.ways))
            child_buckets = np.stack(
                [sets.minima(members, seed) + seed for seed in seeds]
            )
            for batch in (
                child_buckets if len(members) > _BATCH_SIZE else [child_buckets.ravel()]
            ):
                yield from self._pairs(
                    sets, np.resize(members, len(batch)), batch, depth + 1
                )

    def _promising(self, sets: _Sets, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the pairs that pass the bitmap and sketch filters, each packed into an integer."""
        is_candidate = (
            sets.jaccard(a, b, sets.most_shared(a, b)) >= self.threshold
        ) & (a != b)
        a, b = a[is_candidate], b[is_candidate]
        hamming_distances = np.bitwise_count(sets.sketches[a] ^ sets.sketches[b]).sum(
            axis=1
        )
        return (a << 32 | b)[hamming_distances <= self.most_differing_bits]

    def _best(
        self, sets: _Sets, packed_pairs: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` pairs meeting the threshold, with exact similarities."""
        pairs = np.sort(np.concatenate(packed_pairs))
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        a, b = np.divmod(pairs, 1 << 32)
        jaccard = sets.jaccard(a, b, sets.shared(a, b))
        ranks = np.arange(len(a)) - np.searchsorted(a, a)
        top_indices = np.lexsort((-jaccard, a))[ranks < self.k]
        top_indices = top_indices[jaccard[top_indices] >= self.threshold]
        return pairs[top_indices], jaccard[top_indices]

    def partners(self, rows: pa.Table) -> pa.Table:
        """Find ``(id, other, jaccard)`` matches in ``(id, seeks, depth, buckets, sketch, items)``.

        All buckets must have the same depth. A set's items may span several rows.
        """
        rows = rows.sort_by("id")
        sets = _Sets(rows)
        bucket_lists = rows["buckets"].take(sets.first_rows).combine_chunks()
        members = pc.list_parent_indices(bucket_lists).to_numpy()
        buckets = bucket_lists.flatten().to_numpy()
        packed_pairs = [np.zeros(0, np.int64)]
        num_pending = 0
        for a, b in self._pairs(
            sets, members, buckets.view(np.uint64), rows["depth"][0].as_py()
        ):
            packed_pairs.append(self._promising(sets, a, b))
            num_pending += len(packed_pairs[-1])
            if num_pending > 16 * _BATCH_SIZE:
                packed_pairs = [self._best(sets, packed_pairs)[0]]
                num_pending = 0
        pairs, jaccard = self._best(sets, packed_pairs)
        query_ids, match_ids = map(sets.ids.take, np.divmod(pairs, 1 << 32))
        return pa.table({"id": query_ids, "other": match_ids, "jaccard": jaccard})
