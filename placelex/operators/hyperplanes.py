"""Exact k-nearest-neighbour search over dense vectors.

A random hyperplane LSH forest (Bawa et al., 2005) provides initial candidates. Each tree hashes
vectors by the signs of their random projections, sorts them by hash code and splits them into
equal-sized leaves. The k-th highest cosine similarity within a vector's own leaves is a lower bound
(``floor``) on the similarity of its true neighbours.

All pairs of leaves in one tree are then multiplied, keeping only results that meet the lower bound.
Computation is quadratic in the number of vectors, but it runs in tiles of bounded size and few
pairs are emitted as rows.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placelex.operators.joins import get_shuffle_partitions
from placelex.operators.ranking import (
    DISPLAY_LIMIT,
    ranking_order,
    rank_within_groups,
    top_k,
)
from placelex.session import register_module_by_value
from placelex.workspace import materialize, materialize_as_table

register_module_by_value(__name__)

TREES = 16
VECTORS_PER_LEAF = 2048
_NUM_HYPERPLANES = 62
_LEAVES_PER_PARTITION = 16
# Exceeds the rounding error of a single-precision cosine similarity.
_ROUNDING_TOLERANCE = 1e-4


def _normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def assign_to_leaves(
    vectors: DataFrame, num_trees: int, vectors_per_leaf: int
) -> DataFrame:
    """Assign each vector to one leaf per tree and return ``(id, tree, leaf)``."""

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _normalize_rows(batch["vector"]).astype(np.float64)
            for tree in range(num_trees):
                planes = np.random.default_rng(tree).normal(
                    size=(matrix.shape[1], _NUM_HYPERPLANES)
                )
                codes = (matrix @ planes > 0) @ (1 << np.arange(_NUM_HYPERPLANES))
                tree_ids = np.full(len(matrix), tree)
                yield pa.record_batch(
                    {"id": batch["id"], "tree": tree_ids, "code": codes}
                )

    num_vectors = max(vectors.count(), 1)
    num_leaves = math.ceil(num_vectors / vectors_per_leaf)
    hashed = vectors.mapInArrow(
        hash_vectors, vectors.selectExpr("id", "0L AS tree", "0L AS code").schema
    )
    ranked = rank_within_groups(hashed, ["tree"], [F.asc("code"), F.asc("id")])
    return ranked.selectExpr(
        "id", "tree", f"(rank - 1L) * {num_leaves} div {num_vectors} AS leaf"
    )


def _pop_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's top ``k`` finite scores, overwriting them."""
    rows = np.arange(len(scores))
    top_columns = np.empty((k, len(rows)), np.int64)
    valid_mask = np.empty((k, len(rows)), bool)
    for columns, is_valid in zip(top_columns, valid_mask):
        columns[:] = scores.argmax(axis=1)
        is_valid[:] = scores[rows, columns] > -np.inf
        scores[rows, columns] = -np.inf
    return np.nonzero(valid_mask)[1], top_columns[valid_mask]


def _top_k_pairs(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Return ``(id, other, similarity)`` for each query's top ``k`` candidates.

    Self-matches and candidates below the query's ``floor`` are excluded.
    """
    query_matrix = _normalize_rows(queries["vector"])
    candidate_matrix = _normalize_rows(candidates["vector"])
    scores = query_matrix @ candidate_matrix.T
    lower_bounds = queries["floor"].to_numpy() - _ROUNDING_TOLERANCE
    if queries["id"].equals(candidates["id"]):
        np.fill_diagonal(scores, -np.inf)
    eligible_idx = np.flatnonzero(scores.max(axis=1) >= lower_bounds)
    rows, candidate_idx = _pop_top_k(scores[eligible_idx], k)
    query_idx = eligible_idx[rows]
    similarity = (
        (query_matrix[query_idx].astype(np.float64) * candidate_matrix[candidate_idx])
        .sum(axis=1)
        .clip(-1, 1)
    )
    ids = {
        "id": queries["id"].take(query_idx),
        "other": candidates["id"].take(candidate_idx),
    }
    return pa.record_batch({**ids, "similarity": similarity}).filter(
        similarity >= lower_bounds[query_idx]
    )


def _pair_schema(vectors: DataFrame) -> StructType:
    return vectors.selectExpr(
        "id", "id AS other", "0D AS similarity"
    ).schema.toNullable()


def _similarity_lower_bounds(leaf_vectors: DataFrame, k: int) -> DataFrame:
    """Return ``(id, floor)`` for vectors that share their leaves with at least ``k`` others."""

    def search_leaf(leaf: pa.Table) -> pa.Table:
        batch = pa.concat_batches(leaf.sort_by("id").to_batches())
        return pa.table(_top_k_pairs(batch, batch, k))

    leaves = leaf_vectors.withColumn("floor", F.lit(-1.0)).groupBy("tree", "leaf")
    pairs = (
        leaves.applyInArrow(search_leaf, _pair_schema(leaf_vectors))
        .repartition("id")
        .distinct()
    )
    ranked = top_k(pairs, ["id"], ranking_order("similarity", "other"), k)
    return ranked.filter(F.col("rank") == k).selectExpr("id", "similarity AS floor")


def _search_leaf_pairs(leaf_vectors: DataFrame, num_leaves: int, k: int) -> DataFrame:
    """Apply ``_top_k_pairs`` to every pair of leaves, given ``(leaf, id, floor, vector)`` rows."""

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in zip(batch["guests"], batch["hosts"]):
                queries, candidates = (
                    pa.RecordBatch.from_struct_array(leaf.values) for leaf in tile
                )
                yield _top_k_pairs(queries, candidates, k)

    # The cross join runs one task per pair of partitions.
    num_partitions = max(
        math.isqrt(get_shuffle_partitions(leaf_vectors)) + 1,
        num_leaves // _LEAVES_PER_PARTITION,
    )
    sorted_vectors = F.sort_array(F.collect_list(F.struct("id", "floor", "vector")))
    by_leaf = leaf_vectors.repartition(min(num_partitions, num_leaves), "leaf").groupBy(
        "leaf"
    )
    leaf_blocks = materialize(by_leaf.agg(sorted_vectors.alias("guests")).drop("leaf"))
    tiles = leaf_blocks.crossJoin(
        leaf_blocks.toDF("hosts").hint("shuffle_replicate_nl")
    )
    return tiles.mapInArrow(search_tiles, _pair_schema(leaf_vectors))


def find_nearest_neighbours(
    vectors: DataFrame,
    k: int = DISPLAY_LIMIT,
    num_trees: int = TREES,
    vectors_per_leaf: int = VECTORS_PER_LEAF,
) -> DataFrame:
    """Return ``(id, rank, other, similarity)`` for each vector's top ``k`` cosine neighbours.

    ``vectors`` must have a unique ``id`` and equal-length ``vector`` arrays. ``num_trees`` and
    ``vectors_per_leaf`` affect only performance and how ties are broken between similarities that
    are equal in single precision.
    """
    vectors = materialize_as_table(
        vectors.select("id", F.col("vector").cast("array<float>"))
    )
    assignments = materialize_as_table(
        assign_to_leaves(vectors, num_trees, vectors_per_leaf)
    )
    leaf_vectors = assignments.join(vectors, "id")
    with_bounds = leaf_vectors.filter("tree = 0").join(
        _similarity_lower_bounds(leaf_vectors, k), "id", "left"
    )
    num_leaves = math.ceil(max(vectors.count(), 1) / vectors_per_leaf)
    pairs = _search_leaf_pairs(with_bounds.fillna(-1.0, ["floor"]), num_leaves, k)
    ranked = top_k(pairs, ["id"], ranking_order("similarity", "other"), k)
    return ranked.select("id", "rank", "other", "similarity")
