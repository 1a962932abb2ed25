"""Exact nearest neighbor search over sparse vectors stored as ``(id, feature, value)`` rows.

A self-join on feature would shuffle a row for every pair of vectors sharing a frequent feature.
This module uses block matrix multiplication with pruning instead. Vectors are grouped into blocks
by their largest-magnitude feature, and each searches its own block first. Its k-th highest cosine
there is a lower bound. Its most frequent features cannot produce a neighbor on their own while
their combined norm is below that bound (Bayardo et al., 2007), so it probes only blocks that
contain one of its other features.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelex.operators.joins import join_lookup, get_shuffle_partitions
from placelex.operators.ordering import OrderedRows
from placelex.operators.ranking import DISPLAY_LIMIT, ranking_order, top_k
from placelex.session import register_module_by_value
from placelex.workspace import materialize

register_module_by_value(__name__)

VECTORS_PER_BLOCK = 1024
FEATURES_PER_PRODUCT = 512
SIMILARITY_STEPS = 10**9
_LENGTH = "sqrt(sum(value * value)) AS length"
_TOP_MATCHES_SCHEMA = (
    "block long, seat long, slot long, similarity double, steps double"
)


def normalize_vectors(entries_df: DataFrame) -> DataFrame:
    """Scale each vector to unit L2 norm."""
    entries_df = materialize(entries_df)
    with_norm_df = join_lookup(
        entries_df, entries_df.groupBy("id").agg(F.expr(_LENGTH)), "id"
    )
    return with_norm_df.selectExpr("id", "feature", "value / length AS value")


def _build_feature_matrix(holders: pa.ListArray, size: int) -> np.ndarray:
    """Build a dense feature-by-vector matrix from each feature's ``(slot, value)`` entries."""
    matrix = np.zeros((len(holders), size))
    slots, values = (column.to_numpy() for column in holders.flatten().flatten())
    matrix[pc.list_parent_indices(holders).to_numpy(), slots] = values
    return matrix


def _compute_tile_similarities(
    batches: Iterable[pa.RecordBatch], size: int
) -> np.ndarray:
    """Accumulate a tile's cosine matrix in chunks, so memory is independent of feature count."""
    similarities = np.zeros((size, size))
    for batch in batches:
        for start in range(0, len(batch), FEATURES_PER_PRODUCT):
            chunk = batch.slice(start, FEATURES_PER_PRODUCT)
            similarities += _build_feature_matrix(
                chunk["guests"], size
            ).T @ _build_feature_matrix(chunk["hosts"], size)
    return similarities


def _search(visits: DataFrame, units: DataFrame, size: int, k: int) -> DataFrame:
    """Find the top ``k`` positive cosine similarities for each ``(id, block)`` query in ``visits``.

    Returns ``(id, block, slot, similarity, steps)``, where ``steps`` is the quantized similarity.
    """

    def find_top_matches(
        tile_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block, query_group = (scalar.as_py() for scalar in tile_key)
        similarities = _compute_tile_similarities(batches, size)
        row_indices = np.arange(size)
        quantized = np.where(
            similarities > 0, np.floor(similarities * SIMILARITY_STEPS + 0.5), -1
        )
        for _ in range(k):
            # Slots are ordered by id, so ties go to the smaller id.
            slots = quantized.argmax(axis=1)
            matches = {
                "block": np.full(size, block),
                "seat": query_group * size + row_indices,
                "slot": slots,
                "similarity": similarities[row_indices, slots],
                "steps": quantized[row_indices, slots],
            }
            yield pa.record_batch(matches).filter(matches["steps"] >= 0)
            quantized[row_indices, slots] = -1

    query_positions_df = (
        OrderedRows.of(visits, ["block"], ["id"]).with_sum_before(seat=F.lit(1)).rows
    )
    queries_df = (
        join_lookup(units.select("id", "feature", "value"), query_positions_df, "id")
        .groupBy("block", F.expr(f"seat div {size} AS party"), "feature")
        .agg(F.expr(f"collect_list(struct(seat % {size}, value)) AS guests"))
    )
    candidates_df = units.groupBy("block", "feature").agg(
        F.expr("collect_list(struct(slot, value)) hosts")
    )
    return (
        join_lookup(queries_df, candidates_df, ["block", "feature"])
        .drop("feature")
        .repartition(get_shuffle_partitions(units), "block", "party")
        .groupBy("block", "party")
        .applyInArrow(find_top_matches, _TOP_MATCHES_SCHEMA)
        .join(query_positions_df, ["block", "seat"])
        .drop("seat")
    )


def _assign_blocks(entries_df: DataFrame, size: int) -> DataFrame:
    """Assign vectors to blocks of ``size``, returning ``(id, length, block, slot)``."""
    top_feature_expr = "max(struct(abs(value), feature)).feature AS heaviest"
    vectors_df = entries_df.groupBy("id").agg(F.expr(_LENGTH), F.expr(top_feature_expr))
    indexed_df = (
        OrderedRows.of(vectors_df, [], ["heaviest", "id"])
        .with_sum_before(n=F.lit(1))
        .rows
    )
    slot = F.row_number().over(Window.partitionBy("block").orderBy("id")) - 1
    return indexed_df.selectExpr("id", "length", f"n div {size} AS block").withColumn(
        "slot", slot
    )


def _find_candidate_blocks(units: DataFrame, lower_bounds_df: DataFrame) -> DataFrame:
    """Return ``(id, block)`` for other blocks where a cosine may reach the vector's lower bound."""
    feature_blocks_df = materialize(units.groupBy("feature", "block").count())
    frequencies_df = feature_blocks_df.groupBy("feature").agg(
        F.sum("count").alias("reach")
    )
    with_frequency_df = join_lookup(
        units.withColumnRenamed("block", "home"), frequencies_df, "feature"
    )
    ordered_rows = OrderedRows.of(
        with_frequency_df, ["id"], [F.desc("reach"), "feature"]
    )
    prefix_sums_df = ordered_rows.with_sum_before(commoner=F.col("value") ** 2).rows
    tolerance = 2 / SIMILARITY_STEPS
    probe_features_df = join_lookup(
        prefix_sums_df, lower_bounds_df, "id", "left"
    ).filter(
        F.expr("sqrt(commoner + value * value)") + tolerance >= F.zeroifnull("floor")
    )
    candidate_blocks_df = join_lookup(
        probe_features_df, feature_blocks_df, "feature"
    ).filter("block != home")
    return candidate_blocks_df.select("id", "block").distinct()


def find_cosine_neighbors(
    entries_df: DataFrame,
    k: int = DISPLAY_LIMIT,
    vectors_per_block: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Return ``(id, rank, other, similarity)``: each vector's top ``k`` by positive cosine.

    Neighbors are ranked by similarity rounded to nine decimals, with ties broken by neighbor id.
    """
    entries_df = materialize(entries_df)
    assignments_df = materialize(_assign_blocks(entries_df, vectors_per_block))
    normalized_df = join_lookup(entries_df, assignments_df, "id").withColumn(
        "value", F.expr("value / length")
    )
    normalized_df = materialize(normalized_df.drop("length"))

    def find_neighbors(visits: DataFrame, limit: int) -> DataFrame:
        matches_df = _search(visits, normalized_df, vectors_per_block, limit)
        neighbor_ids_df = assignments_df.selectExpr("block", "slot", "id AS other")
        return join_lookup(matches_df, neighbor_ids_df, ["block", "slot"]).filter(
            "id != other"
        )

    order = ranking_order("steps", "other")
    local_matches_df = materialize(
        top_k(
            find_neighbors(assignments_df.select("id", "block"), k + 1),
            ["id"],
            order,
            k,
        )
    )
    lower_bounds_df = local_matches_df.filter(F.col("rank") == k).selectExpr(
        "id", "similarity AS floor"
    )
    matches_df = local_matches_df.drop("rank").unionByName(
        find_neighbors(_find_candidate_blocks(normalized_df, lower_bounds_df), k)
    )
    return top_k(matches_df, ["id"], order, k).select(
        "id", "rank", "other", "similarity"
    )
