"""Cluster near-duplicate documents with LSH banding, verifying every link against the texts.

Documents whose signatures match on an entire band share a bucket, and any two in a bucket form a
candidate pair. Enumerating the pairs is quadratic in cluster size, so linking runs in three steps:

1. Exact duplicates are collapsed to the document with the smallest ID.
2. Each document is compared with one representative (``home``), the most central document in its
   buckets. This connects a cluster of near-duplicates in linear time.
3. A bucket whose members are all connected is resolved. In the remaining buckets, documents outside
   the largest component (``is_stray``) are compared with all members, first by signature and then,
   if the signatures are close enough, by text. This way no link found by banding is lost.

All comparisons run in cells of bounded size, which return a spanning forest rather than all pairs.
"""

import hashlib
import math
from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelex.llm.arrays import (
    flatten_bytes,
    combine_hashes,
    to_list_array,
    row_binaries,
    splitmix64,
    slice_batches,
)
from placelex.llm.corpus import get_document_texts
from placelex.operators.components import connected_components, find_component_roots
from placelex.operators.joins import join_lookup
from placelex.sources.tables import repartition_small_scan
from placelex.workspace import materialize_as_table

CELL_DOCUMENTS = 1000
_BYTES_PER_DOCUMENT = 1000
_TARGET_BATCH_SIZE = 32


class SimilarityMeasure(Protocol):
    """A text similarity measure whose signature coordinates tend to match for similar texts."""

    bands: int

    def sign(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's size and signature. Texts of size 0 match nothing."""

    def may_match(
        self, size: int, candidate_sizes: np.ndarray, match_counts: np.ndarray
    ) -> np.ndarray:
        """Return a mask of candidates to verify, based on size and matching coordinate count."""

    def matches(self, texts: pa.Array, num_targets: int) -> np.ndarray:
        """Return a match matrix of the first ``num_targets`` texts (rows) by the rest (columns)."""


def min_matching_coordinates(
    num_coordinates: int, match_prob: float, miss_rate: float = 1e-8
) -> int:
    """Return the number of matching coordinates reached in all but ``miss_rate`` of cases.

    Assumes that each coordinate matches independently with probability ``match_prob``.
    """
    cdf = 0.0
    for matches in range(num_coordinates):
        mismatches = num_coordinates - matches
        cdf += (
            math.comb(num_coordinates, matches)
            * match_prob**matches
            * (1 - match_prob) ** mismatches
        )
        if cdf > miss_rate:
            return matches
    return num_coordinates


def _compute_signatures(texts: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Compute each text's size, digest, LSH ``buckets`` and ``sketch`` (one byte per coordinate)."""

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sizes, signatures = measure.sign(batch["text"])
            coordinates = splitmix64(
                signatures + (np.arange(signatures.shape[1], dtype=np.uint64) << 32)
            )
            bands = coordinates.reshape(len(signatures) * measure.bands, -1)
            buckets = combine_hashes(bands.T).view(np.int64)
            columns = {
                "doc_id": batch["doc_id"],
                "size": sizes,
                "digest": [
                    hashlib.sha256(text.as_buffer()).digest() for text in batch["text"]
                ],
                "sketch": row_binaries(coordinates.astype(np.uint8)),
                "buckets": to_list_array(
                    buckets, np.arange(len(signatures) + 1) * measure.bands
                ),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, size long, digest binary, sketch binary, buckets array<long>"
    return repartition_small_scan(texts).mapInArrow(compute_batch_signatures, schema)


def _get_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return ``(bucket, doc_id, centrality)`` for buckets with more than one document.

    A document's centrality is the total size of the shared buckets it belongs to.
    """
    exploded = signatures.select("doc_id", F.explode("buckets").alias("bucket"))
    bucket_sizes = (
        exploded.groupBy("bucket").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    )
    centrality = F.sum("crowd").over(Window.partitionBy("doc_id")).alias("centrality")
    return join_lookup(exploded, bucket_sizes, "bucket").select(
        "bucket", "doc_id", centrality
    )


def _assign_representatives(members: DataFrame) -> DataFrame:
    leaders = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "doc_id")).alias("leader")
    )
    with_leaders = join_lookup(members, leaders, "bucket")
    return with_leaders.groupBy("doc_id").agg(F.max("leader")["doc_id"].alias("home"))


def _num_splits(load: Column, cell_size: int) -> Column:
    return F.ceil(F.sum(load) / cell_size).cast("int")


def _find_component_roots(match_matrix: np.ndarray) -> np.ndarray:
    """Return the smallest index in each text's connected component.

    Targets (rows) are indexed before probes (columns). Every pair in a near-duplicate cluster is
    an edge, so edges are enumerated for only a small batch of targets at a time.
    """
    roots = np.arange(sum(match_matrix.shape))
    for start in range(0, len(match_matrix), _TARGET_BATCH_SIZE):
        targets, probes = np.nonzero(match_matrix[start : start + _TARGET_BATCH_SIZE])
        roots = find_component_roots(
            roots[start + targets], roots[len(match_matrix) + probes], len(roots)
        )[roots]
    return roots


def _verify_links(
    requests: DataFrame, texts: DataFrame, measure: SimilarityMeasure, cell_size: int
) -> DataFrame:
    """Compare each block's probes with its targets and return links ``(a, b)`` spanning the matches.

    ``requests`` has ``block``, ``doc_id``, ``load`` and ``is_probe``. A block's targets must fit in
    one cell; its probes are hash-partitioned across as many as needed. ``b`` is always a target.
    """

    def verify_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("is_probe")
        ids = cell["doc_id"].to_numpy()
        num_targets = len(ids) - np.count_nonzero(cell["is_probe"].to_numpy())
        roots = ids[
            _find_component_roots(
                measure.matches(cell["text"].combine_chunks(), num_targets)
            )
        ]
        return pa.table({"a": ids[ids != roots], "b": roots[ids != roots]})

    probes = requests.filter("is_probe").groupBy("block")
    with_cell_counts = join_lookup(
        requests,
        probes.agg(_num_splits(F.col("load"), cell_size).alias("cells")),
        "block",
    )
    cells_expr = (
        "if(is_probe, array(pmod(hash(doc_id, block), cells)), sequence(0, cells - 1))"
    )
    assigned = with_cell_counts.selectExpr(
        "block", "doc_id", "is_probe", f"explode({cells_expr}) AS cell"
    )
    with_texts = join_lookup(assigned, texts.select("doc_id", "text"), "doc_id")
    return with_texts.groupBy("block", "cell").applyInArrow(
        verify_cell, "a long, b long"
    )


def _build_representative_requests(candidates: DataFrame) -> DataFrame:
    probe_docs = candidates.filter("doc_id != home")
    probe_requests = probe_docs.selectExpr(
        "home AS block", "doc_id", "load", "true AS is_probe"
    )
    return probe_requests.union(
        probe_docs.selectExpr("home", "home", "0", "false").distinct()
    )


def _assign_components_and_blocks(
    candidates: DataFrame, representative_links: DataFrame, cell_size: int
) -> DataFrame:
    """Assign each candidate a component (``part``) and a ``block`` in its representative's group."""
    block_counts = candidates.groupBy("home").agg(
        _num_splits(F.col("load"), cell_size).alias("blocks")
    )
    linked = candidates.drop("text").join(
        representative_links.toDF("doc_id", "linked"), "doc_id", "left"
    )
    return join_lookup(linked, block_counts, "home").selectExpr(
        "doc_id",
        "size",
        "sketch",
        "load",
        "coalesce(linked, doc_id) AS part",
        "xxhash64(home, pmod(xxhash64(doc_id), blocks)) AS block",
    )


def _tile_unresolved_buckets(
    members: DataFrame, assignments: DataFrame, cell_size: int
) -> DataFrame:
    """Split buckets that span multiple components into tiles for pairwise comparison.

    Each document outside the bucket's largest component shares a tile with every bucket member.
    """
    with_components = members.join(assignments.select("doc_id", "part"), "doc_id")
    component_sizes = with_components.groupBy("bucket", "part").agg(
        F.count("*").alias("n")
    )
    unresolved = (
        component_sizes.groupBy("bucket")
        .agg(
            F.max(F.struct("n", "part"))["part"].alias("largest"),
            F.ceil((F.sum("n") - F.max("n")) / cell_size).cast("int").alias("height"),
            _num_splits(F.col("n"), cell_size).alias("width"),
        )
        .filter("height > 0")
    )
    target_tiles_expr = """transform(sequence(0, height - 1),
        y -> struct(y, pmod(hash(doc_id), width) AS x, false AS is_probe))"""
    probe_tiles_expr = """transform(sequence(0, width - 1),
        x -> struct(pmod(hash(doc_id), height) AS y, x, true AS is_probe))"""
    joined = join_lookup(with_components, unresolved, "bucket").join(
        assignments.drop("part"), "doc_id"
    )
    return joined.selectExpr(
        "bucket",
        *assignments.columns,
        "part != largest AS is_stray",
        f"inline(concat({target_tiles_expr}, if(part != largest, {probe_tiles_expr}, array())))",
    )


def _build_cross_component_requests(
    tiles: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Route each probe to the blocks that contain a similar signature from another component."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        ids, sizes, components, blocks, outside_largest, is_probe = (
            tile[name].to_numpy()
            for name in ("doc_id", "size", "part", "block", "is_stray", "is_probe")
        )
        sketches = flatten_bytes(tile["sketch"].combine_chunks())[0].reshape(
            len(ids), -1
        )
        targets = np.flatnonzero(~is_probe)
        is_selected = np.zeros(len(ids), bool)
        routes = []
        for probe in np.flatnonzero(is_probe):
            # If both documents are outside the largest component, only the higher ID probes.
            is_eligible = ~outside_largest[targets] | (ids[targets] < ids[probe])
            candidates = targets[
                is_eligible & (components[targets] != components[probe])
            ]
            match_counts = np.bitwise_count(
                np.packbits(sketches[candidates] == sketches[probe], 1)
            ).sum(1)
            similar = candidates[
                measure.may_match(sizes[probe], sizes[candidates], match_counts)
            ]
            is_selected[similar] = True
            routes += [(probe, block) for block in set(blocks[similar].tolist())]
        routes += zip(np.flatnonzero(is_selected), blocks[is_selected])
        row_indices, block_ids = np.array(routes, np.int64).reshape(-1, 2).T
        requests = tile.select(["doc_id", "load", "is_probe"]).take(row_indices)
        return requests.append_column("block", [block_ids])

    schema = "doc_id long, load long, is_probe boolean, block long"
    return (
        tiles.groupBy("bucket", "y", "x")
        .applyInArrow(filter_candidates, schema)
        .distinct()
    )


def link_documents(
    documents: DataFrame, measure: SimilarityMeasure, cell_size: int = CELL_DOCUMENTS
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``(doc_id, size, component_id)``.

    ``component_id`` is the smallest ID in the document's connected component. Each cell compares
    about ``cell_size`` probes with as many targets; long documents count as several.
    """
    texts = get_document_texts(documents)
    signatures = materialize_as_table(_compute_signatures(texts, measure))
    canonical_ids = (
        signatures.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"))
    )
    canonical_ids = materialize_as_table(canonical_ids)
    deduplicated = signatures.join(
        canonical_ids.selectExpr("node AS doc_id"), "doc_id", "semi"
    )
    members = materialize_as_table(_get_bucket_members(deduplicated))

    load = F.expr(f"1 + octet_length(text) div {_BYTES_PER_DOCUMENT}")
    with_sketches = _assign_representatives(members).join(
        signatures.select("doc_id", "size", "sketch"), "doc_id"
    )
    candidates = materialize_as_table(
        with_sketches.join(texts, "doc_id").withColumn("load", load)
    )
    representative_links = materialize_as_table(
        _verify_links(
            _build_representative_requests(candidates), candidates, measure, cell_size
        )
    )

    assignments = materialize_as_table(
        _assign_components_and_blocks(candidates, representative_links, cell_size)
    )
    tiles = _tile_unresolved_buckets(members, assignments, cell_size)
    requests = materialize_as_table(_build_cross_component_requests(tiles, measure))
    cross_component_links = materialize_as_table(
        _verify_links(requests, candidates, measure, cell_size)
    )

    nodes = candidates.selectExpr("doc_id AS node")
    components = connected_components(
        nodes, representative_links.union(cross_component_links)
    ).drop("size")
    labeled = join_lookup(
        signatures, canonical_ids.join(components, "node", "left"), "digest", "left"
    )
    return labeled.selectExpr(
        "doc_id", "size", "coalesce(component, node, doc_id) AS component_id"
    )
