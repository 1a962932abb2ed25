"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelex.operators.joins import join_lookup
from placelex.session import register_module_by_value
from placelex.workspace import materialize, materialize_step

register_module_by_value(__name__)

EDGES_PER_TASK = 200_000


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node index in each node's component, given edges ``src[i], dst[i]``."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _merge_in_single_task(edges: DataFrame) -> DataFrame:
    """Return ``(node, target)`` with one target per component. The edges must fit in one task."""

    def map_nodes_to_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        endpoints = pa.concat_batches(list(batches))
        node_indices = endpoints["name"].dictionary_encode().indices.to_numpy()
        first_rows = np.unique(node_indices, return_index=True)[1]
        roots = find_component_roots(
            node_indices[::2], node_indices[1::2], len(first_rows)
        )
        nodes = endpoints["node"].take(first_rows)
        yield pa.record_batch({"node": nodes, "target": nodes.take(roots)})

    endpoints = edges.coalesce(1).selectExpr("explode(array(a, b)) AS node")
    schema = endpoints.selectExpr("node", "node AS target").schema
    return endpoints.withColumn("name", F.to_json(F.struct("node"))).mapInArrow(
        map_nodes_to_roots, schema
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their targets, leaving unmapped nodes unchanged."""
    joined = join_lookup(df, mapping.toDF(node_col, "_target"), node_col, "left")
    return joined.withColumn(node_col, F.coalesce("_target", node_col)).select(
        *df.columns
    )


def connected_components(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component, size)`` per ``node``; a component's ID is its smallest node.

    ``edges`` has the columns ``a`` and ``b``. Each iteration contracts every node into its
    neighbour with the smallest hash. The graph shrinks by a constant factor regardless of topology,
    so even a long path takes O(log n) iterations, and adjacency lists are never collected. Once at
    most ``edges_per_task`` edges remain, a single task merges them all.
    """
    mappings: list[DataFrame] = []
    edges = materialize(_normalize_edges(edges))
    while (num_edges := edges.count()) > edges_per_task:
        step = len(mappings) + 1
        candidates = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, target)"
        )
        min_hash_target = F.expr(
            f"min(struct(xxhash64({step}, target), target)).target AS target"
        )
        mapping = materialize(candidates.groupBy("node").agg(min_hash_target))
        edges = materialize_step(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            ),
            step,
        )
        mappings.append(mapping)
    if num_edges:
        mappings.append(materialize(_merge_in_single_task(edges)))

    # Later mappings have fewer nodes, so composing them in reverse order keeps the joins small.
    assignments = nodes.selectExpr("node", "node AS target")
    if mappings:
        root_mapping = mappings.pop()
        for depth, mapping in enumerate(reversed(mappings), start=1):
            root_mapping = _relabel_nodes(mapping, "target", root_mapping)
            if depth % 8 == 0:
                root_mapping = materialize_step(root_mapping, depth)
        assignments = _relabel_nodes(assignments, "target", root_mapping)
    assignments = materialize(assignments)
    components = assignments.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_lookup(assignments, components, "target").drop("target")


def components_by_shared_key(nodes: DataFrame, node_keys: DataFrame) -> DataFrame:
    """Find connected components, linking nodes that share a ``key`` in ``node_keys``.

    Each node is linked only to its key's smallest node, giving the same components as all pairs.
    """
    representatives = node_keys.groupBy("key").agg(
        F.min("node").alias("b"), F.count("*").alias("holders")
    )
    edges = join_lookup(node_keys, representatives.filter("holders > 1"), "key")
    return connected_components(nodes, edges.selectExpr("node AS a", "b"))
