"""Brute-force reference implementations of the operators."""

import math
from collections.abc import Iterable
from itertools import permutations

import numpy as np


def find_connected_components(nodes: Iterable, edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def compute_pagerank(baskets: list[tuple[list, int]], damping: float = 0.85) -> dict:
    nodes = sorted({item for items, _ in baskets if len(items) > 1 for item in items})
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for items, n in baskets:
        for a, b in permutations(items, 2):
            weights[node_index[a], node_index[b]] += n
    coefficients = np.eye(len(nodes)) - damping * weights / weights.sum(axis=0)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(zip(nodes, np.linalg.solve(coefficients, teleport)))


def haversine_metres(point1: tuple[float, float], point2: tuple[float, float]) -> float:
    """Return the haversine distance in metres between two (longitude, latitude) pairs."""
    lon1, lat1, lon2, lat2 = map(math.radians, (*point1, *point2))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + lon_term))
    )


def compute_edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, b in enumerate(right):
            costs.append(
                min(prev_costs[j] + (a != b), prev_costs[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


def find_jaccard_pairs(sets: dict, threshold: float) -> dict[tuple, float]:
    """Return Jaccard similarities of at least ``threshold`` for ordered pairs of non-empty sets."""
    pairs = permutations((name for name in sets if sets[name]), 2)
    scores = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in pairs}
    return {pair: score for pair, score in scores.items() if score >= threshold}


def build_normalized_matrix(entries: list[tuple]) -> tuple[list, np.ndarray]:
    """Return sorted IDs and their L2-normalized vectors from ``(id, feature, value)`` rows."""
    ids, features = (sorted({entry[i] for entry in entries}) for i in (0, 1))
    row_index, column_index = (
        {key: i for i, key in enumerate(keys)} for keys in (ids, features)
    )
    matrix = np.zeros((len(ids), len(features)))
    for row_id, feature, value in entries:
        matrix[row_index[row_id], column_index[feature]] = value
    return ids, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
