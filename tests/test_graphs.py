"""Test graph and basket operators against brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from placelex.operators.communities import find_communities
from placelex.operators.components import components_by_shared_key, connected_components
from placelex.operators.itemsets import frequent_pairs_and_triples
from placelex.operators.pagerank import basket_pagerank
from placelex.operators.pairs import count_pairs
from tests.brute_force import find_connected_components, compute_pagerank
from tests.compare import assert_rows_equal

BASKETS_SCHEMA = "items array<bigint>, n bigint"


def generate_baskets(
    num_baskets: int, num_items: int, max_size: int
) -> list[list[int]]:
    rng = random.Random(num_baskets)
    return [
        sorted(rng.sample(range(num_items), rng.randint(0, max_size)))
        for _ in range(num_baskets)
    ]


@pytest.mark.parametrize("edges_per_task", [0, 100, 10_000])
def test_connected_components_of_long_chain_star_and_isolated_nodes(
    spark, edges_per_task
):
    chain = [(n, n + 1) for n in range(400)]
    star = [(700, n) for n in range(450, 700)]
    edges = [*chain, *star, (800, 800), (801, 802), (802, 801)]
    labels = find_connected_components(range(810), edges)
    sizes = Counter(labels.values())
    edges_df = spark.createDataFrame(edges, "a bigint, b bigint")
    result_df = connected_components(
        spark.range(810).toDF("node"), edges_df, edges_per_task
    )
    assert_rows_equal(
        result_df, [(node, label, sizes[label]) for node, label in labels.items()]
    )


def test_shared_keys_connect_nodes_transitively(spark):
    node_keys_df = spark.createDataFrame(zip([3, 2, 2, 1, 0], "xxyyz"), ["node", "key"])
    result_df = components_by_shared_key(spark.range(4).toDF("node"), node_keys_df)
    assert_rows_equal(result_df, [(0, 0, 1), (1, 1, 3), (2, 1, 3), (3, 1, 3)])


@pytest.mark.parametrize("tile", [3, 256])
def test_pair_counts_do_not_depend_on_tile_size(spark, tile):
    baskets = generate_baskets(40, 15, 11)
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    result_df = count_pairs(
        spark.createDataFrame([(b, 2) for b in baskets], BASKETS_SCHEMA), tile=tile
    )
    assert_rows_equal(result_df, [(*pair, 2 * n) for pair, n in pair_counts.items()])


def test_frequent_itemsets_are_limited_to_three_items(spark):
    baskets = generate_baskets(60, 25, 8) + [list(range(100, 140))] * 4
    support = Counter(
        s for items in baskets for k in (2, 3) for s in combinations(items, k)
    )
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(baskets)
        for item in items * 2
    ]
    result_df = frequent_pairs_and_triples(
        spark.createDataFrame(rows, ["basket", "item"]), 4
    )
    assert_rows_equal(
        result_df, [(list(items), n) for items, n in support.items() if n >= 4]
    )


def test_pagerank_is_within_tolerance_on_irregular_graph(spark):
    star = [([0, leaf], 1000) for leaf in range(1, 40)]
    chain = [([n, n + 1], 1 + n % 7) for n in range(50, 90)]
    baskets = [
        *star,
        *chain,
        (list(range(100, 130)), 2),
        ([1, 50, 100], 1),
        ([200], 9),
        ([], 1),
    ]
    expected = compute_pagerank(baskets)
    actual = dict(
        basket_pagerank(spark.createDataFrame(baskets, BASKETS_SCHEMA)).collect()
    )
    assert actual == pytest.approx(expected, rel=1e-3)
    assert np.isclose(sum(actual.values()), 1, rtol=1e-3)


def test_cliques_joined_by_low_weight_edges_form_separate_communities(spark):
    cliques = [range(start, start + 8) for start in range(0, 48, 8)]
    baskets = [
        (list(pair), 5) for clique in cliques[:3] for pair in combinations(clique, 2)
    ]
    baskets += [(list(clique), 5) for clique in cliques[3:]]
    baskets += [([n, n + 8], 1) for n in range(0, 40, 8)]
    members = find_communities(spark.createDataFrame(baskets, BASKETS_SCHEMA)).collect()
    communities = {
        frozenset(m.item for m in members if m.label == row.label) for row in members
    }
    assert communities == set(map(frozenset, cliques))


def test_community_detection_does_not_materialize_pairs_of_large_basket(spark):
    members_df = find_communities(
        spark.sql("SELECT sequence(1, 50000) AS items, 1L AS n"), 0.5
    )
    assert_rows_equal(
        members_df.groupBy("label", "degree").count().drop("label"), [(49_999, 50_000)]
    )
