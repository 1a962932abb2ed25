import random
from collections import Counter
from itertools import combinations

import pytest

from placelex.operators.pairs import count_shared_baskets


@pytest.mark.parametrize("tile", [3, 256])
def test_shared_basket_counts_are_exact_regardless_of_tile_size(spark, tile):
    rng = random.Random(1)
    baskets = [rng.sample(range(40), rng.randrange(12)) for _ in range(60)] + [
        range(40)
    ] * 2
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    basket_items_df = spark.createDataFrame(rows, "basket long, item long")
    expected = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    actual = count_shared_baskets(basket_items_df, tile).collect()
    assert sorted(actual) == sorted((*pair, count) for pair, count in expected.items())
