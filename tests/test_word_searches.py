"""Test multi-word searches against a brute-force sum of word weights for every city."""

import random
from collections import Counter

import pytest

from placelex.plans.dashboard import search
from placelex.plans.dashboard.search import (
    answer_word_searches,
    lookup_multi_word_cities,
)
from tests.compare import assert_rows_equal
from tests.rows import frame, make_listing, make_request, write_tables


def make_request_log(spark, terms):
    requests = [make_request(n, "findcities", term) for n, term in enumerate(terms)]
    return frame(spark, "lookup_requests", requests)


@pytest.mark.parametrize("size_effect", [0, 3, 200])
def test_returns_top_cities_regardless_of_per_word_ranking_overlap(
    spark, stops, size_effect
):
    rng = random.Random(size_effect)
    probabilities = dict(
        art=1, beer=1, chess=0.9, dance=0.7, film=0.4, golf=0.1, hike=0.02
    )
    # Weights have few distinct values, so tie-breaking determines most ranks.
    weights = {
        (f"é{city}", word): (
            rng.randint(2, 4) + rng.randint(0, 10 * size_effect // size_rank)
        )
        / 2
        for size_rank, city in enumerate(rng.sample(range(300), 300), start=1)
        for word, probability in probabilities.items()
        if rng.random() < probability
    }
    queries = [
        " ".join(sorted(rng.sample([*probabilities, "yoga"], size)))
        for size in [2, 2, 3, 4] * 20
    ]
    expected = []
    for terms, request_count in Counter(queries).items():
        scores = [
            (city, sum(weights[city, word] for word in terms.split()))
            for city in {city for city, _ in weights}
            if all((city, word) in weights for word in terms.split())
        ]
        top_hits = sorted(scores, key=lambda hit: (-hit[1], hit[0]))[:6]
        expected += [
            (terms, rank, *hit, request_count)
            for rank, hit in enumerate(top_hits, start=1)
        ]
    rows = [(*key, weight) for key, weight in weights.items()]
    weights_df = spark.createDataFrame(rows, ["city", "word", "weight"])
    assert_rows_equal(
        answer_word_searches(make_request_log(spark, queries), stops, weights_df),
        expected,
    )


def test_prunes_candidate_cities_for_common_words(spark, stops, monkeypatch):
    original_top_k, top_k_inputs = search.top_k, {}

    def spy_top_k(df, keys, *args):
        top_k_inputs[keys[0]] = df
        return original_top_k(df, keys, *args)

    monkeypatch.setattr(search, "top_k", spy_top_k)
    # City 0 ranks last for "wine" but first overall due to its "chess" weight alone.
    weights_df = spark.range(5000).selectExpr(
        "string(id) AS city",
        "stack(2, 'chess', if(id = 0, 1e6, id), 'wine', id + 1e0) AS (word, weight)",
    )
    actual = answer_word_searches(
        make_request_log(spark, ["wine chess"]), stops, weights_df
    ).collect()
    assert [row.city for row in sorted(actual)] == [
        "0",
        "4999",
        "4998",
        "4997",
        "4996",
        "4995",
    ]
    assert top_k_inputs["terms"].count() <= 12
    searches_df = search.count_word_searches(
        make_request_log(spark, ["wine chess"]), stops
    )
    assert search.match_all_words(searches_df, weights_df).count() == 5000


def test_handles_nulls_and_duplicates_in_listings_and_requests(spark, tmp_path):
    rows = [
        *[make_listing(1, "Alba", "Chess Wine")] * 2,
        make_listing(2, None, "Chess Wine"),
        make_listing(3, " 12 ", "Chess Wine"),
        make_listing(4, "Bree"),
    ]
    requests = [
        make_request(n, "findcities", term)
        for n, term in enumerate([None, "", "wine chess"])
    ]
    tables_dir = write_tables(
        tmp_path, event_listings=rows, lookup_requests=requests * 2
    )
    assert_rows_equal(
        lookup_multi_word_cities(spark, tables_dir), [("chess wine", 1, "alba", 8.0, 1)]
    )
