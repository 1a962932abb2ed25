"""Test inverted index search against brute-force scoring of every event."""

import math
import random

import pytest

from placelex.operators.joins import join_skewed
from placelex.plans.dashboard import text_search
from placelex.plans.dashboard.text_search import (
    event_text_search,
    build_inverted_index,
    search_events,
)
from tests.compare import assert_rows_equal, get_physical_plan
from tests.rows import day, make_listing, listings, make_request, write_tables


@pytest.mark.parametrize("limits", [(), (400, 10)])
def test_returns_top_events_regardless_of_sharding(spark, limits):
    rng = random.Random(1)
    # Many scores tie exactly, and many more tie only after rounding.
    index = {
        (word, f"é{event}"): rng.randint(1, 4) / 2 + rng.randrange(3) * 1e-8
        for word, probability in zip("abcdef", (0.9, 0.7, 0.5, 0.2, 0.05, 0.005))
        for event in range(500)
        if rng.random() < probability
    }
    queries = {
        tuple(sorted(rng.sample("abcdefz", rng.randint(0, 4)))) for _ in range(40)
    }
    expected = []
    for words in queries:
        events = {event for word, event in index if word in words}
        scores = [
            (event, sum(index.get((word, event), 0) for word in words))
            for event in events
        ]
        top_hits = sorted(scores, key=lambda hit: (-round(hit[1], 6), hit[0]))[:6]
        expected += [
            (" ".join(words), rank, *hit) for rank, hit in enumerate(top_hits, start=1)
        ]
    postings = [(*key, impact) for key, impact in index.items()]
    actual_df = search_events(
        spark.createDataFrame(zip(map(list, queries)), "words array<string>"),
        spark.createDataFrame(postings, ["word", "event_id", "impact"]),
        6,
        *limits,
    )
    assert_rows_equal(actual_df, expected)


def test_common_word_matches_are_pruned_before_ranking(spark, monkeypatch):
    original_top_k = text_search.top_k
    top_k_inputs = {}

    def spy_top_k(df, keys, *args):
        top_k_inputs[keys[0]] = df
        return original_top_k(df, keys, *args)

    monkeypatch.setattr(text_search, "top_k", spy_top_k)
    index_df = spark.range(5000).selectExpr(
        "string(id) AS event_id",
        "stack(2, 'a', 1 + id / 5e3, 'b', 2 - id / 9e3) AS (word, impact)",
    )
    actual = search_events(
        spark.sql("SELECT array('a', 'b') AS words"), index_df
    ).collect()
    assert [row.event_id for row in sorted(actual)] == [str(4999 - n) for n in range(6)]
    assert top_k_inputs["terms"].count() <= 18


def test_top_postings_and_shards_avoid_full_sort(spark, monkeypatch):
    original_top_k = text_search.top_k
    top_k_inputs = {}

    def spy_top_k(df, keys, *args):
        top_k_inputs[keys[0]] = df
        return original_top_k(df, keys, *args)

    monkeypatch.setattr(text_search, "top_k", spy_top_k)
    index_df = spark.range(5000).selectExpr(
        "string(id) AS event_id",
        "explode(array('a', 'b')) AS word",
        "1 + id / 5e3 AS impact",
    )
    plan = get_physical_plan(
        search_events(spark.sql("SELECT array('a', 'b') AS words"), index_df, 6, 3000)
    )
    assert top_k_inputs["word"].count() < 200
    assert "Sort [shard" not in plan and "Sort [tile" not in plan


def test_indexing_scales_tasks_with_text_size_and_avoids_sort(spark, stops, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    events_df = listings(
        spark,
        *(make_listing(n, None, "Chess Club", event_id=str(n)) for n in range(300)),
    )
    index_df = build_inverted_index(events_df, stops, bytes_per_task=100)
    assert len(index_df.inputFiles()) > 25
    assert "Sort" not in get_physical_plan(index_df)
    assert_rows_equal(index_df, build_inverted_index(events_df, stops).collect())


@pytest.mark.parametrize("common_keys", [3, 100])
def test_skew_join_matches_inner_join(spark, common_keys):
    df = spark.range(200).selectExpr("id", "nullif(int(sqrt(id)), 5) AS key")
    lookup_df = df.filter("key IS DISTINCT FROM 12").groupBy("key").count()
    joined_df = join_skewed(df, lookup_df, "key", "count", common_keys)
    assert_rows_equal(joined_df, df.join(lookup_df, "key").collect())


def test_handles_nulls_and_duplicates_in_listings_and_requests(spark, tmp_path):
    rows = [
        *[make_listing(1, None, "Chess Wine", event_id="a")] * 2,
        make_listing(2, None, "Yoga", event_id="a", crawled_at=day(-1)),
        make_listing(3, None, "Chess"),
        make_listing(4, event_id=""),
    ]
    terms = [None, "", "yoga", "wine chess"]
    requests = [make_request(n, "findcities", term) for n, term in enumerate(terms)]
    tables_dir = write_tables(
        tmp_path, event_listings=rows, lookup_requests=requests * 2
    )
    score = 2 * math.log(3 / 1.5) * 2.2 * 2 / (2 + 0.3 + 0.9 * 4 / 2)
    assert_rows_equal(
        event_text_search(spark, tables_dir), [("chess wine", 1, "a", score)]
    )
