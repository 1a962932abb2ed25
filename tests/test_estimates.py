"""Test that approximate results stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from placelex.plans.affinity.peers import approx_similar_groups
from placelex.plans.affinity.word_graph import word_graph_centrality
from placelex.plans.estimates import sketches
from tests.brute_force import compute_pagerank, find_jaccard_pairs
from tests.compare import run_query


@pytest.fixture(params=["odd", "supplied"])
def tables(request, folders) -> str:
    return folders[request.param]


def test_cardinalities(spark, tables):
    exact = run_query(
        """SELECT scope, count(DISTINCT event_id), count(DISTINCT group_id), count(DISTINCT word)
           FROM (SELECT *, unnest([city_key, '']) AS scope FROM {{keyed_listings}})
           LEFT JOIN (FROM {{listing_keywords}} WHERE field = 'description') USING (row_id)
           WHERE city_key IS NOT NULL GROUP BY scope ORDER BY scope""",
        tables,
    )
    actual = sorted(sketches.approx_city_cardinalities(spark, tables).collect())
    for (city, *estimates), (scope, *counts) in zip(actual, exact, strict=True):
        assert city == scope
        assert estimates == pytest.approx(counts, rel=0.05)


def assert_frequent_phrases(estimates: dict[str, int], exact: dict[str, int]) -> None:
    total = sum(exact.values())
    assert {phrase for phrase, n in exact.items() if n >= total / 1000} <= set(
        estimates
    )
    for phrase, n in estimates.items():
        assert exact[phrase] >= total / 2000 >= abs(n - exact[phrase])


def test_frequent_phrases(spark, tables):
    sql = "SELECT phrase, count(*) FROM {{rake_phrases}} WHERE field = 'description' GROUP BY 1"
    estimates = sketches.approx_frequent_phrases(spark, tables).collect()
    assert_frequent_phrases(dict(estimates), dict(run_query(sql, tables)))


def test_frequent_phrases_when_cardinality_exceeds_sketch_capacity(spark, stops):
    texts_df = spark.range(0, 300_000, 1, 3).selectExpr(
        "concat('rare', id, if(id % 2 = 0, concat(', common', id % 600), '')) AS description"
    )
    exact = {f"rare{n}": 1 for n in range(300_000)} | {
        f"common{n}": 500 for n in range(0, 600, 2)
    }
    assert_frequent_phrases(
        dict(sketches.estimate_frequent_phrases(texts_df, stops).collect()), exact
    )


def test_searched_word_counts(spark, tables):
    sql = "SELECT word, count(*) FROM {{listing_keywords}} WHERE field = 'description' GROUP BY 1"
    exact = Counter(dict(run_query(sql, tables)))
    estimates = dict(sketches.approx_searched_word_counts(spark, tables).collect())
    assert set(zip(estimates)) == set(
        run_query("SELECT word FROM {{searched_keywords}}", tables)
    )
    overcounts = [n - exact[word] for word, n in estimates.items()]
    assert min(overcounts) >= 0
    assert sum(n <= exact.total() / 10_000 for n in overcounts) >= 0.99 * len(
        overcounts
    )


def test_score_quantiles(spark, tables):
    sql = (
        "SELECT field, rank <= 5, list(score_micro) FROM {{rake_phrases}} GROUP BY ALL"
    )
    groups = {
        (field, is_top): sorted(scores)
        for field, is_top, scores in run_query(sql, tables)
    }
    estimates = sketches.approx_phrase_score_quantiles(spark, tables).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*group, percentile) for group in groups for percentile in (10, 50, 90, 99)
    )
    for field, is_top, percentile, score in estimates:
        scores = groups[field, is_top]
        min_rank = bisect_left(scores, score) + 1
        max_rank = bisect_right(scores, score)
        tolerance = len(scores) / 200 + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= len(scores) * percentile / 100
            <= max_rank + tolerance
        )


def test_similar_groups(spark, tables):
    sql = """SELECT group_id, list(word)
             FROM event_listings JOIN {{listing_keywords}} USING (row_id)
             WHERE field <> 'description' AND group_id IS NOT NULL GROUP BY group_id"""
    exact = find_jaccard_pairs(
        {group: set(words) for group, words in run_query(sql, tables)}, 0.4
    )
    max_pairs = sum(min(n, 6) for n in Counter(group for group, _ in exact).values())
    actual = approx_similar_groups(spark, tables).collect()
    assert all(exact[group, other] == jaccard for group, other, jaccard in actual)
    assert max_pairs >= len(set(actual)) == len(actual) >= 0.9 * max_pairs > 0


def test_word_centrality(spark, tables):
    sql = """SELECT list(DISTINCT word), 1 FROM {{listing_keywords}}
             WHERE field = 'event_name' GROUP BY row_id"""
    actual = dict(word_graph_centrality(spark, tables).collect())
    assert actual == pytest.approx(compute_pagerank(run_query(sql, tables)), rel=1e-3)
