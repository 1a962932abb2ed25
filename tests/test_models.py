"""Test models on synthetic data with known structure and against baselines on held-out rows."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from placelex.operators.hyperplanes import assign_to_leaves, find_nearest_neighbours
from placelex.operators.kmeans import cluster_unit_vectors
from placelex.operators.vectors import normalize_vectors
from placelex.plans.affinity.word_graph import detect_word_communities, word_communities
from placelex.plans.models.classifier import event_city_classifier
from placelex.plans.models.recommendations import city_word_recommendations
from placelex.plans.models.word_vectors import (
    learn_word_vectors,
    find_nearest_words,
    word_vector_neighbors,
)
from placelex.sources.tables import Tables
from placelex.workspace import materialize
from tests.brute_force import build_normalized_matrix
from tests.compare import assert_rows_equal, run_query
from tests.rows import day, make_listing, listings, write_tables

THEMES = ("art", "code", "food", "sport")


@pytest.fixture(params=["odd", "supplied"])
def tables(request, folders) -> str:
    return folders[request.param]


@pytest.fixture
def themed(spark, request):
    """Build listings in which the city "art" uses only the words "art0" to "art11", and so on."""
    rng = random.Random(1)

    def generate_text(theme: str, num_words: int) -> str:
        return " ".join(f"{theme}{n}" for n in rng.sample(range(12), num_words))

    rows = (
        make_listing(
            n, theme, generate_text(theme, 3), description=generate_text(theme, 9)
        )
        for n, theme in enumerate(
            THEMES * (getattr(request, "param", 400) // len(THEMES))
        )
    )
    return listings(
        spark, *rows, make_listing(-1), make_listing(-2, "Mute", description="of the")
    )


def get_theme(word: str) -> str:
    return word.rstrip("0123456789")


def assert_clusters_converged(
    assignments: list[tuple], entries: list[tuple], k: int
) -> None:
    ids, matrix = build_normalized_matrix(entries)
    assigned_ids, clusters, distances = map(np.array, zip(*sorted(assignments)))
    assert list(assigned_ids) == ids
    assert set(clusters) <= set(range(k))
    assert len(set(clusters)) == min(k, len(np.unique(matrix.round(9), axis=0)))
    centroids = {
        cluster: matrix[clusters == cluster].mean(axis=0) for cluster in set(clusters)
    }
    sq_distances = {
        cluster: ((matrix - centroid) ** 2).sum(axis=1)
        for cluster, centroid in centroids.items()
    }
    assert np.allclose(
        distances, [sq_distances[c][i] for i, c in enumerate(clusters)], atol=1e-6
    )
    assert (
        np.mean(distances <= np.min(list(sq_distances.values()), axis=0) + 1e-6) >= 0.98
    )


@pytest.mark.parametrize("different", [1, 3, 9])
def test_kmeans_converges_on_mostly_duplicate_vectors(spark, different):
    entries = [(f"v{n}", f"f{min(n, different - 1)}", n + 1.0) for n in range(40)]
    vectors_df = normalize_vectors(
        spark.createDataFrame(entries, ["id", "feature", "value"])
    )
    assignments_df, _ = cluster_unit_vectors(vectors_df, 4, width=2)
    assert_clusters_converged(assignments_df.collect(), entries, 4)


def test_classifier_beats_majority_class_baseline(spark, folders, output):
    predictions = event_city_classifier(spark, folders["supplied"], output).collect()
    is_correct = [
        row.actual_city == row.predicted_city for row in predictions if row.actual_city
    ]
    report = spark.read.parquet(f"{output}/accuracy").first()
    assert (report.held_out, report.accuracy) == (
        len(is_correct),
        pytest.approx(np.mean(is_correct)),
    )
    assert report.accuracy >= report.baseline + 0.1


def test_classifier_predicts_every_unseen_row_from_text_only(spark, tables):
    rows = run_query(
        """SELECT row_id, city_key, [event_name, description, group_name]::VARCHAR,
                  city_key IS NOT NULL AND crawled_at < '2025-03-17' FROM {{keyed_listings}}""",
        tables,
    )
    labels = {city for _, city, _, is_training in rows if is_training}
    texts = {row_id: text for row_id, _, text, is_training in rows if not is_training}
    predictions = event_city_classifier(spark, tables).collect()
    assert sorted(row.row_id for row in predictions) == sorted(texts)
    assert {row.predicted_city for row in predictions} <= labels
    text_label_pairs = {(texts[row.row_id], row.predicted_city) for row in predictions}
    assert len(text_label_pairs) == len(set(texts.values()))


@pytest.mark.parametrize("first_seen, answer", [(0, "alba"), (20, None)])
def test_classifier_handles_one_or_zero_training_rows(
    spark, tmp_path, first_seen, answer
):
    rows = [
        make_listing(1, "Alba", crawled_at=day(first_seen)),
        make_listing(2, None, "Chess"),
    ]
    predictions_df = event_city_classifier(
        spark, write_tables(tmp_path, event_listings=rows)
    )
    assert_rows_equal(predictions_df.filter("row_id = 2"), [(2, None, answer)])


def test_recommendations_are_unseen_words_and_comparable_to_popularity_baseline(
    spark, tables, output
):
    pairs = run_query(
        """SELECT city, word, min(crawled_at) < '2025-03-03' FROM {{weighted_occurrences}}
           WHERE field <> 'description' AND city IS NOT NULL GROUP BY city, word""",
        tables,
    )
    train_pairs = {(city, word) for city, word, is_training in pairs if is_training}
    test_pairs = {(city, word) for city, word, is_training in pairs if not is_training}
    cities_per_word = Counter(word for _, word in train_pairs)
    popular_words = sorted(
        cities_per_word, key=lambda word: (-cities_per_word[word], word)
    )

    recs_by_city = defaultdict(list)
    for row in sorted(city_word_recommendations(spark, tables, output).collect()):
        recs_by_city[row.city].append(row)
    baseline_hits = 0
    for city in {city for city, _ in train_pairs}:
        candidates = [word for word in popular_words if (city, word) not in train_pairs]
        baseline_hits += sum((city, word) in test_pairs for word in candidates[:6])
        assert [row.rank for row in recs_by_city[city]] == list(
            range(1, len(candidates[:6]) + 1)
        )
        assert {row.word for row in recs_by_city[city]} <= set(candidates)
        assert recs_by_city[city] == sorted(
            recs_by_city[city], key=lambda row: (-row.score, row.word)
        )
    hits = sum(
        (row.city, row.word) in test_pairs
        for rows in recs_by_city.values()
        for row in rows
    )
    assert (
        spark.read.parquet(f"{output}/hits").first().hits
        == hits
        >= 0.8 * baseline_hits - 2
    )


def test_communities_match_synthetic_themes(themed, stops):
    actual = detect_word_communities(themed, stops).collect()
    assert len(actual) == 48
    assert all(get_theme(row.word) == get_theme(row.theme) for row in actual)
    assert {row.theme_words for row in actual} == {12}


def test_every_cooccurring_word_belongs_to_one_community(spark, tables):
    sql = """SELECT DISTINCT word FROM {{listing_keywords}} WHERE field = 'event_name'
             QUALIFY count(DISTINCT word) OVER (PARTITION BY row_id) > 1"""
    assert_rows_equal(
        word_communities(spark, tables).select("word"), run_query(sql, tables)
    )


def test_word_vector_neighbours_share_a_theme(themed, stops):
    neighbours = find_nearest_words(learn_word_vectors(themed, stops)).collect()
    assert len(neighbours) == 48 * 6
    assert (
        np.mean([get_theme(row.word) == get_theme(row.neighbor) for row in neighbours])
        >= 0.95
    )


def test_nearest_words_are_exact(spark):
    matrix = np.random.default_rng(0).normal(size=(300, 8)).astype(np.float32)
    vectors = [(f"w{i}", vector.tolist()) for i, vector in enumerate(matrix)]
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    nearest = np.argsort(-unit_vectors @ unit_vectors.T, axis=1)[:, 1:7]
    expected = [
        (f"w{i}", r + 1, f"w{other}") for (i, r), other in np.ndenumerate(nearest)
    ]
    result_df = find_nearest_words(
        spark.createDataFrame(vectors, "word string, vector array<float>")
    )
    assert_rows_equal(result_df.select("word", "rank", "neighbor"), expected)


def test_every_word_with_context_has_same_neighbours_across_partition_counts(
    spark, folders, settings
):
    results = []
    for partitions in ("2", "16"):
        settings({"spark.sql.shuffle.partitions": partitions})
        results.append(sorted(word_vector_neighbors(spark, folders["odd"]).collect()))
    sql = """SELECT DISTINCT word, 6 FROM {{listing_keywords}}
             QUALIFY count(*) OVER (PARTITION BY row_id, field) > 1"""
    assert Counter(row.word for row in results[0]) == dict(
        run_query(sql, folders["odd"])
    )
    assert results[0] == results[1]


def test_neighbour_search_has_high_recall_and_bounded_leaf_size(spark, folders):
    vectors_df = materialize(
        learn_word_vectors(*Tables(spark, folders["supplied"]).corpus())
    )
    words, matrix = map(np.array, zip(*vectors_df.collect()))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    top_k_thresholds = dict(
        zip(words[::10], np.sort(unit_vectors[::10] @ unit_vectors.T)[:, -7])
    )
    vectors_df = vectors_df.toDF("id", "vector")
    neighbours = [
        row
        for row in find_nearest_neighbours(vectors_df).collect()
        if row.id in top_k_thresholds
    ]
    assert (
        np.mean(
            [row.similarity >= top_k_thresholds[row.id] - 1e-5 for row in neighbours]
        )
        >= 0.9
    )
    leaf_sizes_df = assign_to_leaves(vectors_df, 2, 100).groupBy("tree", "leaf").count()
    assert len(words) > 5000 and leaf_sizes_df.agg({"count": "max"}).first()[0] <= 100


def test_neighbour_search_has_full_recall_with_hundreds_of_leaves(spark):
    matrix = np.random.default_rng(0).normal(size=(2000, 32)).astype(np.float32)
    unit_vectors = matrix / np.linalg.norm(
        matrix.astype(np.float64), axis=1, keepdims=True
    )
    nearest = np.argsort(-unit_vectors @ unit_vectors.T, axis=1)[:, 1:7]
    vectors_df = spark.createDataFrame(
        enumerate(matrix.tolist()), "id long, vector array<float>"
    )
    neighbours = find_nearest_neighbours(vectors_df, vectors_per_leaf=10).collect()
    assert (
        sum(row.other in nearest[row.id] for row in neighbours)
        == nearest.size
        == len(neighbours)
    )
    assert all(row.other == nearest[row.id, row.rank - 1] for row in neighbours)


def test_no_word_is_its_own_neighbour(spark, folders):
    neighbours = word_vector_neighbors(spark, folders["odd"]).collect()
    assert neighbours and all(
        row.word != row.neighbor and abs(row.similarity) <= 1 for row in neighbours
    )
