"""Test similarity joins against brute-force all-pairs comparisons."""

import random
from collections import Counter

import pytest

from placelex.operators import similar_sets as set_search
from placelex.operators import vectors
from placelex.operators.edit_distance import (
    nearest_within_two_edits,
    find_short_text_candidates,
    join_within_two_edits,
)
from placelex.operators.ranking import ranking_order
from placelex.operators.similar_sets import find_similar_sets
from placelex.operators.vectors import find_cosine_neighbors
from tests.brute_force import (
    compute_edit_distance,
    find_jaccard_pairs,
    build_normalized_matrix,
)
from tests.compare import assert_rows_equal


def test_edit_distance_joins_match_brute_force(spark):
    rng = random.Random(1)

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos] + rng.choice(["", *"ab𝒳"]) + text[pos + rng.randint(0, 1) :]
            )
        return text

    known = {"".join(rng.choices("ab𝒳 é", k=rng.randint(1, 20))) for _ in range(120)}
    probes = {apply_random_edits(text) for text in sorted(known) * 3} | {"", "a" * 3000}
    candidates = ((p, k) for p in probes for k in known if abs(len(p) - len(k)) <= 2)
    expected = [
        (p, k, dist)
        for p, k in candidates
        if (dist := compute_edit_distance(p, k)) <= 2
    ]
    matches_df = join_within_two_edits(
        spark.createDataFrame(zip(probes), ["probe"]),
        "probe",
        spark.createDataFrame(zip(known), ["known"]),
        "known",
    )
    assert_rows_equal(matches_df, expected)

    usage_counts = {text: rng.randrange(3) for text in sorted(known)}
    worst_first = sorted(
        expected, key=lambda row: (row[2], -usage_counts[row[1]], row[1])
    )[::-1]
    nearest_df = nearest_within_two_edits(
        spark.createDataFrame(zip(probes), ["probe"]),
        "probe",
        spark.createDataFrame(usage_counts.items(), ["known", "uses"]),
        "known",
        ranking_order("uses", "known"),
    )
    assert_rows_equal(
        nearest_df.drop("uses"), {row[0]: row for row in worst_first}.values()
    )


def test_short_probe_is_not_compared_with_every_short_text(spark):
    texts_df = spark.createDataFrame(
        [(chr(0x4E00 + n) * 2,) for n in range(500)], ["known"]
    )
    probes_df = spark.createDataFrame([("ab",)], ["probe"])
    assert (
        find_short_text_candidates(
            probes_df, "probe", texts_df, "known", [texts_df.known]
        ).count()
        == 1
    )


@pytest.mark.parametrize("vectors_per_block", [7, 1024])
def test_cosine_neighbors_match_brute_force(spark, vectors_per_block):
    rng = random.Random(2)
    entries = [
        (f"v{n}", f"f{feature}", float(rng.randint(1, 2)))
        for n in range(60)
        for feature in rng.sample(range(3 if n % 3 == 0 else 30), rng.randint(1, 3))
    ] + [("lone", "own", 1.0)]
    entries += [
        (name, f"f{n}", n % 7 + 1.0) for name in ("long", "wide") for n in range(12_000)
    ]
    ids, matrix = build_normalized_matrix(entries)
    expected = []
    for name, cosines in zip(ids, matrix @ matrix.T):
        neighbors = [(o, float(c)) for o, c in zip(ids, cosines) if o != name and c > 0]
        nearest = sorted(
            neighbors, key=lambda neighbor: (-round(neighbor[1], 9), neighbor[0])
        )[:6]
        expected += [
            (name, rank, *neighbor) for rank, neighbor in enumerate(nearest, start=1)
        ]
    vectors_df = spark.createDataFrame(entries, ["id", "feature", "value"])
    assert_rows_equal(
        find_cosine_neighbors(vectors_df, vectors_per_block=vectors_per_block), expected
    )


@pytest.mark.parametrize("sets_per_cell", [2, 64])
def test_finds_similar_sets_when_a_third_are_identical(spark, sets_per_cell):
    rng = random.Random(3)
    sets = {n: set(range(10)) for n in range(100)}
    sets |= {
        n: set(rng.sample(range(n // 5 * 9, n // 5 * 9 + 14), 8))
        for n in range(100, 298)
    }
    sets |= {298: set(range(4)), 299: set(range(5000)), 300: set(range(1000, 10_000))}
    expected_pairs = find_jaccard_pairs(sets, 0.4)
    max_matches = sum(
        min(n, 6) for n in Counter(set_id for set_id, _ in expected_pairs).values()
    )

    sets_df = spark.createDataFrame(
        [(n, item) for n in sets for item in sets[n]], ["id", "item"]
    )
    matches = find_similar_sets(sets_df, 0.4, sets_per_cell=sets_per_cell).collect()
    assert all(
        expected_pairs[set_id, other_id] == jaccard
        for set_id, other_id, jaccard in matches
    )
    assert (299, 300, 0.4) in matches
    assert max(Counter(row.id for row in matches).values()) == 6
    assert len(set(matches)) == len(matches) >= 0.99 * max_matches


def test_finds_pairs_at_threshold_with_subquadratic_comparisons(spark, monkeypatch):
    original_candidates = set_search._candidates
    pair_counts = Counter()

    def spy_candidates(members_df, *args):
        pair_count_df = (
            members_df.groupBy("bucket")
            .count()
            .selectExpr("coalesce(sum(count * count), 0)")
        )
        pair_counts[size] += pair_count_df.first()[0]
        return original_candidates(members_df, *args)

    monkeypatch.setattr(set_search, "_candidates", spy_candidates)
    for size in (1000, 10_000):
        # Each pair of sets shares four of its ten distinct items, one of which is in every set.
        item_expr = "CASE WHEN n = 0 THEN 0 WHEN n < 4 THEN xxhash64(id div 2, n) ELSE -7 * id - n END"
        sets_df = spark.range(size).selectExpr("id", "explode(sequence(0, 6)) AS n")
        matches_df = find_similar_sets(
            sets_df.selectExpr("id", f"{item_expr} AS item"), 0.4
        )
        assert (
            matches_df.filter("id div 2 = other div 2 AND jaccard = 0.4").count()
            >= 0.98 * size
        )
    assert pair_counts[10_000] < 40 * pair_counts[1000]


def test_splits_skewed_buckets_without_rematerializing_members(spark, monkeypatch):
    original_materialize = set_search.materialize_as_table
    row_counts = []

    def spy_materialize(df):
        materialized_df = original_materialize(df)
        row_counts.append(
            materialized_df.count() if "bucket" in materialized_df.columns else 0
        )
        return materialized_df

    monkeypatch.setattr(set_search, "materialize_as_table", spy_materialize)
    # Each pair of sets shares four of its ten distinct items, three of which are in every set.
    item_expr = "CASE WHEN n < 3 THEN n WHEN n = 3 THEN xxhash64(id div 2) ELSE -7 * id - n END AS item"
    sets_df = (
        spark.range(1000)
        .selectExpr("id", "explode(sequence(0, 6)) AS n")
        .selectExpr("id", item_expr)
    )
    expected_pairs = {(n, n ^ 1, 0.4) for n in range(1000)}
    matches = set(find_similar_sets(sets_df, 0.4).collect())
    assert matches <= expected_pairs and len(matches) >= 980
    assert sum(row_counts) <= 1000 * set_search.choose_branching(0.4)[0]

    small_task_matches = set(
        find_similar_sets(sets_df, 0.4, items_per_task=4000).collect()
    )
    assert small_task_matches <= expected_pairs and len(small_task_matches) >= 980


def test_vector_block_probes_scale_subquadratically(spark, monkeypatch):
    original_search = vectors._search
    probe_counts = Counter()

    def spy_search(probes_df, *args):
        probe_counts[size] += probes_df.count()
        return original_search(probes_df, *args)

    monkeypatch.setattr(vectors, "_search", spy_search)
    for size in (200, 2000):
        # All vectors share a low-weight feature, and each group of ten shares a high-weight one.
        features_expr = "stack(2, -1L, 1D + id % 3, id div 10, 9D) AS (feature, value)"
        neighbors_df = find_cosine_neighbors(
            spark.range(size).selectExpr("id", features_expr), vectors_per_block=64
        )
        assert neighbors_df.filter("id div 10 = other div 10").count() == 6 * size
    assert probe_counts[2000] < 30 * probe_counts[200]
