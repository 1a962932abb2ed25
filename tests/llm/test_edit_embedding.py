"""Tests for edit-distance embeddings. All texts and edits are synthetic."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from placelex.llm.edit_embedding import (
    EditEmbedding,
    find_edited_copies,
    fingerprint_similarity,
    with_fingerprints,
    is_within_edit_distance,
)
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    generate_text,
    deduplicate_by_id,
)


def distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
    return row[-1]


def add_typos(text: str, num_edits: int, seed: int) -> str:
    rng = random.Random(seed)
    for _ in range(num_edits):
        pos, (inserted, num_deleted) = rng.randrange(len(text)), rng.choice(
            [("#", 0), ("", 1), ("#", 1)]
        )
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


@given(st.text("ab", max_size=12), st.text("ab", max_size=12), st.integers(0, 7))
@settings(max_examples=1000)
def test_bounded_edit_distance_matches_full_levenshtein(left, right, max_distance):
    assert is_within_edit_distance(left, right, max_distance) == (
        distance(left, right) <= max_distance
    )


def test_fingerprints_are_independent_of_batching():
    texts = [generate_text(n, n * 7 % 90) for n in range(100)]
    embedding = EditEmbedding()
    unbatched = np.vstack([embedding.fingerprints([text]) for text in texts])
    assert (embedding.fingerprints(texts) == unbatched).all()


def test_hamming_distance_tracks_edit_distance_at_any_position():
    texts = [generate_text(n, 1500) for n in range(40)]
    embedding = EditEmbedding()

    def mean_similarity(other_texts: list[str]) -> float:
        return (
            embedding.fingerprints(texts) == embedding.fingerprints(other_texts)
        ).mean()

    assert mean_similarity(["#" + text for text in texts]) > 0.9
    few_edits_score, many_edits_score = (
        mean_similarity([add_typos(text, n, len(text)) for text in texts])
        for n in (3, 100)
    )
    assert (
        few_edits_score > 0.85
        and few_edits_score > many_edits_score > mean_similarity(texts[::-1])
    )
    assert 0.6 < mean_similarity([text[:-2800] + "#" * 2800 for text in texts]) < 0.75
    assert mean_similarity(texts[::-1]) < 0.2


def test_fingerprints_every_row_and_preserves_columns(spark):
    df = documents(spark, make_edge_case_rows())
    fingerprinted = with_fingerprints(df, {"fingerprint": "text", "other": "source"})
    actual = fingerprinted.withColumn(
        "near", fingerprint_similarity("fingerprint", "other")
    ).collect()
    for row in actual:
        text_fp, source_fp = EditEmbedding().fingerprints(
            [row.text or "", row.source or ""]
        )
        assert (row.fingerprint, row.near) == (
            text_fp.tobytes(),
            (text_fp == source_fp).mean(),
        )
    assert [
        row[:3] for row in actual
    ] == make_edge_case_rows() and fingerprinted.columns == [*df.columns, "other"]
    assert with_fingerprints(documents(spark, [])).collect() == []


def test_banding_finds_near_duplicates_and_verification_rejects_false_positives(spark):
    rows = make_edge_case_rows()
    for n in range(60):
        text = generate_text(n, 60 + 5 * n)
        rows += [(n, text, None), (100 + n, add_typos(text, n % 9, n), None)]
        rows += [(200 + n, text + "§" * 20, None)]
    actual = find_edited_copies(documents(spark, rows)).collect()
    expected = {n: n - 100 if 100 <= n < 200 else n for n in deduplicate_by_id(rows)}
    assert {row.doc_id: row.component_id for row in actual} == expected
