"""All texts and edits here are synthetic test data."""

import random
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from placelex.llm import linking
from placelex.llm.minhash import SLOTS, ShingleSimilarity, find_near_duplicates
from tests.brute_force import find_connected_components
from tests.compare import assert_rows_equal
from tests.llm.texts import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    split,
    deduplicate_by_id,
)


def groups_of(rows: list[tuple], length: int) -> list[tuple]:
    shingles = {}
    for doc_id, text, _ in deduplicate_by_id(rows).values():
        words = split(ascii_lower(text))
        starts = range(max(len(words) - length + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + length]) for start in starts}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 9 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]
    group_ids = find_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id in shingles
    ]


def apply_word_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("length, cell_documents", [(4, 1000), (5, 12)])
def test_groups_match_brute_force_pairwise_comparison(spark, length, cell_documents):
    texts = [apply_word_edits(generate_text(1, 120), n % 5, n) for n in range(80)]
    texts += [apply_word_edits(text, 1, 1000 + n) for n, text in enumerate(texts[::2])]
    texts += [
        f"{generate_text(2, 60)} {generate_text(100 + n, n // 2)}" for n in range(50)
    ]
    texts += [" ".join(generate_text(3, 400).split()[6 * n :][:100]) for n in range(40)]
    texts += [
        generate_text(4, 99 + length),
        generate_text(4, 79 + length),
        generate_text(5, 99 + length),
    ]
    texts += [
        generate_text(5, 78 + length),
        "Two Words",
        "two\nwords",
        "two",
        "É",
        "é",
        "ha " * 9,
    ]
    random.Random(0).shuffle(texts)
    rows = [(n, text, None) for n, text in enumerate(texts)] + make_edge_case_rows()
    actual_df = find_near_duplicates(
        documents(spark, rows), ShingleSimilarity(length), cell_documents
    )
    assert_rows_equal(actual_df, groups_of(rows, length))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_single_shingle_signature_is_a_circular_slice_of_one_permutation():
    signature = ShingleSimilarity().sign(pa.array(["just one shingle"]))[1][0]
    rng = np.random.default_rng(0)
    _ = rng.permutation(SLOTS)
    circulant = rng.permutation(SLOTS)
    start = circulant.tolist().index(signature[0])
    assert signature.tolist() == np.roll(circulant, -start)[: len(signature)].tolist()


def test_signature_agreement_estimates_jaccard_similarity():
    texts = [
        text
        for n in range(50)
        for text in (generate_text(n, 104), generate_text(n, 64))
    ]
    _, signatures = ShingleSimilarity().sign(pa.array(texts))
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.6, abs=0.02)


def test_comparing_a_full_cell_of_near_duplicates_uses_bounded_memory():
    # Synthetic test data.
    texts = pa.array([f"{generate_text(1, 60)} {n}" for n in range(2000)])
    tracemalloc.start()
    try:
        roots = linking._find_component_roots(ShingleSimilarity().matches(texts, 1000))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert not roots.any() and peak_bytes < 20 << 20
