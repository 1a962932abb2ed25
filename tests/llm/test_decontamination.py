import re

import pyarrow as pa
import pytest

from placelex.llm.decontamination import (
    CHUNK_WORDS,
    WORD_PATTERN,
    drop_contaminated,
    find_contamination,
)
from placelex.operators import joins
from tests.llm.texts import (
    ascii_lower,
    documents,
    frame,
    make_edge_case_rows,
    generate_text,
    deduplicate_by_id,
)


def benchmark(spark, items):
    return frame(spark, items, item_id=pa.int64(), text=pa.string(), words=pa.string())


def compute_expected_overlap(
    text: str | None, items: list[tuple]
) -> tuple[int, set[int], list[str]]:
    words = re.findall(WORD_PATTERN, ascii_lower(text))
    ngram_index: dict[tuple, set] = {}
    for item_id, item_text in items:
        item_words = re.findall(WORD_PATTERN, ascii_lower(item_text))
        for start in range(max(len(item_words) - 9, bool(item_words))):
            ngram_index.setdefault(tuple(item_words[start : start + 10]), set()).add(
                item_id
            )
    hit_positions, matched_ids = set(), set()
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + length])):
                hit_positions |= set(range(start, start + length))
                matched_ids |= item_ids
    return (
        len(words),
        hit_positions,
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_ngram_overlap_matches_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    items = [(n, generate_text(n, n)) for n in range(1, 26)]
    items += [
        (30, generate_text(30, 60, vocabulary=2)),
        (31, "ha " * 12),
        (32, None),
        (33, "?!"),
    ]
    items += [
        (None, "STRAßE İ"),
        (34, "straße i̇"),
        (35, "k"),
        (25, "Second, version"),
        items[20],
    ]
    rows = [
        (100 + n, generate_text(n, 80, vocabulary=2), None) for n in range(40, 60)
    ] + make_edge_case_rows()
    for n in range(30):
        rows.append(
            (200 + n, f"{'x ' * (CHUNK_WORDS + 9 - n)}{items[6 + n % 5][1]}", None)
        )
    for n, text in items[:25]:
        words = text.upper().split()
        rows.append(
            (
                n,
                f"{generate_text(50 + n, n % 7)} {'; '.join(words)}.{generate_text(70 + n, n % 3)}",
                None,
            )
        )
        rows.append(
            (
                50 + n,
                " ".join([*words[:9], "x", *words[-10:-1], "y", *words[3:14]]),
                None,
            )
        )

    actual = find_contamination(
        documents(spark, rows), benchmark(spark, items)
    ).collect()
    assert sorted(row.doc_id for row in actual) == sorted(deduplicate_by_id(rows))
    for row in actual:
        n_words, hit_positions, item_ids = compute_expected_overlap(
            deduplicate_by_id(rows)[row.doc_id][1], items
        )
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert [pos for span in row.spans for pos in range(*span)] == sorted(
            hit_positions
        )
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.spans, row.spans[1:])
        )


def test_drop_contaminated_preserves_clean_documents_and_columns(spark):
    rows = [
        (1, f"so {generate_text(1, 10)}!", "a"),
        (2, generate_text(1, 9), "b"),
        (3, None, "c"),
    ]
    df = documents(spark, rows)
    clean_df = drop_contaminated(df, benchmark(spark, [(1, generate_text(1, 30))]))
    assert sorted(clean_df.collect()) == sorted(df.filter("doc_id > 1").collect())


def test_handles_empty_documents_or_benchmark(spark):
    result = find_contamination(
        documents(spark, [(1, "a b", None)]), benchmark(spark, [])
    )
    assert result.collect() == [(1, 2, 0, [], [])]
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
