import numpy as np
import pyarrow as pa
import pytest

from placelex.llm.substrings import remove_repeated_substrings
from placelex.llm.suffix_trees import PrefixPartition, find_nodes_at_depth
from placelex.llm.words import Words
from tests.llm.texts import (
    documents,
    frame,
    make_edge_case_rows,
    generate_text,
    split,
    deduplicate_by_id,
)


def find_removed_words(rows: list[tuple], length: int) -> dict[int, set[int]]:
    first_doc_by_ngram, removed = {}, {}
    for doc_id, text, _ in sorted(deduplicate_by_id(rows).values()):
        words, removed[doc_id] = split(text), set()
        for start in range(len(words) - length + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + length]), doc_id
                )
                < doc_id
            ):
                removed[doc_id].update(range(start, start + length))
    return removed


@pytest.mark.parametrize("length, group_size", [(13, 200), (3, 50_000), (1, 5000)])
def test_removes_exactly_the_ngrams_seen_in_earlier_documents(
    spark, length, group_size
):
    shared_words = generate_text(1, 40).split()
    rows = make_edge_case_rows() + [
        (9004, "ha\n" * 2000, None),
        (9005, generate_text(901, 700), None),
    ]
    rows += [(100 + n, generate_text(n, 150, vocabulary=2), None) for n in range(30)]
    for n in range(60):
        passage = (" ", "\n", " \t ")[n % 3].join(shared_words[n % 11 :][: 10 + n % 9])
        rows.append(
            (
                n,
                f" {generate_text(200 + n, n % 5)} {passage} {generate_text(300 + n, n % 4)}",
                None,
            )
        )

    expected = find_removed_words(rows, length)
    actual = remove_repeated_substrings(
        documents(spark, rows), length, group_size
    ).collect()
    assert sorted(row.doc_id for row in actual) == sorted(expected)
    for row in actual:
        words, removed = (
            split(deduplicate_by_id(rows)[row.doc_id][1]),
            expected[row.doc_id],
        )
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert split(row.text) == [
            word for index, word in enumerate(words) if index not in removed
        ]
        assert [index for span in row.repeats for index in range(*span)] == sorted(
            removed
        )
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.repeats, row.repeats[1:])
        )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "a b c", None),
        (2, "Title\n\na b\nc end.\n", None),
        (3, "x A b c", None),
    ]
    actual_df = remove_repeated_substrings(documents(spark, rows), min_words=3).orderBy(
        "doc_id"
    )
    assert [row.text for row in actual_df.collect()] == [
        "a b c",
        "Title\n\nend.\n",
        "x A b c",
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_only_suffixes_with_a_long_common_prefix_share_a_deep_node():
    words = Words.of(pa.array(["b a n a n a s", "a n t"]))
    leaves, _ = words.windows(3)
    deep_leaves, nodes = find_nodes_at_depth(words, leaves, 3)
    assert leaves[deep_leaves].tolist() == [1, 3] and nodes[0] == nodes[1]


def test_longer_prefixes_split_partitions_skewed_by_a_frequent_phrase(spark):
    texts = [" of the same ".join(generate_text(n, 100).split()) for n in range(40)]
    rows = [(text, len(split(text)) - 12) for text in texts]
    passages_df = frame(spark, rows, text=pa.string(), suffixes=pa.int32())
    partition = PrefixPartition.of(passages_df, 13, 500)
    words = Words.of(pa.array(texts))
    assert np.bincount(partition.groups_of(words, words.windows(13)[0])).max() < 2 * 500
