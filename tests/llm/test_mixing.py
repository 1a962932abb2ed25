from collections import Counter

import pytest

from placelex.llm.mixing import cycling_weights, mix, named_weights, plan_mix
from tests.llm.texts import documents, make_edge_case_rows, split, deduplicate_by_id


def test_excess_budget_of_a_capped_source_is_redistributed(spark):
    sizes = {"B": 100, "a": 300, "é": 1000, None: 600}
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    rows = [(n, "word " * 10, source) for n, source in enumerate(sources)]
    plan = plan_mix(documents(spark, rows), cycling_weights([5, 2, 1]), [1.5]).collect()
    assert {row.source: row.source_size for row in plan} == sizes
    targets = {"B": 200, "a": 600, "é": 1000, None: 1200}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert {(row.source, row.copies) for row in plan} == {
        ("B", 2),
        ("a", 2),
        ("é", 1),
        (None, 2),
    }


def test_threshold_sampling_matches_sorting_by_hash_and_is_nested_across_budgets(spark):
    rows = [
        (n, "w " * (n % 17), ("hot", "hot", "web", None)[n % 4]) for n in range(8000)
    ]
    rows += make_edge_case_rows() + [(9100, None, "empty")]
    budgets = [0.2, 0.21, 1.5, 3.0]
    plan_df = plan_mix(documents(spark, rows), cycling_weights([5, 2, 1]), budgets)
    actual = plan_df.selectExpr(
        "*", "shiftrightunsigned(xxhash64(0, doc_id), 1) AS hash"
    ).collect()

    sizes = {
        doc_id: len(split(text)) for doc_id, text, _ in deduplicate_by_id(rows).values()
    }
    assert {row.doc_id: row.size for row in actual} == sizes and len(actual) == 4 * len(
        sizes
    )
    running_totals = Counter()
    for row in sorted((row for row in actual if row.size), key=lambda row: row.hash):
        epochs, remainder = divmod(row.target, row.source_size)
        assert (
            row.copies
            == epochs
            + (running_totals[row.budget, row.source] + row.size / 2 <= remainder)
            <= 2
        )
        running_totals[row.budget, row.source] += row.size
    for budget in budgets:
        targets = {row.source: row.target for row in actual if row.budget == budget}
        assert sum(targets.values()) == pytest.approx(
            min(budget, 2) * sum(sizes.values())
        )
    copies = {(row.doc_id, row.budget): row.copies for row in actual}
    assert all(copies[n, 0.2] <= copies[n, 0.21] <= copies[n, 1.5] for n in sizes)


def test_mix_upsamples_whole_rows_and_excludes_unweighted_sources(spark):
    docs_df = documents(
        spark, [(1, "a b", "web"), (2, "c d", None), (3, "e f", "spam")]
    )
    mixed_df = mix(docs_df, named_weights({"web": 2, None: 1}), 1.0)
    first, second, _ = docs_df.collect()
    assert (
        sorted(mixed_df.collect()) == [first, first, second]
        and mixed_df.columns == docs_df.columns
    )


def test_empty_input_returns_no_rows(spark):
    assert mix(documents(spark, []), cycling_weights([1]), 1.5).collect() == []
