"""The toxic words here are synthetic test data."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from placelex.llm.corpus import read_table
from placelex.llm.reports import toxicity_scores
from placelex.llm.toxicity import (
    MAX_EXAMPLES,
    drop_toxic,
    fit_positive_unlabelled,
    train_on_labels,
    train_toxicity,
)
from tests.compare import supplied
from tests.llm.texts import documents, frame, make_edge_case_rows, generate_text


def labels(spark, rows):
    return frame(spark, rows, doc_id=pa.int64(), toxic=pa.int32(), text=pa.string())


def test_class_prior_prevents_treating_unlabelled_positives_as_negatives():
    unlabelled = np.array([[1.0]] * 300 + [[0.0]] * 700)
    weight, bias = fit_positive_unlabelled(np.ones((20, 1)), unlabelled, prior=0.3)
    assert weight + bias > 3 and bias < -3


def test_drops_unlabelled_toxic_documents_with_unseen_word_variants(spark):
    def make_text(n: int) -> str:
        return generate_text(n, 40 + n % 50) + f" Grumbl{n}x, grumbl{n}y!" * (
            n % 5 == 0
        )

    rows = [(n, make_text(n), "web") for n in range(500)] + make_edge_case_rows()
    rows.append((500, generate_text(500, 50_000) + " grumbler" * 40, None))
    label_rows = [(n, int(n % 5 == 0)) for n in range(100)] + [
        (0, 1),
        (105, None),
        (None, 1),
    ]
    docs_df = documents(spark, rows)
    model = train_on_labels(docs_df, labels(spark, label_rows))

    expected = [row for row in docs_df.collect() if "grumbl" not in (row.text or "")]
    assert drop_toxic(docs_df, model).collect() == expected
    scores = dict(docs_df.select("doc_id", model.score()).collect())
    assert scores[-5] == scores[-4] and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_word_absent_from_labelled_positives_is_learned_from_cooccurrence(spark):
    def make_text(n: int) -> str:
        return generate_text(n, 60) + (
            " blorf blorf" + " snargle snargle" * (n >= 100)
        ) * (n % 5 == 0)

    docs_df = documents(spark, [(n, make_text(n), "web") for n in range(500)])
    model = train_on_labels(
        docs_df, labels(spark, [(n, int(n % 5 == 0)) for n in range(100)])
    )
    held_out_rows = [
        (1, generate_text(601, 60) + " snargle" * 4, "web"),
        (2, generate_text(602, 60), "web"),
    ]
    assert [
        row.doc_id
        for row in drop_toxic(documents(spark, held_out_rows), model).collect()
    ] == [2]


def test_multi_block_training_uses_every_text_and_ignores_duplicates(spark):
    def make_text(n: int) -> str:
        return generate_text(n, 60) + " Ärgle ärgle" * (n % 5 == 0)

    rows = [(n, make_text(n), "web") for n in range(600)]
    positives_df = documents(spark, rows[:300:5])

    def train_model(corpus):
        return train_toxicity(
            positives_df, documents(spark, corpus), 0.2, 40, block_texts=150
        )

    model = train_model(rows)
    retained_rows = drop_toxic(documents(spark, rows), model).collect()
    assert [row.doc_id for row in retained_rows] == [n for n in range(600) if n % 5]
    model_with_duplicates = train_model(
        [(600 + n, make_text(0), "web") for n in range(300)] + rows[::-1]
    )
    assert (model_with_duplicates.cues, model_with_duplicates.bias) == (
        model.cues,
        model.bias,
    )
    assert train_model(rows[:-1] + [(599, make_text(600), "web")]).cues != model.cues


def count_false_negatives_and_positives(spark, words: int) -> tuple[int, int]:
    """Count held-out errors when each toxic word occurs in 15 training texts, 10 of them labelled."""
    toxic_words = [
        "".join(letters) for letters in product("bdfgk", "aeiouy", "lmnprstvxz")
    ]

    def make_text(n: int) -> str:
        return generate_text(n, 30, 300) + f" {toxic_words[n // 5 % words]}" * 2 * (
            n % 5 == 0
        )

    rows = [(n, make_text(n), "web") for n in range(75 * words)]
    model = train_toxicity(
        documents(spark, rows[: 50 * words : 5]), documents(spark, rows), 0.2
    )
    held_out_rows = [
        (n, make_text(n), "web") for n in range(30_000, 30_000 + 5 * words)
    ]
    retained_rows = drop_toxic(documents(spark, held_out_rows), model).collect()
    false_negatives = sum(row.doc_id % 5 == 0 for row in retained_rows)
    return false_negatives, 4 * words - (len(retained_rows) - false_negatives)


def test_learns_every_word_in_a_large_toxic_vocabulary(spark):
    assert count_false_negatives_and_positives(spark, words=200) == (0, 0)


def test_uses_all_suspected_positives_even_above_max_examples(spark):
    assert 15 * 300 > MAX_EXAMPLES
    assert count_false_negatives_and_positives(spark, words=300) == (0, 0)


def test_near_duplicates_of_a_toxic_document_are_counted_once(spark):
    def make_text(n: int) -> str:
        return generate_text(n, 60) + f" {('blorf', 'snargle')[n % 2]}" * 2 * (
            n % 5 == 0
        )

    benign_words = [
        "".join(letters) for letters in product("dfgk", "aeiou", "lmnprstvxz")
    ]
    rows = [(n, make_text(n), "web") for n in range(600)]
    for n in range(600, 1000):
        edited_words = [
            *benign_words[: n % 200],
            f"edit{n}",
            *benign_words[n % 200 + 1 :],
        ]
        rows.append((n, " ".join(edited_words) + " blorf" * 6, "web"))
    label_rows = [(n, int(n % 5 == 0 or n >= 600)) for n in range(300, 1000)]
    model = train_on_labels(documents(spark, rows), labels(spark, label_rows))

    rows.append((1000, " ".join(benign_words[::-1]), "web"))
    retained_rows = drop_toxic(documents(spark, rows), model).collect()
    assert sum(row.doc_id < 600 and row.doc_id % 5 == 0 for row in retained_rows) == 0
    assert [row.doc_id for row in retained_rows] == [n for n in range(600) if n % 5] + [
        1000
    ]
    assert not {cue.spelling.strip() for cue in model.cues} & set(benign_words)


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, "some words", None)]])
def test_scores_default_to_the_prior_without_training_signal(spark, rows):
    docs_df = documents(spark, rows)
    scores = docs_df.select(train_toxicity(docs_df, docs_df, 0.2).score()).collect()
    assert [score for (score,) in scores] == pytest.approx([0.2] * len(rows))


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark):
    scored_df = toxicity_scores(spark, supplied("sf0.1")).filter("held_out")
    predictions = scored_df.join(
        read_table(spark, supplied("sf0.1"), "labels"), "doc_id"
    ).collect()
    assert np.mean([row.predicted for row in predictions if row.toxic]) >= 0.9
    assert np.mean([row.predicted for row in predictions if not row.toxic]) <= 0.005
