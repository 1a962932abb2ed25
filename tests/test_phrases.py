"""Tests for keyword extraction, phrase extraction and RAKE scoring."""

from collections import Counter

import hypothesis
import pytest
import regex
from hypothesis import strategies as st
from pyspark.sql import functions as F

from placelex.functions.phrases import (
    StopList,
    distinct_phrases,
    distinct_keywords,
    extract_keywords,
)
from placelex.functions.rake import score_phrases
from tests.odd_rows import SEPARATORS, WORDS
from tests.rows import STOP_WORDS

TEXTS = st.lists(st.sampled_from(WORDS + SEPARATORS)).map("".join)


def evaluate(spark, column, *texts):
    df = spark.createDataFrame(zip(texts), "text string").coalesce(1)
    return [value for (value,) in df.select(column).collect()]


def compute_expected_phrase_scores(text: str | None) -> list[tuple[str, int, int]]:
    candidates = [[]]
    for token in regex.findall(r"[\p{L}\p{N}]+|[^ \r\v\f]", (text or "").lower()):
        if token in STOP_WORDS or not regex.match(r"[\p{L}\p{N}]", token):
            candidates.append([])
        else:
            candidates[-1].append(token)
    frequency = Counter(word for words in candidates for word in words)
    degree = Counter(word for words in candidates for word in words * len(words))
    scores = {
        " ".join(words): sum(degree[word] * 10**6 // frequency[word] for word in words)
        for words in candidates
        if words
    }
    ordered = sorted(scores, key=lambda phrase: (-scores[phrase], phrase))
    return [
        (phrase, scores[phrase], rank) for rank, phrase in enumerate(ordered, start=1)
    ]


def test_word_score_is_mean_length_of_its_phrases(spark, stops):
    [actual] = evaluate(
        spark, score_phrases("text", stops), "Red wine and red cheese board"
    )
    assert actual == [("red cheese board", 8_500_000, 1), ("red wine", 4_500_000, 2)]


def test_repeated_phrase_is_deduplicated_but_counted_in_word_scores(spark, stops):
    [actual] = evaluate(spark, score_phrases("text", stops), "go club, go, go")
    assert actual == [("go club", 3_333_333, 1), ("go", 1_333_333, 2)]


def test_ties_are_broken_by_code_point_order(spark, stops):
    [actual] = evaluate(spark, score_phrases("text", stops)["phrase"], "𝒳, ｚ, é, z")
    assert actual == ["z", "é", "ｚ", "𝒳"]


@pytest.mark.parametrize("texts", [[None], [""], ["the of"], [None, "!", " ", "a"]])
def test_batches_without_phrases_return_empty_arrays(spark, stops, texts):
    assert evaluate(spark, score_phrases("text", stops), *texts) == [[]] * len(texts)


def test_phrases_do_not_span_rows(spark, stops):
    actual = evaluate(spark, score_phrases("text", stops), "chess", None, "chess club")
    assert actual == [[("chess", 1_000_000, 1)], [], [("chess club", 4_000_000, 1)]]


def test_phrase_limit_can_vary_per_row(spark, stops):
    limit = F.when(F.col("text").startswith("x"), 1)
    actual = evaluate(
        spark, score_phrases("text", stops, limit)["phrase"], "x, y z", "w, y z"
    )
    assert actual == [["y z"], ["y z", "w"]]


def test_long_text_is_not_truncated(spark, stops):
    filler = ", ".join(f"w{n}" for n in range(200_000))
    long_phrase = " ".join(["deep"] * 50_000)
    [actual] = evaluate(
        spark, score_phrases("text", stops, 2), f"{filler}. {long_phrase}"
    )
    assert actual == [(long_phrase, 50_000**2 * 10**6, 1), ("w0", 10**6, 2)]


@pytest.mark.parametrize(
    "changed",
    [
        {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"},
        {"spark.sql.execution.arrow.useLargeVarTypes": "true"},
    ],
)
def test_scores_do_not_depend_on_arrow_settings(spark, stops, settings, changed):
    settings(changed)
    texts = ["red wine", "red, wine and red cheese", None, "the", "wine"]
    actual = evaluate(spark, score_phrases("text", stops), *texts)
    assert actual == [compute_expected_phrase_scores(text) for text in texts]


@hypothesis.settings(max_examples=15, deadline=None, database=None)
@hypothesis.given(st.lists(TEXTS, min_size=30, max_size=40))
def test_phrases_match_reference_implementation(spark, texts):
    stops = StopList(frozenset(STOP_WORDS))
    phrases_col = F.struct(
        score_phrases("text", stops), distinct_phrases("text", stops)
    )
    for text, (scored, unscored) in zip(
        texts, evaluate(spark, phrases_col, *texts), strict=True
    ):
        assert scored == compute_expected_phrase_scores(text)
        assert sorted(unscored) == sorted(entry.phrase for entry in scored)


def test_keywords_exclude_short_tokens_and_stop_words(spark, stops):
    text = "ab abc a-b THE Straße9 𝒳𝒴 𝒳𝒴𝒵 abc"
    actual = evaluate(spark, extract_keywords("text", stops), text, None)
    assert actual == [["abc", "straße9", "𝒳𝒴𝒵", "abc"], []]
    assert evaluate(spark, distinct_keywords(stops, "text", "text"), "zoo abc") == [
        ["abc", "zoo"]
    ]


def test_stop_list_can_be_empty_or_contain_quotes(spark):
    for words in ([], ["it's", "\\", "') OR ('"]):
        assert evaluate(
            spark, extract_keywords("text", StopList(frozenset(words))), "the"
        ) == [["the"]]
