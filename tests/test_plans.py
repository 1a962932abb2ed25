"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest

from placelex.operators.copies import deduplicate_by_key
from placelex.plans.estimates.sketches import (
    estimate_score_quantiles,
    sketch_city_weeks,
)
from placelex.plans.phrases.extraction import score_field_phrases, tag_listings
from placelex.plans.words import NAME_FIELDS, count_city_words, weigh_city_words
from placelex.sources.tables import Tables
from tests.compare import get_physical_plan


@pytest.fixture
def tables(spark, folders, settings) -> Tables:
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    return Tables(spark, folders["supplied"])


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize("job", [score_field_phrases, tag_listings])
def test_phrases_are_scored_without_a_shuffle(tables, stops, job):
    plan = get_physical_plan(job(tables.listings(), stops))
    assert "Exchange" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("job", [weigh_city_words, count_city_words])
def test_word_counts_scan_and_score_once_and_never_shuffle_by_city_alone(
    tables, stops, job
):
    plan = get_physical_plan(job(tables.listings(), stops))
    assert (plan.count("FileScan"), plan.count("rake("), plan.count("Exchange")) == (
        1,
        1,
        2,
    )
    assert not re.search(r"hashpartitioning\(city#\d+, \d+\)", plan)
    assert get_scanned_columns(plan) == {
        "city",
        "event_name",
        "group_name",
        "description",
    }
    assert "PushedFilters: [IsNotNull(city)" in plan


def test_name_weights_prune_description_column_and_avoid_python_udfs(tables, stops):
    plan = get_physical_plan(weigh_city_words(tables.listings(), stops, NAME_FIELDS))
    assert get_scanned_columns(plan) == {"city", "event_name", "group_name"}
    assert "Python" not in plan


@pytest.mark.parametrize("job", [sketch_city_weeks, estimate_score_quantiles])
def test_sketches_do_not_coalesce_or_sort(tables, stops, job):
    assert not re.search(
        r"Coalesce \d|Sort ", get_physical_plan(job(tables.listings(), stops))
    )


def test_deduplication_shuffles_only_duplicate_response_bodies(tables):
    plan = get_physical_plan(deduplicate_by_key(tables.responses(), "response_id"))
    assert plan.count("Exchange hashpartitioning") == 1
    assert (
        plan.index("LeftAnti")
        < plan.index("Exchange hashpartitioning")
        < plan.index("LeftSemi")
    )
