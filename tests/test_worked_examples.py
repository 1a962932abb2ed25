"""Test jobs on small inputs against results calculated by hand from each job's specification."""

import math

import pytest

from placelex.catalog import jobs
from tests.compare import assert_rows_equal
from tests.rows import day, event, make_listing, page, make_request, write_tables

JOBS = jobs()
SEVEN_WORDS = "aaa bbb ccc ddd eee fff ggg"


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: JOBS[name](spark, write_tables(tmp_path, **tables))


def test_trending_words_compare_with_previous_calendar_week(run):
    rows = [
        make_listing(1, "Alba", "Chess Wine", event_id="a", crawled_at=day(6.9)),
        make_listing(2, "ALBA", "Chess Wine", event_id="b", crawled_at=day(7)),
        make_listing(3, "Alba", "Chess", event_id="c", crawled_at=day(8)),
        make_listing(4, "Alba", "Chess", event_id="c", crawled_at=day(9)),
        make_listing(5, "Alba", "Wine", crawled_at=day(9)),
        make_listing(6, "Alba", "Chess", event_id="c", crawled_at=day(21)),
    ]
    assert_rows_equal(
        run("trending_words", event_listings=rows),
        [
            ("alba", day(0).date(), 1, "chess", 1, 0),
            ("alba", day(0).date(), 2, "wine", 1, 0),
            ("alba", day(7).date(), 1, "chess", 2, 1),
            ("alba", day(21).date(), 1, "chess", 1, 0),
        ],
    )


def test_national_counts_deduplicate_events_across_states(run):
    pages = [
        page(
            1, 0, event("a"), event("a"), event("b", "Wine Chess"), event(None, "Yoga")
        ),
        page(2, 0, event("a"), state="VA"),
    ]
    assert_rows_equal(
        run("state_top_words", api_pages=pages * 2),
        [
            ("state", "NC", 1, "chess", 2),
            ("state", "NC", 2, "wine", 1),
            ("state", "VA", 1, "chess", 1),
            ("all", "", 1, "chess", 2),
            ("all", "", 2, "wine", 1),
        ],
    )


def test_map_cells_floor_coordinates_and_count_words_once_per_row(run):
    rows = [
        make_listing(
            1, None, "Chess", group_name="Chess", longitude=-0.1, lattitude=1.0
        ),
        make_listing(2, None, "Chess", longitude=-0.2, lattitude=1.1),
        make_listing(3, None, "Wine", longitude=0.0, lattitude=0.0),
    ]
    cell_counts = {(1, -1, 1): 2, (4, -1, 4): 2, (16, -2, 16): 1, (16, -4, 17): 1}
    expected = [(*cell, 1, "chess", n) for cell, n in cell_counts.items()]
    assert_rows_equal(run("map_cell_top_words", event_listings=rows), expected)


def test_city_must_match_all_search_terms(run):
    rows = [
        make_listing(1, "Alba", "Chess", description="wine"),
        make_listing(2, "Bree", "Wine", group_name="Chess"),
        make_listing(3, "Dun", "Chess Chess Chess"),
    ]
    terms = ["Wine and chess", "chess WINE wine", "chess", "chess yoga"]
    requests = [make_request(n, "findcities", term) for n, term in enumerate(terms)]
    assert_rows_equal(
        run(
            "lookup_multi_word_cities",
            event_listings=rows,
            lookup_requests=requests * 2,
        ),
        [("chess wine", 1, "bree", 3.5, 2), ("chess wine", 2, "alba", 3.0, 2)],
    )


def test_alternative_field_weights_reorder_or_remove_top_words(run):
    rows = [make_listing(1, "Alba", "Wine", group_name="Chess")]
    assert_rows_equal(
        run("field_weight_comparison", event_listings=rows),
        [
            ("alba", "no_description", 2, 2, "wine"),
            ("alba", "equal", 2, 0, "chess"),
            ("alba", "name_only", 1, 1, "wine"),
            ("alba", "description_only", 0, 0, None),
        ],
    )


def test_top_list_covers_six_of_seven_tied_words(run):
    assert_rows_equal(
        run("list_lengths", event_listings=[make_listing(1, "Alba", SEVEN_WORDS)]),
        [("city_words", "alba", 7, 14.0, 6 / 7)]
        + [("word_cities", word, 1, 1.0, 1.0) for word in SEVEN_WORDS.split()],
    )


def test_examples_are_top_three_listings_by_weight(run):
    rows = [
        make_listing(1, "Alba", description="chess"),
        make_listing(2, "Alba", group_name="Chess"),
        make_listing(3, "Alba", "Chess!", description="chess"),
        make_listing(4, "Alba", group_name="chess"),
    ]
    examples = [(1, 3, "Chess!", 3.0), (2, 2, None, 1.5), (3, 4, None, 1.5)]
    expected = [("alba", "chess", *example) for example in examples]
    assert_rows_equal(run("top_word_example_events", event_listings=rows), expected)


def test_location_clusters_link_only_listings_with_same_city_name(run):
    # At the equator, 0.4 degrees of longitude is 44.5 km.
    city_by_longitude = {
        9.0: "Alba",
        1.0: "Alba",
        1.4: "ALBA",
        1.8: "Alba",
        2.2: "Bree",
        2.6: "Alba",
    }
    rows = [
        make_listing(n, city, f"word{n}", longitude=longitude, lattitude=0.0)
        for n, (longitude, city) in enumerate(city_by_longitude.items())
    ]
    assert_rows_equal(
        run(
            "namesake_city_split",
            event_listings=[*rows, make_listing(-1, "Alba"), make_listing(9, "Dun")],
        ),
        [
            ("alba", 1, 4, 1.0, 0.0, "word1 word2 word3"),
            ("alba", 2, 1, 9.0, 0.0, "word0"),
            ("alba", 3, 1, 2.6, 0.0, "word5"),
            ("bree", 1, 1, 2.2, 0.0, "word4"),
            ("dun", 1, 1, None, None, ""),
        ],
    )


def test_search_scores_only_latest_version_of_each_event(run):
    rows = [
        make_listing(1, None, "Wine", event_id="a"),
        make_listing(2, None, "Chess", event_id="a"),
        make_listing(3, None, "The", description="chess", event_id="b"),
        make_listing(4, None, event_id="c"),
    ]
    requests = [make_request(1, "findcities", "wine CHESS")]
    idf = math.log(4 / 2.5)
    assert_rows_equal(
        run("event_text_search", event_listings=rows, lookup_requests=requests),
        [("chess wine", 1, "a", idf * 4.4 / 4.1), ("chess wine", 2, "b", idf)],
    )
